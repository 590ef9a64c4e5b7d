import os
import tempfile

import duckdb
import pytest

from reeltrack.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
LANDINGS = ("listing_records", "detail_responses", "credit_responses", "genre_lists")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="reeltrack-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(DATA_DIR, "odd")
    if not os.path.exists(os.path.join(path, "listing_records.parquet")):
        pytest.skip("no odd-rows copy of the landings")
    return path


def duck(folder: str):
    con = duckdb.connect()
    for name in LANDINGS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str):
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)
