"""Properties over generated load histories: load-by-load history equals the one-pass
backfill, upserts of several loads equal upserting them one by one, and results do
not depend on partitioning."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reeltrack.operators.scd2 import scd2_apply, scd2_backfill
from reeltrack.operators.upsert import upsert, upsert_loads

SCHEMA = "k bigint, x double, y bigint, note string, loaded_at timestamp_ntz"
HIST = SCHEMA + ", valid_from timestamp_ntz, valid_to timestamp_ntz"
BASE = datetime(2026, 1, 1)
value = st.one_of(st.none(), st.integers(0, 2))
cell = st.one_of(st.none(), st.tuples(value, value, st.sampled_from(["a", "b"])))
histories = st.lists(st.lists(cell, min_size=3, max_size=3), min_size=1, max_size=6)


def _rows(history):
    out = []
    for k, loads in enumerate(history):
        for i, c in enumerate(loads):
            if c is not None:
                x, y, note = c
                out.append((k, None if x is None else float(x), y, note, BASE + timedelta(days=i)))
    return out


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_load_by_load_history_equals_backfill(spark, history):
    rows = spark.createDataFrame(_rows(history), SCHEMA)
    hist = spark.createDataFrame([], HIST)
    for i in range(3):
        # Each applied load is materialized, as the stored refresh reads it back.
        hist = scd2_apply(hist, rows.filter(rows.loaded_at == BASE + timedelta(days=i)), "k", "loaded_at",
                          ["x", "y"]).checkpoint()
    one = scd2_backfill(rows.repartition(3), "k", "loaded_at", ["x", "y"]).select(*hist.columns)
    assert _sorted(hist) == _sorted(one)
    opens = hist.filter("valid_to is null").groupBy("k").count().filter("count != 1").count()
    assert opens == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_upsert_of_many_loads_equals_one_by_one(spark, history):
    rows = spark.createDataFrame(_rows(history), SCHEMA)
    target = spark.createDataFrame([], SCHEMA)
    step = target
    for i in range(3):
        step = upsert(step, rows.filter(rows.loaded_at == BASE + timedelta(days=i)), ["k"]).checkpoint()
    assert _sorted(step) == _sorted(upsert_loads(target, rows.repartition(4), ["k"]))
