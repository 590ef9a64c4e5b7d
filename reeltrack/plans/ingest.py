"""Ingestion run: one load's landings become the five raw tables, each published
safely, with a per-table report.

Each raw table is *replaced* by the load's batch (the raw layer holds the latest
load). A table whose batch is empty, or fails its audit, keeps its previous version
and is reported as ``failed``; the other tables still publish. Unparseable bodies go
to the quarantine and never-fetched keys to the rejects, each a table of its own.
After every table is handled the run fails if any was not updated.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from reeltrack.plans import raw, responses, schemas
from reeltrack.sinks.versioned import HadoopFS, PublishError
from reeltrack.sinks.warehouse import Warehouse
from reeltrack.sources.landings import Landings

RAW_TABLES = ["raw_movies", "raw_people", "raw_movie_credits", "raw_movie_genres", "raw_genres"]
RAW_SCHEMAS = {
    "raw_movies": schemas.RAW_MOVIES,
    "raw_people": schemas.RAW_PEOPLE,
    "raw_movie_credits": schemas.RAW_MOVIE_CREDITS,
    "raw_movie_genres": schemas.RAW_MOVIE_GENRES,
    "raw_genres": schemas.RAW_GENRES,
    "response_quarantine": schemas.QUARANTINE,
    "fetch_rejects": schemas.REJECTS,
    "ingest_report": schemas.INGEST_REPORT,
    "live_report": schemas.LIVE_REPORT,
    "live_runs": schemas.LIVE_RUNS,
}


class IngestFailed(RuntimeError):
    """Some raw table was not updated; ``report`` holds every table's outcome."""

    def __init__(self, message: str, report: list[dict]):
        super().__init__(message)
        self.report = report


def raw_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Raw tables are versioned; quarantine and rejects are kept per load."""
    return Warehouse(spark, root, RAW_SCHEMAS, {"response_quarantine": ["load_ts"], "fetch_rejects": ["load_ts"]})


def _report(load_ts, name: str, rows: int, status: str) -> dict:
    return {"loaded_at": load_ts, "table_name": name, "row_count": rows, "status": status}


def ingest_load(spark: SparkSession, root: str, ld: Landings, load_ts,
                parallelism: int = 7, strict: bool = True) -> list[dict]:
    """Ingest one load into the raw warehouse at ``root``.

    Returns one report row per raw table ``{loaded_at, table_name, row_count, status}``
    and raises :class:`IngestFailed` afterwards when ``strict`` and a table failed.
    """
    return ingest_loads(spark, root, ld, [load_ts], parallelism, strict)


def ingest_loads(spark: SparkSession, root: str, ld: Landings, loads: list,
                 parallelism: int = 8, strict: bool = True) -> list[dict]:
    """Ingest several loads. One pass over their landings writes each table's batches, every load's as
    an unpublished version of its own; then, in load order, each version is audited and published,
    so the live tables move forward exactly as one run per load would move them. The
    loads' quarantined bodies and rejected keys replace those loads' partitions of
    their own tables."""
    wh = raw_warehouse(spark, root)
    tables = {n: wh.table(n) for n in RAW_TABLES}
    ld = ld.among(loads)
    scratch = HadoopFS(spark, f"{wh.root}/_entries-{uuid.uuid4().hex[:12]}")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        def write(batches: dict[str, DataFrame]) -> dict:
            return {n: pool.submit(tables[n].write_versions, df, "loaded_at", loads) for n, df in batches.items()}

        side_done = [pool.submit(wh.partitioned(n).overwrite_partitions, build(ld.details, ld.credits)) for n, build in (
            ("response_quarantine", responses.response_quarantine), ("fetch_rejects", responses.fetch_rejects))]
        written = write({"raw_movies": raw.raw_movies(ld.listing, ld.details), "raw_movie_genres": raw.raw_movie_genres(ld.listing),
                         "raw_genres": raw.raw_genres(ld.genre_lists)})
        # Credits bodies are parsed once, for both tables that they feed.
        entries = responses.chosen_credit_entries(ld.credits)
        entries.write.parquet(scratch.root.toString())
        entries = spark.read.schema(entries.schema).parquet(scratch.root.toString())
        written |= write({"raw_people": raw.people_from_entries(entries),
                          "raw_movie_credits": raw.credit_rows_from_entries(entries).select(*raw.RAW_CREDITS_COLUMNS)})
        written = {n: job.result() for n, job in written.items()}
        for done in side_done:
            done.result()
    scratch.delete(scratch.root)

    report, failed_loads = [], []
    for i, load_ts in enumerate(loads):
        for name, table in tables.items():
            version, rows, back = written[name][i]
            try:
                table.commit(version, rows, read_back=back)
                report.append(_report(load_ts, name, rows, "updated"))
            except PublishError:
                report.append(_report(load_ts, name, rows, "failed"))
                failed_loads.append(load_ts)
    if strict and failed_loads:
        raise IngestFailed(f"tables not updated for loads {sorted(set(failed_loads))}", report)
    return report


def ingest_all(spark: SparkSession, root: str, ld: Landings, loads: list) -> DataFrame:
    """Ingest every load in order and return the joint report, which is also stored as
    ``ingest_report``. Fails after all loads are handled and the report is stored if any
    table was not updated."""
    failed = None
    try:
        rows = ingest_loads(spark, root, ld, loads)
    except IngestFailed as raised:
        rows, failed = raised.report, raised
    table = raw_warehouse(spark, root).table("ingest_report")
    table.publish(spark.createDataFrame([tuple(r[c] for c in table.schema.names) for r in rows], table.schema))
    if failed:
        raise failed
    return table.read()
