"""Live loads: scan the listing, request each movie's details and credits, fetch the genre
list, and turn all of it into published raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.plans.diagnostics import fetch_plan
from reeltrack.plans.ingest import ingest_loads, raw_warehouse
from reeltrack.sources.fetch import Caller, fetch_genres, fetch_keys, fetch_pages
from reeltrack.sources.landings import Landings

#: The endpoint whose missing responses leave gaps in a raw table.
FED_BY = {"raw_movies": "details", "raw_people": "credits", "raw_movie_credits": "credits"}


def fetch_loads(spark: SparkSession, loads: list[tuple], call: Caller, out: str,
                wait_seconds: float = 1.0, max_rounds: int = 5, strict: bool = True) -> Landings:
    """Fetch ``loads`` (load_ts, last page) from the service through ``call`` and land them below
    ``out``. Where ``strict``, it fails when more pages or keys than their budgets allow were never
    fetched."""
    how = {"max_rounds": max_rounds, "wait_seconds": wait_seconds, "strict": strict}
    pages = (spark.createDataFrame(loads, "load_ts timestamp_ntz, last long").where("last > 0")
             .select("load_ts", F.explode(F.sequence(F.lit(1).cast("long"), "last")).alias("page")))
    listing = fetch_pages(spark, pages, call, f"{out}/listing", **how).landed
    answers = fetch_keys(spark, fetch_plan(listing), call, f"{out}/keys", **how).landed
    of = lambda endpoint: answers.filter(answers["endpoint"] == endpoint).drop("endpoint")
    genres = fetch_genres(spark, [load_ts for load_ts, _ in loads], call, f"{out}/genres", **how)
    return Landings(listing, of("details"), of("credits"), genres)


def ingest_live(spark: SparkSession, root: str, loads: list[tuple], call: Caller, out: str,
                wait_seconds: float = 1.0, max_rounds: int = 5) -> DataFrame:
    """Fetch ``loads`` (load_ts, last page) and replace the raw tables at ``root`` by what came, load
    by load.

    Returns one row per load and raw table: its rows, the requested keys that never got a usable
    response, and whether the table was updated. An empty or damaged batch leaves the live
    table as it is. The report is stored as ``live_report``; ``live_runs`` then says of each load
    whether a table failed.
    """
    wh = raw_warehouse(spark, root)
    landed = fetch_loads(spark, loads, call, out, wait_seconds, max_rounds, strict=False)
    report = ingest_loads(spark, root, landed, sorted(load_ts for load_ts, _ in loads), strict=False)
    rejects = {(r.load_ts, r.endpoint): r["count"] for r in wh.read("fetch_rejects").groupBy("load_ts", "endpoint").count().collect()}
    rows = [(r["loaded_at"], r["table_name"], r["row_count"], rejects.get((r["loaded_at"], FED_BY.get(r["table_name"])), 0), r["status"])
            for r in report]
    stored = wh.table("live_report")
    stored.publish(spark.createDataFrame(rows, stored.schema), allow_empty=True)
    runs = stored.read().groupBy("loaded_at").agg(
        F.when(F.bool_or(F.col("status") == "failed"), "failed").otherwise("updated").alias("status"))
    wh.table("live_runs").publish(runs, allow_empty=True)
    return stored.read()
