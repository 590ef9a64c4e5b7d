"""Streaming ingestion of listing pages and details responses into per-load raw
movie rows, stored in a table partitioned by load.

Each micro-batch lands its rows (bronze), then recomputes the raw movie rows of every
load it touched from all landed rows of those loads, replacing just those load
partitions (dynamic partition overwrite). A late page or retry of an old load thus
revises that load, and the final table equals the batch ``raw_movies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.plans import raw
from reeltrack.streaming.landing import (land_epoch, landing_stream, merged_stream, read_bronze,
                                         run_stream, touched_loads)

NAMES = ["listing_records", "detail_responses"]
STREAM_COLUMNS = ["movie_id", "title", "release_date", "original_language", "average_rating",
                  "rating_count", "popularity", "adult", "budget", "revenue", "runtime", "loaded_at"]


def _in_loads(df: DataFrame, loads: list) -> DataFrame:
    return df.filter(F.col("load_ts").isin([F.lit(x).cast("timestamp_ntz") for x in loads]))


def rebuild_loads(spark: SparkSession, bronze: str, silver: str, loads: list) -> None:
    """Recompute the raw movie rows of ``loads`` from the landed rows and replace
    those load partitions of the table at ``silver``."""
    if not loads:
        return
    listing = _in_loads(read_bronze(spark, bronze, "listing_records"), loads)
    details = _in_loads(read_bronze(spark, bronze, "detail_responses"), loads)
    rows = raw.raw_movies(listing, details)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("loaded_at").parquet(silver))


def stream_raw_movies(spark: SparkSession, listing_folder: str, details_folder: str,
                      state: str, max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream; returns the streaming query. State lives under ``state``:
    ``checkpoint/``, ``bronze/`` and the output table ``raw_movies/``."""
    bronze, silver = f"{state}/bronze", f"{state}/raw_movies"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            land_epoch(batch, bronze, epoch_id, NAMES)
            rebuild_loads(spark, bronze, silver, touched_loads(batch))
        finally:
            batch.unpersist()

    stream = merged_stream({
        "listing_records": landing_stream(spark, listing_folder, "listing_records", max_files_per_trigger),
        "detail_responses": landing_stream(spark, details_folder, "detail_responses", max_files_per_trigger),
    })
    return run_stream(stream, handle, f"{state}/checkpoint", available_now, "stream_raw_movies")


def read_raw_movies(spark: SparkSession, state: str) -> DataFrame:
    from reeltrack.plans.schemas import RAW_MOVIES

    return spark.read.schema(RAW_MOVIES).parquet(f"{state}/raw_movies").select(*STREAM_COLUMNS)
