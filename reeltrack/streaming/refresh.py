"""Streaming refresh: as landings arrive, apply each load to staging, history, bridges
and marts, and run the declared checks after each refresh.

The four landings stream in fetch order. Per micro-batch, the rows are landed (bronze, one folder per epoch), and the loads that it
touched are refreshed from all their landed rows (see :mod:`reeltrack.plans.refresh`): their
batches are staged again; late rows rebuild the keys that those loads hold, before or after the
revision, as if the load had been complete when applied; newer loads are applied in order; the
dimensions take the touched keys anew; and the checks run.

All state is in tables that note the loads they have taken in, so stopping at any point and
restarting from the checkpoint, or replaying an epoch, gives the same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltrack.plans import refresh
from reeltrack.sources.landings import Landings
from reeltrack.streaming.landing import (land_epoch, landing_stream, merged_stream, read_bronze,
                                         run_stream, touched_loads)

NAMES = ["listing_records", "detail_responses", "credit_responses", "genre_lists"]
OUTPUT_COLUMNS = ["movie_id", "title", "popularity", "average_rating", "rating_count", "first_popularity",
                  "previous_popularity", "popularity_change_since_first", "popularity_change_since_last",
                  "average_rating_change_since_last", "rating_count_change_since_last", "loaded_at"]


def refresh_on_arrival(spark: SparkSession, folders: dict[str, str], state: str,
                       max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the streaming refresh over one arrival folder per landing; the marts
    live in the warehouse at ``{state}/warehouse``."""
    bronze = f"{state}/bronze"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            land_epoch(batch, bronze, epoch_id, NAMES)
            loads = touched_loads(batch)
            if loads:
                landed = Landings(*[read_bronze(spark, bronze, n) for n in NAMES]).among(loads)
                refresh.refresh(spark, f"{state}/warehouse", landed, loads)
        finally:
            batch.unpersist()

    stream = merged_stream({n: landing_stream(spark, folders[n], n, max_files_per_trigger) for n in NAMES})
    return run_stream(stream, handle, f"{state}/checkpoint", available_now, "refresh_on_arrival")


def read_dim_movies(spark: SparkSession, state: str) -> DataFrame:
    return refresh.mart_warehouse(spark, f"{state}/warehouse").read("dim_movies").select(*OUTPUT_COLUMNS)
