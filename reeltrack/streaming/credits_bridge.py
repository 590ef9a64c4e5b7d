"""Streaming upsert of credits responses into the credits bridge.

Per micro-batch: land the rows, recompute the credit rows of the loads it touched
(replacing those load partitions), then rebuild the bridge rows of the credit ids in
those loads. Every credit id takes the latest of its current bridge row (when that row
came from an untouched load) and its rows in the touched loads, in one aggregation over
both, so no history is read. Only a credit id whose bridge row came from a touched load,
and that neither this load nor a later touched one holds now, also takes the stored
credit rows of every other load, which are read only when there is such an id. Because
the comparison is between the stored bridge and the recomputed loads, a replayed epoch
finds the same ids. Only the buckets of these ids are written, and readers never see
half a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.plans import raw, schemas
from reeltrack.plans.marts import bridge_from_credit_rows
from reeltrack.sinks.bucketed import BucketedTable
from reeltrack.sinks.versioned import PartitionedTable
from reeltrack.streaming.landing import land_epoch, landing_stream, read_bronze, run_stream, touched_loads

NAMES = ["credit_responses"]


def _in_loads(df: DataFrame, column: str, loads: list) -> DataFrame:
    return df.filter(F.col(column).isin([F.lit(x).cast("timestamp_ntz") for x in loads]))


def _silver(spark: SparkSession, silver: str) -> PartitionedTable:
    return PartitionedTable(spark, silver, schemas.CREDIT_ROWS, ["loaded_at"])


def read_credit_rows(spark: SparkSession, silver: str) -> DataFrame:
    return _silver(spark, silver).read()


def revise_loads(spark: SparkSession, bronze: str, silver: str, loads: list) -> None:
    """Recompute the credit rows of ``loads`` from every landed row of those loads. A load whose
    latest responses hold no credits is left with none."""
    credits = _in_loads(read_bronze(spark, bronze, "credit_responses"), "load_ts", loads)
    _silver(spark, silver).overwrite_partitions(raw.credit_rows(credits),
                                                spark.createDataFrame([(x,) for x in loads], "loaded_at timestamp_ntz"))


def bridge_table(spark: SparkSession, path: str) -> BucketedTable:
    return BucketedTable(spark, path, schemas.BRIDGE_MOVIE_CREDITS, ["credit_id"])


def update_bridge(spark: SparkSession, bridge: BucketedTable, silver: str, loads: list) -> None:
    touched = F.col("loaded_at").isin([F.lit(x).cast("timestamp_ntz") for x in loads])
    revised = _in_loads(read_credit_rows(spark, silver), "loaded_at", loads).filter(F.col("credit_id").isNotNull())
    # Per credit id: the latest touched load that holds it, and the touched load that its bridge row came from.
    never = F.lit(None).cast("timestamp_ntz")
    ids = (revised.select("credit_id", F.col("loaded_at").alias("held"), never.alias("shown"))
           .unionByName(bridge.read().filter(touched).select("credit_id", never.alias("held"), F.col("loaded_at").alias("shown")))
           .groupBy("credit_id").agg(F.max("held").alias("held"), F.max("shown").alias("shown")))
    stale = F.col("shown").isNotNull() & F.coalesce(F.col("held") < F.col("shown"), F.lit(True))
    found = ids.groupBy(bridge.bucket().alias("bucket")).agg(F.bool_or(stale).alias("stale")).collect()
    buckets = sorted(r.bucket for r in found)
    candidates = revised.unionByName(bridge.read(buckets).filter(~touched), allowMissingColumns=True)
    if any(r.stale for r in found):
        history = read_credit_rows(spark, silver).filter(~touched)
        candidates = candidates.unionByName(history.join(ids.filter(stale), "credit_id", "left_semi"))
    bridge.replace(bridge_from_credit_rows(candidates), buckets)


def stream_bridge_movie_credits(spark: SparkSession, credits_folder: str, state: str,
                                max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream; the bridge is the table ``{state}/bridge_movie_credits``."""
    bronze, silver = f"{state}/bronze", f"{state}/credit_rows"
    bridge = bridge_table(spark, f"{state}/bridge_movie_credits")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            land_epoch(batch, bronze, epoch_id, NAMES)
            loads = touched_loads(batch)
            if loads:
                revise_loads(spark, bronze, silver, loads)
                update_bridge(spark, bridge, silver, loads)
        finally:
            batch.unpersist()

    stream = landing_stream(spark, credits_folder, "credit_responses", max_files_per_trigger)
    return run_stream(stream, handle, f"{state}/checkpoint", available_now, "stream_bridge_movie_credits")


def read_bridge(spark: SparkSession, state: str) -> DataFrame:
    return bridge_table(spark, f"{state}/bridge_movie_credits").read()
