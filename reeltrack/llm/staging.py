"""Written intermediate tables below the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltrack.session import new_state_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later jobs read the files instead of recomputing ``df``: values drawn at random stay
    fixed, and a lost executor costs no more than the tasks it was running.
    """
    spark = df.sparkSession
    path = new_state_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
