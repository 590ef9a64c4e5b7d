"""Keyed upsert (MERGE without delete) on immutable files.

``upsert(target, batch)`` returns the new table: rows of the target whose key is not in
the batch, plus every batch row. A matched key takes every batch column, nulls and the
load stamp included. Nothing is deleted. The batch must hold one row per key; use
:func:`reeltrack.operators.dedup.keep_last` first when the source can repeat keys.

The anti join lets AQE choose a broadcast of the batch keys when the batch is small at
run time and a shuffle join otherwise; nothing is broadcast on a guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(batch)


def upsert_loads(target: DataFrame, batches: DataFrame, keys: Sequence[str],
                 load_col: str = "loaded_at") -> DataFrame:
    """Apply several loads' batches at once, equal to upserting them one by one in
    ``load_col`` order: each key keeps its row from the greatest load."""
    from reeltrack.operators.dedup import keep_last

    keys = list(keys)
    latest = keep_last(batches.select(*target.columns), keys, [load_col])
    return upsert(target, latest, keys)


def key_problems(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows ``(key..., problem, rows)`` for keys that are null or repeated in a batch;
    these would corrupt an upsert, so callers report them before merging."""
    keys = list(keys)
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    counted = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return (counted
            .filter(any_null | (F.col("rows") > 1))
            .withColumn("problem", F.when(any_null, F.lit("null_key")).otherwise(F.lit("repeated_key")))
            .select(*keys, "problem", "rows"))
