"""Default aggregates of a semantic layer: sums of measures and counts of ids by
caller-chosen attributes. Grouping keeps values as stored; null is its own group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def default_sums(df: DataFrame, by: Sequence[str], measures: Sequence[str],
                 rows_as: str = "rows") -> DataFrame:
    """Row count and ``sum_<m>`` of each measure (nulls skipped, null when all null)."""
    aggs = [F.count(F.lit(1)).alias(rows_as)] + [F.sum(m).alias(f"sum_{m}") for m in measures]
    return df.groupBy(*by).agg(*aggs)


def default_counts(df: DataFrame, by: Sequence[str], ids: Sequence[str],
                   names: Sequence[str] | None = None) -> DataFrame:
    """Count of non-null values of each id column (repeats count every time)."""
    names = list(names) if names is not None else [f"count_{c}" for c in ids]
    return df.groupBy(*by).agg(*[F.count(c).alias(n) for c, n in zip(ids, names)])
