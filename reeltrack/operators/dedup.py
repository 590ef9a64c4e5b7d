"""Pick one whole row per key by an explicit order.

These are aggregations (``max_by``/``min_by`` over a struct), not windows: Spark
reduces each key inside every map task before the shuffle, so a hot key (a promoted
movie holding a tenth of all rows) costs one row per task instead of one giant sorted
window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols, agg) -> DataFrame:
    keys = list(keys)
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    picked = agg(F.struct(*cols), F.struct(*order)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_picked")[c].alias(c) for c in cols])


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one greatest in ``order`` (compared column by column).

    Order columns must be non-null; rows tied on the whole order must be copies.
    """
    return _pick(df, keys, order, cols, F.max_by)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the one smallest in ``order``."""
    return _pick(df, keys, order, cols, F.min_by)


def drop_copies(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Remove rows landed twice: rows equal on ``identity`` are copies of one another.

    The shuffle is on the identity columns (page fetch and slot, or request id), which
    spread evenly even when one movie dominates.
    """
    return df.dropDuplicates(list(identity))
