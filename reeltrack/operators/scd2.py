"""Type-2 history (SCD2) with a check strategy.

A key's first row opens a version. A later row opens a new version, and closes the
open one, when any checked column differs from the open version's value, comparing
null-safely (null equals null, null differs from any value). Other column changes
open nothing, and a load that omits a key changes nothing. A version covers
``[valid_from, valid_to)``; the open version has a null ``valid_to``.

``scd2_backfill`` builds the history of many loads in one pass (one shuffle on the
key, one sort); ``scd2_apply`` extends a stored history by one load's batch. Applying
loads one by one gives exactly the backfill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Null-safe 'some column differs'."""
    cond = None
    for a, b in zip(left, right):
        d = ~a.eqNullSafe(b)
        cond = d if cond is None else (cond | d)
    return cond


def version_starts(rows: DataFrame, key: str, ts: str, check_cols: Sequence[str]) -> DataFrame:
    """Rows with ``_prev`` (the previous row's checked values, null for a key's first
    row) and ``_opens`` (whether the row opens a version)."""
    w = Window.partitionBy(key).orderBy(ts)
    prev = F.lag(F.struct(*check_cols)).over(w)
    out = rows.withColumn("_prev", prev)
    opens = F.col("_prev").isNull() | differs([F.col(c) for c in check_cols],
                                              [F.col("_prev")[c] for c in check_cols])
    return out.withColumn("_opens", opens)


def scd2_backfill(rows: DataFrame, key: str, ts: str, check_cols: Sequence[str],
                  valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Versions from rows holding one row per (key, ts)."""
    marked = version_starts(rows, key, ts, check_cols)
    starts = marked.filter("_opens").drop("_prev", "_opens")
    w = Window.partitionBy(key).orderBy(ts)
    return (starts
            .withColumn(valid_from, F.col(ts))
            .withColumn(valid_to, F.lead(ts).over(w)))


def scd2_changes(history: DataFrame, batch: DataFrame, key: str, ts: str,
                 check_cols: Sequence[str], valid_from: str = "valid_from",
                 valid_to: str = "valid_to") -> tuple[DataFrame, DataFrame]:
    """What one load does to a history: ``(opened, closed)``.

    ``opened`` holds the new versions (batch rows, ``valid_from`` = their ``ts``);
    ``closed`` holds the open versions they replace, with ``valid_to`` set. Batch rows
    no newer than a key's open version are ignored, so replaying a load is a no-op.
    """
    open_v = (history.filter(F.col(valid_to).isNull())
              .select(F.col(key), F.col(valid_from).alias("_open_from"),
                      *[F.col(c).alias(f"_open_{c}") for c in check_cols]))
    cand = batch.join(open_v, on=key, how="left")
    newer = F.col("_open_from").isNull() | (F.col(ts) > F.col("_open_from"))
    change = F.col("_open_from").isNull() | differs(
        [F.col(c) for c in check_cols], [F.col(f"_open_{c}") for c in check_cols])
    changed = cand.filter(newer & change)
    opened = (changed.select(*batch.columns)
              .withColumn(valid_from, F.col(ts))
              .withColumn(valid_to, F.lit(None).cast("timestamp_ntz")))
    closing = (changed.filter(F.col("_open_from").isNotNull())
               .select(F.col(key), F.col("_open_from").alias(valid_from), F.col(ts).alias("_close_at")))
    closed = (history.join(closing, on=[key, valid_from], how="inner")
              .withColumn(valid_to, F.col("_close_at")).drop("_close_at")
              .select(*history.columns))
    return opened.select(*history.columns), closed


def scd2_apply(history: DataFrame, batch: DataFrame, key: str, ts: str,
               check_cols: Sequence[str], valid_from: str = "valid_from",
               valid_to: str = "valid_to") -> DataFrame:
    """The history after one load's batch (one row per key).

    Closed versions pass through untouched. Only the open versions meet the batch, in
    one full outer join on the key; each joined row yields the open version (closed at
    the batch's ``ts`` when a checked column changed) and, on a change or a new key, the
    version the batch row opens. Batch rows no newer than the open version change
    nothing, so replaying a load is a no-op.
    """
    closed_part = history.filter(F.col(valid_to).isNotNull())
    return closed_part.unionByName(_meet(history, batch, key, ts, check_cols, valid_from, valid_to)).select(*history.columns)


def _meet(history: DataFrame, batch: DataFrame, key: str, ts: str, check_cols: Sequence[str],
          valid_from: str, valid_to: str) -> DataFrame:
    """Join the open versions with the batch; give each open version, closed where the batch
    changes it, and each version that opens."""
    cols = history.columns
    o = history.filter(F.col(valid_to).isNull()).select(F.col(key).alias("_k"), F.struct(*cols).alias("_o"))
    b = batch.select(F.col(key).alias("_k"), F.struct(*batch.columns).alias("_b"))
    j = o.join(b, "_k", "full_outer")
    has_o, has_b = F.col("_o").isNotNull(), F.col("_b").isNotNull()
    newer = ~has_o | (F.col("_b")[ts] > F.col("_o")[valid_from])
    change = has_b & newer & (~has_o | differs([F.col("_b")[c] for c in check_cols],
                                               [F.col("_o")[c] for c in check_cols]))
    kept = F.struct(*[(F.when(change, F.col("_b")[ts]).otherwise(F.col("_o")[valid_to]) if c == valid_to
                       else F.col("_o")[c]).alias(c) for c in cols])
    opened = F.struct(*[(F.col("_b")[ts] if c == valid_from
                         else F.lit(None).cast(history.schema[valid_to].dataType) if c == valid_to
                         else F.col("_b")[c]).alias(c) for c in cols])
    rows = j.select(F.explode(F.array(F.when(has_o, kept), F.when(change, opened))).alias("_r"))
    return rows.filter(F.col("_r").isNotNull()).select("_r.*")
