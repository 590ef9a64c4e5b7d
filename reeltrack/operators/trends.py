"""Trend dimensions: current, first and previous values of metrics and their changes.

For a metric ``x`` of a key:

- ``first_x``: x of the earliest version, even when null;
- ``previous_x``: x of the version before the latest, or the current x when there is
  none or it is null;
- ``x_change_since_first``: current minus first, null if either is null;
- ``x_change_since_last``: current minus ``previous_x``.

*Previous* means previous version, not previous load: a change persists through loads
that change nothing and drops to 0 when only another checked metric changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.operators.scd2 import version_starts


def _trend_columns(cur, first, prev, metrics: Sequence[str]) -> list:
    cols = []
    for m in metrics:
        c = cur(m)
        previous = F.coalesce(prev[m], c)
        cols.append((f"first_{m}", first[m]))
        cols.append((f"previous_{m}", previous))
        cols.append((f"{m}_change_since_first", c - first[m]))
        cols.append((f"{m}_change_since_last", c - previous))
    return cols


def trends_from_rows(rows: DataFrame, key: str, ts: str, metrics: Sequence[str],
                     current_cols: Sequence[str]) -> DataFrame:
    """Trend dimension straight from per-load rows (one row per key and load).

    One shuffle on the key: a window marks the rows that open versions (each knows the
    values of the version it replaces), and an aggregation on the same partitioning
    takes the current row, the first version and the version before the latest.
    """
    marked = version_starts(rows, key, ts, metrics)
    agg = marked.groupBy(key).agg(
        F.max_by(F.struct(*current_cols), F.col(ts)).alias("_cur"),
        F.min_by(F.struct(*metrics), F.col(ts)).alias("_first"),
        F.max_by(F.col("_prev"), F.when(F.col("_opens"), F.col(ts))).alias("_prevv"),
    )
    cols = [F.col(key)] + [F.col("_cur")[c].alias(c) for c in current_cols]
    extra = _trend_columns(lambda m: F.col("_cur")[m], F.col("_first"), F.col("_prevv"), metrics)
    return agg.select(*cols, *[e.alias(n) for n, e in extra])


def trends_from_history(current: DataFrame, history: DataFrame, key: str,
                        metrics: Sequence[str], current_cols: Sequence[str],
                        valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Trend dimension from a stored current table and its type-2 history.

    Every key of ``current`` is kept (a left join); the history is reduced to one row
    per key by aggregation, without sorting.
    """
    h = history.groupBy(key).agg(
        F.min_by(F.struct(*metrics), F.col(valid_from)).alias("_first"),
        F.max_by(F.struct(*metrics), F.when(F.col(valid_to).isNotNull(), F.col(valid_from))).alias("_prevv"),
    )
    joined = current.select(key, *current_cols).join(h, on=key, how="left")
    extra = _trend_columns(lambda m: F.col(m), F.col("_first"), F.col("_prevv"), metrics)
    return joined.select(F.col(key), *[F.col(c) for c in current_cols], *[e.alias(n) for n, e in extra])
