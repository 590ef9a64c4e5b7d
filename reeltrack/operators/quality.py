"""Declarative data-quality checks.

``check_not_null``, ``check_unique`` and ``check_relationship`` return the offending
rows (no rows means the check passes). ``run_checks`` counts failures of many checks
in one Spark job: each check is a small aggregate and the results are unioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their count."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_relationship(child: DataFrame, column: str, parent: DataFrame,
                       parent_column: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``column`` has no equal ``parent_column``."""
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, on=column, how="left_anti")


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is not_null, unique or relationships."""

    table: str
    column: str
    kind: str
    parent_table: str | None = None
    parent_column: str | None = None


def _failures(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[check.table]
    if check.kind == "not_null":
        failing = df.agg(F.count_if(F.col(check.column).isNull()).alias("failures"))
    elif check.kind == "unique":
        failing = check_unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "relationships":
        failing = (check_relationship(df, check.column, tables[check.parent_table], check.parent_column)
                   .agg(F.count(F.lit(1)).alias("failures")))
    else:
        raise ValueError(f"unknown check {check.kind!r}")
    return failing.select(F.lit(check.table).alias("table_name"),
                          F.lit(check.column).alias("column_name"),
                          F.lit(check.kind).alias("check_name"),
                          F.col("failures").cast("bigint").alias("failures"))


def _not_null_failures(table: str, columns: list[str], df: DataFrame) -> DataFrame:
    """All not-null checks of one table in a single scan, one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("failures"))
                     for i, c in enumerate(columns)])
    return counts.select(F.explode(rows).alias("r")).select(
        F.lit(table).alias("table_name"), F.col("r.column_name").alias("column_name"),
        F.lit("not_null").alias("check_name"), F.col("r.failures").alias("failures"))


def run_checks(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, check_name, failures, passed)``, one row per check.
    Not-null checks of one table share a scan; the others are one aggregate each."""
    not_null: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            not_null.setdefault(c.table, []).append(c.column)
    parts = [_not_null_failures(t, cols, tables[t]) for t, cols in not_null.items()]
    parts += [_failures(c, tables) for c in checks if c.kind != "not_null"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
