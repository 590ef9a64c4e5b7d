"""Landed data: the four tables a load leaves behind, read with explicit schemas.

A *load* is one run of the tracker, identified by ``load_ts``. It scans a ranked listing
page by page (``listing_records``), requests details and credits for every listed movie
(``detail_responses``, ``credit_responses``) and fetches the genre list (``genre_lists``).
Rows are stored in fetch order, so a late page or retry of one load can follow rows of
the next load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("page", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("adult", T.BooleanType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

GENRE_LIST_SCHEMA = T.StructType([
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("genres", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]))),
])

SCHEMAS = {
    "listing_records": LISTING_SCHEMA,
    "detail_responses": RESPONSE_SCHEMA,
    "credit_responses": RESPONSE_SCHEMA,
    "genre_lists": GENRE_LIST_SCHEMA,
}


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table (a Parquet file or folder ``{root}/{name}.parquet``).

    The schema is explicit, so an empty or all-null landing keeps its types and a
    drifted file fails loudly instead of changing the plan.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_records_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON records (one object per line) with an explicit schema: a missing field is
    null and extra fields are ignored, and an empty folder keeps its types."""
    return spark.read.schema(schema).json(path)


@dataclass(frozen=True)
class Landings:
    """The four landed tables of a tracker, as lazy DataFrames."""

    listing: DataFrame
    details: DataFrame
    credits: DataFrame
    genre_lists: DataFrame

    def until(self, as_of) -> "Landings":
        """Only rows of loads at or before ``as_of`` (late rows of later loads excluded)."""
        return self._where(F.col("load_ts") <= F.lit(as_of).cast("timestamp_ntz"))

    def only(self, load_ts) -> "Landings":
        """Only rows of one load."""
        return self.among([load_ts])

    def among(self, loads: list) -> "Landings":
        """Only rows of some loads."""
        return self._where(F.col("load_ts").isin([F.lit(x).cast("timestamp_ntz") for x in loads]))

    def without(self, load_ts) -> "Landings":
        """Only rows of other loads."""
        return self._where(F.col("load_ts") != F.lit(load_ts).cast("timestamp_ntz"))

    def _where(self, cond: Column) -> "Landings":
        return Landings(self.listing.filter(cond), self.details.filter(cond),
                        self.credits.filter(cond), self.genre_lists.filter(cond))


def load_landings(spark: SparkSession, root: str) -> Landings:
    """Read the four landed tables found under ``root``."""
    return Landings(
        listing=read_landing(spark, root, "listing_records"),
        details=read_landing(spark, root, "detail_responses"),
        credits=read_landing(spark, root, "credit_responses"),
        genre_lists=read_landing(spark, root, "genre_lists"),
    )


def all_loads(ld: Landings) -> list:
    """Sorted distinct ``load_ts`` over the four landed tables."""
    parts = [df.select("load_ts") for df in (ld.listing, ld.details, ld.credits, ld.genre_lists)]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return [r.load_ts for r in u.distinct().orderBy("load_ts").collect()]
