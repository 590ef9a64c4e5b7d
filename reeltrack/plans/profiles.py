"""Per-load profiles of the raw batches, exact and approximate.

The approximate profile uses HyperLogLog++ (``approx_count_distinct``) and the
Greenwald-Khanna sketch (``percentile_approx``): both merge partial states across
tasks, so their cost stays flat per load however large the load grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.functions.json_bodies import parse_credited_ids
from reeltrack.plans import raw
from reeltrack.plans.responses import usable
from reeltrack.sources.landings import Landings

# Relative standard deviation of the distinct-count sketch: 1%, so the stated 5%
# error bound is five standard deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def batch_profile(ld: Landings) -> DataFrame:
    tables = [
        ("raw_movies", raw.raw_movies(ld.listing, ld.details), 13, "movie_id"),
        ("raw_people", raw.raw_people(ld.credits), 7, "person_id"),
        ("raw_movie_credits", raw.raw_movie_credits(ld.credits), 9, "credit_id"),
        ("raw_movie_genres", raw.raw_movie_genres(ld.listing), 3, "movie_id"),
        ("raw_genres", raw.raw_genres(ld.genre_lists), 3, "genre_id"),
    ]
    parts = [df.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("row_count"),
                                         F.count_distinct(key).alias("distinct_keys"))
             .select("loaded_at", F.lit(name).alias("table_name"), "row_count",
                     F.lit(ncols).cast("int").alias("column_count"), "distinct_keys")
             for name, df, ncols, key in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_profile_approx(listing: DataFrame, credits: DataFrame) -> DataFrame:
    records = (raw.landed_listing(listing).groupBy("load_ts")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("approx_movies")))
    people = (usable(credits)
              .select("load_ts", F.explode(F.array(parse_credited_ids(F.col("body")))).alias("named"))  # parses once
              .select("load_ts", F.explode(F.concat(*[F.coalesce(F.col(f"named.{section}.id"), F.array().cast("array<bigint>"))
                                                      for section in ("cast", "crew")])).alias("person_id"))
              .groupBy("load_ts")
              .agg(F.approx_count_distinct("person_id", DISTINCT_RSD).cast("double").alias("approx_people")))
    return (records.join(people, "load_ts", "left")
            .select("load_ts", "records", "approx_movies",
                    F.coalesce(F.col("approx_people"), F.lit(0.0)).alias("approx_people")))


def popularity_quantiles_approx(listing: DataFrame) -> DataFrame:
    rows = raw.listed_movies(listing).filter(F.col("popularity").isNotNull())
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy(F.col("loaded_at").alias("load_ts"))
            .agg(F.count(F.lit(1)).alias("movies"), q.alias("_q"))
            .select("load_ts", "movies", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


#: Ranges that a load's values are dealt into to find exact ranks.
RANGES = 200


def popularity_percentiles_exact(listing: DataFrame) -> DataFrame:
    """Per load, the popularity at rank ``ceil(q * movies)`` for q = 0.5, 0.9 and 0.99.

    Equal values are counted first and dealt into ranges. The ranges' counts tell where each rank
    lies, so only the values of those few ranges are put in order. The cuts between ranges are
    approximate, which affects how even the ranges are and not the result.
    """
    values = (raw.listed_movies(listing).filter(F.col("popularity").isNotNull())
              .groupBy(F.col("loaded_at").alias("load_ts"), "popularity").agg(F.count(F.lit(1)).alias("n")))
    loads = values.groupBy("load_ts").agg(
        F.sum("n").alias("movies"),
        F.percentile_approx("popularity", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("cuts"))
    dealt = (values.join(F.broadcast(loads), "load_ts")  # one row per load
             .withColumn("range", F.size(F.filter("cuts", lambda cut: cut <= F.col("popularity")))).drop("cuts"))
    up_to = lambda *keys: F.sum("n").over(Window.partitionBy("load_ts", *keys[:-1]).orderBy(keys[-1])
                                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranges = (dealt.groupBy("load_ts", "movies", "range").agg(F.sum("n").alias("n"))
              .withColumn("before", up_to("range") - F.col("n")))
    ranks = {name: F.expr(f"(movies * {part} + {whole - 1}) div {whole}") for name, part, whole in
             (("p50", 1, 2), ("p90", 9, 10), ("p99", 99, 100))}
    asked = (ranges.select("load_ts", "range", "before", "n", F.explode(F.array(*(
        F.struct(F.lit(name).alias("name"), rank.alias("rank")) for name, rank in ranks.items()))).alias("q"))
        .filter("q.rank > before and q.rank <= before + n").select("load_ts", "range", "before", "q.name", "q.rank"))
    reached = (dealt.join(F.broadcast(asked), ["load_ts", "range"])  # three rows per load
               .withColumn("reached", F.col("before") + up_to("name", "popularity")).filter("reached >= rank"))
    at = lambda name: F.min(F.when(F.col("name") == name, F.col("popularity"))).alias(name)
    return reached.groupBy("load_ts", "movies").agg(*map(at, ranks))
