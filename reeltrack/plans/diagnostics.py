"""Diagnostics of the landed data: arrival order, conflicts, bad values, drops and
the fetch plan.

Numbering records in arrival order inside a load is done without a window over the
whole load: records are counted per page, pages get running offsets from a two-level
prefix sum (within blocks of pages, then over block totals), and records are
numbered inside their page. No window partition holds more than one block of pages,
one load's block totals, or one page's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.functions.dates import is_valid_date_text
from reeltrack.functions.paths import ENDPOINTS, request_path
from reeltrack.operators.dedup import keep_last
from reeltrack.plans import raw
from reeltrack.plans.responses import chosen_credit_entries


PAGE_BLOCK = 1024


def page_offsets(records: DataFrame, group: str = "load_ts", block: int = PAGE_BLOCK) -> DataFrame:
    """``(group, page, _offset)``: records of the group on earlier pages."""
    before = Window.unboundedPreceding
    per_page = (records.groupBy(group, "page").agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_block", F.floor(F.col("page") / block)))
    in_block = per_page.select(
        group, "page", "_block",
        F.coalesce(F.sum("_n").over(Window.partitionBy(group, "_block").orderBy("page").rowsBetween(before, -1)),
                   F.lit(0)).alias("_in_block"))
    totals = per_page.groupBy(group, "_block").agg(F.sum("_n").alias("_t"))
    block_start = totals.select(
        group, "_block",
        F.coalesce(F.sum("_t").over(Window.partitionBy(group).orderBy("_block").rowsBetween(before, -1)),
                   F.lit(0)).alias("_block_start"))
    return (in_block.join(block_start, [group, "_block"])
            .select(group, "page", (F.col("_block_start") + F.col("_in_block")).alias("_offset")))


def number_in_arrival_order(records: DataFrame, group: str = "load_ts") -> DataFrame:
    """Add ``ord``: 1, 2, ... per ``group`` in order of page, position, fetched_at,
    fetch_id. ``records`` must hold no copies."""
    offsets = page_offsets(records, group)
    w_in_page = Window.partitionBy(group, "page").orderBy("position", "fetched_at", "fetch_id")
    numbered = records.withColumn("_in_page", F.row_number().over(w_in_page))
    return (numbered.join(offsets, [group, "page"])
            .withColumn("ord", (F.col("_offset") + F.col("_in_page")).cast("bigint"))
            .drop("_offset", "_in_page"))


def movie_rank_history(listing: DataFrame) -> DataFrame:
    ranked = number_in_arrival_order(raw.landed_listing(listing))
    return (ranked.groupBy("load_ts", F.col("id").alias("movie_id"))
            .agg(F.min("ord").alias("best_rank"), F.count(F.lit(1)).alias("appearances"),
                 F.count_distinct("page").alias("pages")))


def listing_preview(listing: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` records of each load in arrival order. The rank filter is planned
    as a per-task group limit before the shuffle, so a load never gathers in one task;
    copies share a rank and are dropped from the few rows left."""
    w = Window.partitionBy("load_ts").orderBy("page", "position", "fetched_at", "fetch_id")
    top = listing.withColumn("ord", F.dense_rank().over(w)).filter(F.col("ord") <= n)
    return (top.dropDuplicates(["fetch_id", "position"])
            .select("load_ts", F.col("ord").cast("int").alias("ord"), "page", "position", "fetch_id",
                    "id", "title", "popularity"))


def paged_scan(listing: DataFrame, load_ts, first: int = 1, last: int = 25) -> DataFrame:
    """Records of one load whose page lies in ``first..last``, copies removed,
    numbered in page order."""
    scoped = listing.filter((F.col("load_ts") == F.lit(load_ts).cast("timestamp_ntz"))
                            & F.col("page").between(first, last))
    numbered = number_in_arrival_order(raw.landed_listing(scoped))
    return numbered.select("ord", "fetch_id", "page", "position", "fetched_at", "id", "title",
                           "original_title", "release_date", "original_language", "vote_average",
                           "vote_count", "popularity", "adult", "genre_ids")


_LISTING_VALUES = ["title", "original_title", "release_date", "original_language", "vote_average",
                   "vote_count", "popularity", "adult", "genre_ids"]


def listing_conflicts(listing: DataFrame) -> DataFrame:
    """Movies listed several times in one load with differing values, and the record
    the keep-last rule keeps."""
    recs = raw.landed_listing(listing)
    return (recs.groupBy("load_ts", "id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.struct(*_LISTING_VALUES)).alias("versions"),
                 F.max_by(F.struct("fetch_id", "position"), F.struct(*raw.LISTING_ORDER)).alias("_kept"))
            .filter(F.col("versions") > 1)
            .select("load_ts", F.col("id").alias("movie_id"), "records", "versions",
                    F.col("_kept.fetch_id").alias("kept_fetch_id"),
                    F.col("_kept.position").alias("kept_position")))


def person_conflicts(credits: DataFrame) -> DataFrame:
    e = chosen_credit_entries(credits).filter(F.col("person_id").isNotNull())
    return (e.groupBy("load_ts", "person_id")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct(F.struct("name", "known_for_department", "gender", "popularity",
                                           "profile_path")).alias("versions"))
            .filter(F.col("versions") > 1))


def release_date_rejects(listing: DataFrame) -> DataFrame:
    recs = raw.landed_listing(listing)
    bad = recs.filter(F.col("release_date").isNotNull() & ~is_valid_date_text(F.col("release_date")))
    return bad.groupBy("release_date").agg(F.count(F.lit(1)).alias("records"),
                                           F.count_distinct("id").alias("movies"))


def indexed_loads(listing: DataFrame) -> DataFrame:
    """``(load_ts, load_idx)``: distinct loads numbered from 1. One row per tracker run,
    so the unpartitioned numbering window sees a handful of rows."""
    loads = listing.select("load_ts").distinct()
    return loads.withColumn("load_idx", F.row_number().over(Window.orderBy("load_ts")))


def dropped_movies(stg_movies: DataFrame, listing: DataFrame) -> DataFrame:
    """Movies in staging whose latest load is older than the latest load listed, with
    the number of later loads that missed them."""
    loads = indexed_loads(listing)
    later = loads.select(F.col("load_ts").alias("loaded_at"),
                         (F.count(F.lit(1)).over(Window.partitionBy()) - F.col("load_idx"))
                         .cast("bigint").alias("loads_missed"))
    return (stg_movies.join(F.broadcast(later), "loaded_at")
            .filter(F.col("loads_missed") > 0)
            .select("movie_id", "title", F.col("loaded_at").alias("last_loaded_at"), "loads_missed"))


def fetch_plan(listing: DataFrame) -> DataFrame:
    keys = listing.filter(F.col("id").isNotNull()).select("load_ts", F.col("id").alias("movie_id")).distinct()
    plan = keys.select("load_ts", "movie_id", F.explode(F.array(*[F.lit(e) for e in ENDPOINTS])).alias("endpoint"))
    path = F.when(F.col("endpoint") == "details", request_path("details", F.col("movie_id"))).otherwise(
        request_path("credits", F.col("movie_id")))
    return plan.select("load_ts", "endpoint", "movie_id", path.alias("path"))


_CREDIT_VALUES = ["movie_id", "person_id", "credit_type", "character_name", "department", "job", "cast_order"]


def credit_changes(raw_credits: DataFrame) -> DataFrame:
    return (raw_credits.filter(F.col("credit_id").isNotNull())
            .groupBy("credit_id")
            .agg(F.count_distinct("loaded_at").alias("loads"),
                 F.count_distinct(F.struct(*_CREDIT_VALUES)).alias("versions"),
                 F.min("loaded_at").alias("first_seen"), F.max("loaded_at").alias("last_seen"))
            .filter(F.col("versions") > 1))


def lookup_scan(genre_lists: DataFrame) -> DataFrame:
    """Every fetched genre list flattened, repeated fetches included."""
    return (genre_lists.select("load_ts", "fetched_at", F.posexplode("genres").alias("ordinal", "g"))
            .select("load_ts", "fetched_at", F.col("ordinal").cast("int").alias("ordinal"),
                    F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name")))
