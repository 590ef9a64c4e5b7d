"""Per-load raw tables: what one load's landings flatten into.

Every table is built for all loads at once and carries ``loaded_at`` (the load's
``load_ts``), so one load's batch is a filter on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.functions.dates import lenient_date
from reeltrack.operators.dedup import drop_copies, keep_first, keep_last
from reeltrack.plans.responses import chosen_credit_entries, chosen_details

# Arrival order of listing records inside a load.
LISTING_ORDER = ["page", "position", "fetched_at", "fetch_id"]
# Identity of a landed listing record: rows equal on these are copies.
LISTING_IDENTITY = ["fetch_id", "position"]
LISTING_FIELDS = ["title", "original_title", "release_date", "original_language",
                  "vote_average", "vote_count", "popularity", "adult"]

RAW_MOVIES_COLUMNS = ["movie_id", "title", "original_title", "release_date", "original_language",
                      "average_rating", "rating_count", "popularity", "adult", "budget",
                      "revenue", "runtime", "loaded_at"]
RAW_PEOPLE_COLUMNS = ["person_id", "person_name", "known_for_department", "gender",
                      "popularity", "profile_path", "loaded_at"]
RAW_CREDITS_COLUMNS = ["credit_id", "movie_id", "person_id", "credit_type", "character_name",
                       "department", "job", "cast_order", "loaded_at"]
RAW_MOVIE_GENRES_COLUMNS = ["movie_id", "genre_id", "loaded_at"]
RAW_GENRES_COLUMNS = ["genre_id", "genre_name", "loaded_at"]
# Order of credit entries inside one load: movie, cast before crew, array position.
CREDIT_ORDER = ["movie_id", "section_order", "entry_pos"]


def landed_listing(listing: DataFrame) -> DataFrame:
    """Listing records with landed copies removed."""
    return drop_copies(listing, LISTING_IDENTITY)


def listed_movies(listing: DataFrame) -> DataFrame:
    """One row per ``(loaded_at, movie_id)``: the record last in arrival order, mapped
    to movie columns. Equals ``raw_movies`` without the details columns; the history
    and dimensions need nothing more, so they skip the details join."""
    latest = keep_last(listing, ["load_ts", "id"], LISTING_ORDER, cols=LISTING_FIELDS)
    return latest.select(
        F.col("id").alias("movie_id"), "title", "original_title",
        lenient_date(F.col("release_date")).alias("release_date"), "original_language",
        F.col("vote_average").alias("average_rating"), F.col("vote_count").alias("rating_count"),
        "popularity", "adult", F.col("load_ts").alias("loaded_at"))


def raw_movies(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Listed movies with the integer fields of their chosen details body (null when
    no body was chosen). Both sides are already partitioned by load and movie."""
    d = chosen_details(details).select(F.col("load_ts").alias("loaded_at"), "movie_id",
                                       "budget", "revenue", "runtime")
    return listed_movies(listing).join(d, ["loaded_at", "movie_id"], "left").select(*RAW_MOVIES_COLUMNS)


def credit_rows(credits: DataFrame) -> DataFrame:
    """Every cast and crew entry of each load's chosen credits bodies, as credit rows
    plus the order columns ``section_order`` and ``entry_pos``."""
    return credit_rows_from_entries(chosen_credit_entries(credits))


def credit_rows_from_entries(e: DataFrame) -> DataFrame:
    """:func:`credit_rows` from already parsed credit entries."""
    return e.select(
        "credit_id", "movie_id", "person_id",
        F.upper(F.col("section")).alias("credit_type"),
        F.col("character").alias("character_name"), "department", "job", "cast_order",
        F.col("load_ts").alias("loaded_at"), "section_order", "entry_pos")


def raw_movie_credits(credits: DataFrame) -> DataFrame:
    """One row per entry, not deduplicated."""
    return credit_rows(credits).select(*RAW_CREDITS_COLUMNS)


def raw_people(credits: DataFrame) -> DataFrame:
    """One row per ``(loaded_at, person_id)``: the first entry naming the person in the
    order movie, cast before crew, array position. A prolific person reduces inside
    each map task before the shuffle."""
    return people_from_entries(chosen_credit_entries(credits))


def people_from_entries(entries: DataFrame) -> DataFrame:
    """:func:`raw_people` from already parsed credit entries (``load_ts`` keyed)."""
    e = entries.filter(F.col("person_id").isNotNull())
    first = keep_first(e, ["load_ts", "person_id"], CREDIT_ORDER,
                       cols=["name", "known_for_department", "gender", "popularity", "profile_path"])
    return first.select("person_id", F.col("name").alias("person_name"), "known_for_department",
                        "gender", "popularity", "profile_path", F.col("load_ts").alias("loaded_at"))


def raw_movie_genres(listing: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, genre_id)`` per load over every listing record, superseded
    ones included. Null and empty arrays give no pairs; null elements are skipped."""
    ids = F.array_distinct(F.filter(F.col("genre_ids"), lambda x: x.isNotNull()))
    return (listing.select(F.col("load_ts").alias("loaded_at"), F.col("id").alias("movie_id"),
                           F.explode(ids).alias("genre_id"))
            .distinct()
            .select(*RAW_MOVIE_GENRES_COLUMNS))


def latest_genre_fetch(genre_lists: DataFrame) -> DataFrame:
    """Per load, the genre list of its latest fetch."""
    return keep_last(genre_lists, ["load_ts"], ["fetched_at"], cols=["genres"])


def raw_genres_with_ordinal(genre_lists: DataFrame) -> DataFrame:
    """:func:`raw_genres` plus each element's position in its list."""
    return (latest_genre_fetch(genre_lists)
            .select(F.col("load_ts").alias("loaded_at"), F.posexplode("genres").alias("ordinal", "g"))
            .select(F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name"), "loaded_at",
                    "ordinal"))


def raw_genres(genre_lists: DataFrame) -> DataFrame:
    """One row per element of each load's latest genre list, as sent."""
    return raw_genres_with_ordinal(genre_lists).select(*RAW_GENRES_COLUMNS)
