"""Staging, history, dimensions, lookup and bridges computed over all loads at once.

These are the pure, one-pass forms: equal to applying the loads one by one (see
``reeltrack.plans.refresh`` for the stored, per-load form) but planned as a handful of
shuffles, which is what a backfill or an audit over the whole history wants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.operators.dedup import keep_last
from reeltrack.operators.scd2 import scd2_backfill
from reeltrack.operators.trends import trends_from_history, trends_from_rows
from reeltrack.plans.raw import (CREDIT_ORDER, RAW_CREDITS_COLUMNS, RAW_GENRES_COLUMNS,
                                 credit_rows, listed_movies, raw_genres, raw_genres_with_ordinal,
                                 raw_movie_genres,
                                 raw_people)

MOVIE_METRICS = ["popularity", "average_rating", "rating_count"]
PERSON_METRICS = ["popularity"]

STG_MOVIES_COLUMNS = ["movie_id", "title", "original_title", "release_date", "original_language",
                      "average_rating", "rating_count", "popularity", "adult", "loaded_at"]
STG_PEOPLE_COLUMNS = ["person_id", "person_name", "known_for_department", "gender",
                      "popularity", "profile_path", "loaded_at"]
MOVIES_SNAPSHOT_COLUMNS = STG_MOVIES_COLUMNS + ["valid_from", "valid_to"]
PEOPLE_SNAPSHOT_COLUMNS = STG_PEOPLE_COLUMNS + ["valid_from", "valid_to"]

_MOVIE_CURRENT = ["title", "original_title", "release_date", "original_language", "adult",
                  "popularity", "average_rating", "rating_count", "loaded_at"]
DIM_MOVIES_COLUMNS = (["movie_id"] + _MOVIE_CURRENT[:-1]
                      + [f"first_{m}" for m in MOVIE_METRICS]
                      + [f"previous_{m}" for m in MOVIE_METRICS]
                      + [f"{m}_change_since_first" for m in MOVIE_METRICS]
                      + [f"{m}_change_since_last" for m in MOVIE_METRICS]
                      + ["loaded_at"])
_PERSON_CURRENT = ["person_name", "known_for_department", "gender", "popularity", "loaded_at"]
DIM_PEOPLE_COLUMNS = ["person_id", "person_name", "known_for_department", "gender", "popularity",
                      "first_popularity", "previous_popularity", "popularity_change_since_first",
                      "popularity_change_since_last", "loaded_at"]
BRIDGE_MOVIE_GENRES_COLUMNS = ["movie_id", "genre_id", "loaded_at"]
BRIDGE_MOVIE_CREDITS_COLUMNS = RAW_CREDITS_COLUMNS


def stg_movies(listing: DataFrame) -> DataFrame:
    """Every movie ever listed with its row from the latest load that listed it."""
    return keep_last(listed_movies(listing), ["movie_id"], ["loaded_at"]).select(*STG_MOVIES_COLUMNS)


def stg_people(credits: DataFrame) -> DataFrame:
    """Every person ever credited with its row from the latest load that had it."""
    return keep_last(raw_people(credits), ["person_id"], ["loaded_at"]).select(*STG_PEOPLE_COLUMNS)


def movies_snapshot_from_rows(rows: DataFrame) -> DataFrame:
    return scd2_backfill(rows, "movie_id", "loaded_at", MOVIE_METRICS).select(*MOVIES_SNAPSHOT_COLUMNS)


def movies_snapshot(listing: DataFrame) -> DataFrame:
    return movies_snapshot_from_rows(listed_movies(listing))


def people_snapshot(credits: DataFrame) -> DataFrame:
    return scd2_backfill(raw_people(credits), "person_id", "loaded_at",
                         PERSON_METRICS).select(*PEOPLE_SNAPSHOT_COLUMNS)


def dim_movies_from_rows(rows: DataFrame) -> DataFrame:
    """Movie dimension from per-load movie rows (``listed_movies`` or ``raw_movies``)."""
    return trends_from_rows(rows, "movie_id", "loaded_at", MOVIE_METRICS,
                            _MOVIE_CURRENT).select(*DIM_MOVIES_COLUMNS)


def dim_movies(listing: DataFrame) -> DataFrame:
    """Movie dimension over all loads, in one shuffle on ``movie_id`` after the
    per-load pick."""
    return dim_movies_from_rows(listed_movies(listing))


def dim_movies_stored(stg: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Movie dimension from stored staging and history tables."""
    return trends_from_history(stg, snapshot, "movie_id", MOVIE_METRICS,
                               _MOVIE_CURRENT).select(*DIM_MOVIES_COLUMNS)


def dim_people_from_rows(rows: DataFrame) -> DataFrame:
    return trends_from_rows(rows, "person_id", "loaded_at", PERSON_METRICS,
                            _PERSON_CURRENT).select(*DIM_PEOPLE_COLUMNS)


def dim_people(credits: DataFrame) -> DataFrame:
    return dim_people_from_rows(raw_people(credits))


def dim_people_stored(stg: DataFrame, snapshot: DataFrame) -> DataFrame:
    return trends_from_history(stg, snapshot, "person_id", PERSON_METRICS,
                               _PERSON_CURRENT).select(*DIM_PEOPLE_COLUMNS)


def ref_genres_from_raw(raw: DataFrame, fetched: DataFrame) -> DataFrame:
    """Genres of the latest load in ``fetched`` (``loaded_at`` of every load with a fetch)."""
    latest = fetched.agg(F.max("loaded_at").alias("loaded_at"))
    return raw.join(F.broadcast(latest), "loaded_at").select(*RAW_GENRES_COLUMNS)


def ref_genres(genre_lists: DataFrame) -> DataFrame:
    """The genre list of the latest load that fetched one; empty if that fetch was."""
    return ref_genres_from_raw(raw_genres(genre_lists), genre_lists.select(F.col("load_ts").alias("loaded_at")))


def ref_genres_with_ordinal(genre_lists: DataFrame) -> DataFrame:
    """:func:`ref_genres` plus each element's position in the list."""
    latest = genre_lists.agg(F.max("load_ts").alias("loaded_at"))
    return raw_genres_with_ordinal(genre_lists).join(F.broadcast(latest), "loaded_at")


def bridge_movie_genres(listing: DataFrame) -> DataFrame:
    """Every pair ever listed, stamped with the latest load that listed it."""
    return (raw_movie_genres(listing).groupBy("movie_id", "genre_id")
            .agg(F.max("loaded_at").alias("loaded_at")))


def bridge_from_credit_rows(rows: DataFrame) -> DataFrame:
    """Latest row per non-null ``credit_id``: greatest load, then last in the order
    movie, cast before crew, array position."""
    return keep_last(rows.filter(F.col("credit_id").isNotNull()), ["credit_id"],
                     ["loaded_at"] + CREDIT_ORDER,
                     cols=[c for c in BRIDGE_MOVIE_CREDITS_COLUMNS if c != "credit_id"]
                     ).select(*BRIDGE_MOVIE_CREDITS_COLUMNS)


def bridge_movie_credits(credits: DataFrame) -> DataFrame:
    return bridge_from_credit_rows(credit_rows(credits))
