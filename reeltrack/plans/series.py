"""Time series over loads: metric series, churn of listings and genre pairs, genre
series, version statistics, genre-list history, snapshot deltas and as-of rebuilds.

Comparisons with "the previous load" use load numbers (``load_idx``, from a table of
one row per load) and windows partitioned by the entity key, so each window partition
holds one entity's loads.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.operators.scd2 import scd2_changes, version_starts
from reeltrack.plans import marts, raw
from reeltrack.plans.diagnostics import indexed_loads


def movie_metric_series(listing: DataFrame) -> DataFrame:
    rows = raw.listed_movies(listing)
    w = Window.partitionBy("movie_id").orderBy("loaded_at")
    return rows.select(
        "loaded_at", "movie_id", "popularity", "average_rating", "rating_count",
        F.lag("loaded_at").over(w).alias("prev_loaded_at"),
        (F.col("popularity") - F.lag("popularity").over(w)).alias("popularity_delta"))


def person_metric_series(credits: DataFrame) -> DataFrame:
    """Per person and load that credited them: popularity as loaded and its change
    since the previous load that credited them (loads without the person skipped)."""
    rows = raw.raw_people(credits)
    w = Window.partitionBy("person_id").orderBy("loaded_at")
    return rows.select(
        "loaded_at", "person_id", "popularity",
        F.lag("loaded_at").over(w).alias("prev_loaded_at"),
        (F.col("popularity") - F.lag("popularity").over(w)).alias("popularity_delta"))


def _presence(rows: DataFrame, loads: DataFrame, keys: list[str]) -> DataFrame:
    """Rows ``keys, load_idx`` with ``_prev_idx`` and ``_next_idx`` of the same key."""
    r = rows.join(F.broadcast(loads), rows["loaded_at"] == loads["load_ts"]).drop("load_ts")
    w = Window.partitionBy(*keys).orderBy("load_idx")
    return (r.withColumn("_prev_idx", F.lag("load_idx").over(w))
            .withColumn("_next_idx", F.lead("load_idx").over(w)))


def genre_pair_churn(listing: DataFrame) -> DataFrame:
    loads = indexed_loads(listing)
    p = _presence(raw.raw_movie_genres(listing), loads, ["movie_id", "genre_id"])
    here = p.groupBy("load_idx").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("_prev_idx").isNull() | (F.col("_prev_idx") != F.col("load_idx") - 1)).alias("added"))
    gone = (p.filter(F.col("_next_idx").isNull() | (F.col("_next_idx") != F.col("load_idx") + 1))
            .groupBy((F.col("load_idx") + 1).alias("load_idx")).agg(F.count(F.lit(1)).alias("removed")))
    out = (loads.join(here, "load_idx", "left").join(gone, "load_idx", "left"))
    return out.select("load_ts", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                      F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                      F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"))


def genre_load_series(listing: DataFrame) -> DataFrame:
    pairs = raw.raw_movie_genres(listing)
    pop = raw.listed_movies(listing).select("loaded_at", "movie_id", "popularity")
    return (pairs.join(pop, ["loaded_at", "movie_id"], "left")
            .groupBy("loaded_at", "genre_id")
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("popularity").alias("sum_popularity")))


def listing_churn(listing: DataFrame) -> DataFrame:
    loads = indexed_loads(listing)
    rows = version_starts(raw.listed_movies(listing), "movie_id", "loaded_at", marts.MOVIE_METRICS)
    p = _presence(rows.select("movie_id", "loaded_at", "_opens"), loads, ["movie_id"])
    new = F.col("_prev_idx").isNull()
    here = p.groupBy("load_idx").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(new).alias("new_movies"),
        F.count_if(~new & (F.col("_prev_idx") < F.col("load_idx") - 1)).alias("returning"),
        F.count_if(~new & F.col("_opens")).alias("changed"))
    gone = (p.filter(F.col("_next_idx").isNull() | (F.col("_next_idx") != F.col("load_idx") + 1))
            .groupBy((F.col("load_idx") + 1).alias("load_idx")).agg(F.count(F.lit(1)).alias("dropped")))
    out = loads.join(here, "load_idx", "left").join(gone, "load_idx", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select("load_ts", z("listed").alias("listed"), z("new_movies").alias("new_movies"),
                      z("returning").alias("returning"), z("dropped").alias("dropped"),
                      z("changed").alias("changed"),
                      (z("listed") - z("new_movies") - z("changed")).alias("unchanged"))


def version_stats(listing: DataFrame) -> DataFrame:
    rows = version_starts(raw.listed_movies(listing), "movie_id", "loaded_at", marts.MOVIE_METRICS)
    return rows.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("loads_listed"),
        F.count_if("_opens").alias("versions"),
        F.min("loaded_at").alias("first_seen"),
        F.max("loaded_at").alias("last_seen"),
        F.max(F.when(F.col("_opens"), F.col("loaded_at"))).alias("current_since"))


def genre_list_history(genre_lists: DataFrame) -> DataFrame:
    """Type-2 history of the genre list over loads that fetched one."""
    lists = raw.latest_genre_fetch(genre_lists)
    fetched = lists.select("load_ts").withColumn("load_idx", F.row_number().over(Window.orderBy("load_ts")))
    elems = (lists.select("load_ts", F.posexplode("genres").alias("ordinal", "g"))
             .select("load_ts", "ordinal", F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name"))
             .filter(F.col("genre_id").isNotNull()))
    first = (elems.groupBy("load_ts", "genre_id")
             .agg(F.min_by("genre_name", "ordinal").alias("genre_name")))
    r = first.join(F.broadcast(fetched), "load_ts")
    w = Window.partitionBy("genre_id").orderBy("load_idx")
    opens = (F.lag("load_idx").over(w).isNull()
             | (F.lag("load_idx").over(w) != F.col("load_idx") - 1)
             | ~F.col("genre_name").eqNullSafe(F.lag("genre_name").over(w)))
    marked = r.withColumn("_opens", opens.cast("int"))
    marked = marked.withColumn("_version", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy("genre_id", "_version").agg(
        F.min("load_ts").alias("valid_from"), F.max("load_idx").alias("_last_idx"),
        F.min_by("genre_name", "load_idx").alias("genre_name"))
    ends = fetched.select((F.col("load_idx") - 1).alias("_last_idx"), F.col("load_ts").alias("valid_to"))
    return (versions.join(F.broadcast(ends), "_last_idx", "left")
            .select("genre_id", "genre_name", "valid_from", "valid_to"))


def genre_rename_impact(listing: DataFrame, genre_lists: DataFrame) -> DataFrame:
    """Movie-genre pairs whose genre has another name in a load's list than in the list fetched
    before, for pairs that both loads listed. Both lists must hold the genre's id."""
    lists = raw.latest_genre_fetch(genre_lists)
    # One row per load that fetched a list, so the window is small.
    fetched = lists.select("load_ts", F.lag("load_ts").over(Window.orderBy("load_ts")).alias("before"))
    names = (raw.raw_genres_with_ordinal(genre_lists).filter(F.col("genre_id").isNotNull())
             .groupBy("loaded_at", "genre_id").agg(F.min_by(F.struct("genre_name"), "ordinal").alias("g"))
             .select("loaded_at", "genre_id", F.col("g.genre_name").alias("name")))
    new = names.join(fetched, names["loaded_at"] == fetched["load_ts"]).select("loaded_at", "before", "genre_id", F.col("name").alias("new_name"))
    old = names.select(F.col("loaded_at").alias("before"), "genre_id", F.col("name").alias("old_name"))
    renamed = (new.join(old, ["before", "genre_id"]).filter(~F.col("old_name").eqNullSafe(F.col("new_name")))
               .select(F.col("loaded_at").alias("renamed_at"), "before", "genre_id", "old_name", "new_name"))
    # A renamed genre looks for its pairs in two loads; a pair found in both was listed throughout.
    wanted = renamed.select("*", F.explode(F.array("before", "renamed_at")).alias("loaded_at"))
    return (raw.raw_movie_genres(listing).join(wanted, ["loaded_at", "genre_id"])
            .groupBy("renamed_at", "genre_id", "movie_id", "old_name", "new_name").count().filter("count = 2").drop("count"))


def snapshot_delta(listing: DataFrame, newest) -> tuple[DataFrame, DataFrame]:
    """``(prior, delta)``: the movie history built from loads before ``newest`` and the
    ``close``/``open`` rows that applying ``newest`` adds to it."""
    rows = raw.listed_movies(listing)
    at = F.lit(newest).cast("timestamp_ntz")
    prior = marts.movies_snapshot_from_rows(rows.filter(F.col("loaded_at") < at))
    batch = rows.filter(F.col("loaded_at") == at)
    opened, closed = scd2_changes(prior, batch, "movie_id", "loaded_at", marts.MOVIE_METRICS)
    cols = ["movie_id", "action", "valid_from", "valid_to", "popularity", "average_rating", "rating_count"]
    delta = (closed.withColumn("action", F.lit("close")).select(*cols)
             .unionByName(opened.withColumn("action", F.lit("open")).select(*cols)))
    return prior, delta


def movie_edits(listing: DataFrame) -> DataFrame:
    """Every change of a movie's descriptive fields between loads. Values are compared as trimmed text;
    null and empty ones are passed over."""
    language = F.translate("original_language", string.ascii_uppercase, string.ascii_lowercase)
    fields = {"title": F.col("title"), "original_title": F.col("original_title"), "release_date": F.col("release_date").cast("string"),
              "original_language": language, "adult": F.col("adult").cast("string")}
    values = raw.listed_movies(listing).select("movie_id", "loaded_at", F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.trim(value).alias("new_value")) for name, value in fields.items()]))).where("new_value != ''")
    before = F.lag("new_value").over(Window.partitionBy("movie_id", "field").orderBy("loaded_at"))
    return (values.withColumn("old_value", before).where("old_value != new_value")
            .select(F.col("loaded_at").alias("edited_at"), "movie_id", "field", "old_value", "new_value"))


def listing_retention(listing: DataFrame) -> DataFrame:
    """Per cohort of movies that entered the listing in the same load, and per load since: how many of
    them it lists, and their popularity relative to that at entry."""
    rows = raw.listed_movies(listing).select("movie_id", "loaded_at", "popularity")
    entry = F.first(F.struct(F.col("loaded_at").alias("cohort"), F.col("popularity").alias("at_entry"))).over(
        Window.partitionBy("movie_id").orderBy("loaded_at"))
    both = F.col("popularity").isNotNull() & F.col("at_entry").isNotNull()
    listed = (rows.withColumn("entry", entry).select("loaded_at", "popularity", "entry.*").groupBy("cohort", "loaded_at")
              .agg(F.count("*").alias("listed"), F.sum(F.when(both, F.col("popularity"))).alias("now"), F.sum(F.when(both, F.col("at_entry"))).alias("then")))
    onward = Window.orderBy("loaded_at").rowsBetween(Window.currentRow, Window.unboundedFollowing)  # one row per load
    since = (rows.select("loaded_at").distinct().select(F.col("loaded_at").alias("cohort"), F.collect_list("loaded_at").over(onward).alias("loads"))
             .select("cohort", F.posexplode("loads").alias("loads_since", "loaded_at")))
    sizes = listed.where("cohort = loaded_at").select("cohort", F.col("listed").alias("cohort_size"))
    return (since.join(sizes, "cohort").join(listed, ["cohort", "loaded_at"], "left")
            .select("cohort", "loaded_at", "loads_since", "cohort_size", F.coalesce("listed", F.lit(0)).alias("still_listed"),
                    F.when(F.col("then") != 0, F.col("now") / F.col("then")).alias("popularity_ratio")))
