"""Reports over the marts: key checks, default aggregates, declared joins and
summaries by genre, person, language, release year and department.

Every report reads marts through the functions of :mod:`reeltrack.plans.marts`, so it
can run on the one-pass marts or on stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.operators.quality import check_not_null, check_relationship
from reeltrack.operators.summaries import default_counts, default_sums
from reeltrack.plans import raw


def null_popularity(dim_movies: DataFrame) -> DataFrame:
    """Dimension rows failing the not-null check on popularity."""
    return check_not_null(dim_movies, "popularity").select("movie_id", "title", "loaded_at")


def repeated_credit_ids(raw_credits: DataFrame) -> DataFrame:
    """Credit ids repeated inside one load's batch: ``occurrences`` and the number of
    distinct whole rows (1 when the repeats are identical)."""
    whole = F.struct(*raw.RAW_CREDITS_COLUMNS)
    return (raw_credits.filter(F.col("credit_id").isNotNull())
            .groupBy("loaded_at", "credit_id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct(whole).alias("distinct_rows"))
            .filter(F.col("occurrences") > 1))


def orphan_genre_pairs(bridge: DataFrame, ref: DataFrame) -> DataFrame:
    return check_relationship(bridge, "genre_id", ref, "genre_id").select("movie_id", "genre_id", "loaded_at")


def movie_sums_by_language_and_adult(dim_movies: DataFrame) -> DataFrame:
    measures = ["popularity", "average_rating", "rating_count", "popularity_change_since_first",
                "popularity_change_since_last", "rating_count_change_since_last"]
    return default_sums(dim_movies, ["original_language", "adult"], measures, rows_as="movies")


def credit_id_counts(bridge_credits: DataFrame) -> DataFrame:
    return default_counts(bridge_credits, ["credit_type"], ["credit_id", "movie_id", "person_id"],
                          ["credit_ids", "movie_ids", "person_ids"])


def genre_bridge_join(bridge: DataFrame, dim_movies: DataFrame, ref: DataFrame) -> DataFrame:
    return (bridge.join(dim_movies.select("movie_id", "title", "popularity"), "movie_id")
            .join(ref.select("genre_id", "genre_name"), "genre_id")
            .select("movie_id", "genre_id", "title", "genre_name", "popularity"))


def credit_bridge_join(bridge: DataFrame, dim_movies: DataFrame, dim_people: DataFrame) -> DataFrame:
    return (bridge.join(dim_movies.select("movie_id", "title"), "movie_id")
            .join(dim_people.select("person_id", "person_name"), "person_id")
            .select("credit_id", "movie_id", "title", "person_id", "person_name", "credit_type",
                    "character_name", "job"))


def genre_popularity_summary(bridge: DataFrame, dim_movies: DataFrame, ref_with_ordinal: DataFrame) -> DataFrame:
    """Per genre of the bridge (orphans included): its current name, movies, and sums
    over those movies' dimension values, each movie once."""
    names = (ref_with_ordinal.groupBy("genre_id")
             .agg(F.min_by("genre_name", "ordinal").alias("genre_name")))
    per_movie = bridge.select("genre_id", "movie_id").distinct().join(
        dim_movies.select("movie_id", "popularity", "popularity_change_since_last", "average_rating"),
        "movie_id", "left")
    agg = per_movie.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("popularity").alias("sum_popularity"),
        F.sum("popularity_change_since_last").alias("sum_popularity_change_since_last"),
        F.avg("average_rating").alias("mean_average_rating"))
    return (agg.join(names, "genre_id", "left")
            .select("genre_id", "genre_name", "movies", "sum_popularity",
                    "sum_popularity_change_since_last", "mean_average_rating"))


def person_filmography(bridge: DataFrame, dim_movies: DataFrame, dim_people: DataFrame) -> DataFrame:
    """Per credited person: credits by type, distinct movies and the summed current
    popularity of those movies, each movie once however many credits it holds."""
    of_type = lambda kind: F.count_if(F.col("credit_type") == kind)
    films = (bridge.filter(F.col("person_id").isNotNull()).groupBy("person_id", "movie_id")
             .agg(of_type("CAST").alias("cast_credits"), of_type("CREW").alias("crew_credits"))
             .join(dim_movies.select("movie_id", "popularity"), "movie_id", "left"))
    people = films.groupBy("person_id").agg(
        F.sum("cast_credits").alias("cast_credits"), F.sum("crew_credits").alias("crew_credits"),
        F.count("movie_id").alias("movies"), F.sum("popularity").alias("sum_movie_popularity"))
    return (people.join(dim_people.select("person_id", "person_name"), "person_id", "left")
            .select("person_id", "person_name", "cast_credits", "crew_credits", "movies", "sum_movie_popularity"))


def department_job_counts(bridge: DataFrame) -> DataFrame:
    return (bridge.filter(F.col("credit_type") == "CREW")
            .groupBy("department", "job")
            .agg(F.count(F.lit(1)).alias("credits"), F.count_distinct("person_id").alias("people"),
                 F.count_distinct("movie_id").alias("movies")))


def top_movers(dim: DataFrame, key: str, name_col: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the greatest ``popularity_change_since_last`` (ties by key).
    ``orderBy().limit()`` plans a per-partition top-k, so only ``k`` rows per task move."""
    top = (dim.filter(F.col("popularity_change_since_last").isNotNull())
           .orderBy(F.col("popularity_change_since_last").desc(), F.col(key).asc())
           .limit(k)
           .select(key, name_col, "popularity", "previous_popularity", "popularity_change_since_last"))
    # The numbering window sees only the k rows already picked.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(
        F.col("popularity_change_since_last").desc(), F.col(key).asc())).cast("int"))
    return ranked.select("rank", key, name_col, "popularity", "previous_popularity",
                         "popularity_change_since_last")


def normalized_language(col) -> F.Column:
    """Trimmed, lower-cased language code; null when null or blank."""
    t = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(t != "", t)


def language_summary(dim_movies: DataFrame) -> DataFrame:
    return (dim_movies.withColumn("language", normalized_language(F.col("original_language")))
            .groupBy("language")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.count_if(F.col("popularity").isNull()).alias("null_popularity"),
                 F.sum("popularity").alias("sum_popularity"),
                 F.avg("average_rating").alias("mean_average_rating")))


def movie_cast_size(dim_movies: DataFrame, bridge: DataFrame) -> DataFrame:
    sizes = bridge.groupBy("movie_id").agg(
        F.count_if(F.col("credit_type") == "CAST").alias("cast_credits"),
        F.count_if(F.col("credit_type") == "CREW").alias("crew_credits"),
        F.count_distinct("person_id").alias("people"))
    return (dim_movies.select("movie_id").join(sizes, "movie_id", "left")
            .select("movie_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("cast_credits", "crew_credits", "people")]))


def release_year_summary(dim_movies: DataFrame) -> DataFrame:
    return (dim_movies.withColumn("release_year", F.year("release_date"))
            .groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("movies"), F.avg("popularity").alias("mean_popularity"),
                 F.avg("average_rating").alias("mean_average_rating"),
                 F.sum("rating_count").alias("sum_rating_count")))


def movie_person_pairs(bridge: DataFrame) -> DataFrame:
    """Distinct movie-person pairs with their credit count, roles and sorted crew jobs."""
    return (bridge.filter(F.col("movie_id").isNotNull() & F.col("person_id").isNotNull())
            .groupBy("movie_id", "person_id")
            .agg(F.count(F.lit(1)).alias("credits"),
                 F.max(F.coalesce(F.col("credit_type") == "CAST", F.lit(False))).alias("in_cast"),
                 F.max(F.coalesce(F.col("credit_type") == "CREW", F.lit(False))).alias("in_crew"),
                 F.array_sort(F.collect_set(F.when(F.col("credit_type") == "CREW", F.col("job")))).alias("jobs")))


def movie_financials(raw_movies: DataFrame) -> DataFrame:
    """Per movie, budget, revenue and runtime from the latest load that knew each of them, with
    profit, return and revenue growth. Values of 0 or less are unknown, as null is."""
    at = lambda c: F.when(F.col(c) > 0, F.col("loaded_at"))
    last = raw_movies.groupBy("movie_id").agg(
        F.max_by("title", "loaded_at").alias("title"),
        *(F.max_by(c, at(c)).cast("bigint").alias(c) for c in ("budget", "revenue", "runtime")),
        F.min_by("revenue", at("revenue")).cast("bigint").alias("first_revenue"))
    return last.select("*", (F.col("revenue") - F.col("first_revenue")).alias("revenue_growth"),
                       (F.col("revenue") - F.col("budget")).alias("profit"),
                       (F.col("revenue") / F.col("budget")).alias("return_ratio"))


#: People of one movie that a task pairs with all others of that movie.
PAIRED_PEOPLE = 500


def collaborations(bridge: DataFrame, dim_people: DataFrame) -> DataFrame:
    """Every pair of people credited on the same movie, with the number of movies they share.

    A movie's people are dealt into parts of about ``PAIRED_PEOPLE``, and each part meets all
    people of the movie, so a movie with very many credits is paired by many tasks. Names travel with the
    ids: the pairs far outnumber the people, and need no join of their own.
    """
    credited = bridge.where("movie_id is not null and person_id is not null").select("movie_id", "person_id").distinct()
    parts = credited.groupBy("movie_id").agg(F.ceil(F.count("*") / PAIRED_PEOPLE).cast("int").alias("parts"))
    people = (credited.join(parts, "movie_id")
              .join(dim_people.select("person_id", F.col("person_name").alias("name")), "person_id", "left"))
    side = lambda s, part: people.select("movie_id", part.alias("part"), F.col("person_id").alias(f"person_{s}"), F.col("name").alias(f"name_{s}"))
    a = side("a", F.pmod(F.xxhash64("person_id"), F.col("parts")).cast("int"))
    b = side("b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (a.join(b, ["movie_id", "part"]).where("person_a < person_b")
            .groupBy("person_a", "person_b", "name_a", "name_b").agg(F.count("*").alias("movies")))


def movie_profiles(dim_movies: DataFrame, bridge_genres: DataFrame, ref_with_ordinal: DataFrame,
                   bridge_credits: DataFrame, dim_people: DataFrame) -> DataFrame:
    """One nested document per movie: its trend, genre names, cast and crew. Movies without any
    of these have empty lists."""
    names = ref_with_ordinal.groupBy("genre_id").agg(F.min_by("genre_name", "ordinal").alias("genre_name")).where("genre_name is not null")
    genres = (bridge_genres.join(names, "genre_id").groupBy("movie_id")
              .agg(F.sort_array(F.collect_list(F.struct("genre_id", "genre_name"))).alias("g")))
    # Sorted by the leading fields, which the documents leave out.
    cast = F.struct(F.col("cast_order").isNull().alias("unplaced"), "cast_order", "credit_id", "person_id", "person_name", "character_name")
    crew = F.struct("credit_id", "person_id", "person_name", "department", "job")
    entries = lambda kind, entry: F.sort_array(F.collect_list(F.when(F.col("credit_type") == kind, entry)))
    credits = (bridge_credits.join(dim_people.select("person_id", "person_name"), "person_id", "left")
               .groupBy("movie_id").agg(entries("CAST", cast).alias("cast"), entries("CREW", crew).alias("crew")))
    fields = lambda column, *names: F.coalesce(
        F.transform(column, lambda e: F.struct(*(e[n].alias(n) for n in names))), F.array())
    return (dim_movies.select("movie_id", "title", "release_date", "popularity", "popularity_change_since_last")
            .join(genres, "movie_id", "left").join(credits, "movie_id", "left")
            .select("movie_id", "title", "release_date", "popularity", "popularity_change_since_last",
                    F.coalesce(F.col("g.genre_name"), F.array().cast("array<string>")).alias("genres"),
                    fields("cast", "person_id", "person_name", "character_name").alias("cast_members"),
                    fields("crew", "person_id", "person_name", "department", "job").alias("crew_members")))


def column_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: the column's position, the table's rows, and those whose value isn't
    null. Each table is read once."""
    out = None
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(F.col(c)).alias(f"filled_{i}") for i, c in enumerate(df.columns)])
        each = F.inline(F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c.lower()).alias("column_name"), F.lit(i + 1).alias("position"),
                                           F.col("row_count").alias("row_count"), F.col(f"filled_{i}").alias("filled")) for i, c in enumerate(df.columns)]))
        out = counts.select(each) if out is None else out.unionByName(counts.select(each))
    return out


def changed_trends(before: DataFrame, after: DataFrame) -> DataFrame:
    """Movies whose row in the dimension ``before`` is another, or none, in ``after``, with the new values."""
    now = after.select("movie_id", F.struct(*after.columns).alias("now"))
    same = F.struct(*before.columns).eqNullSafe(F.col("now"))
    return (before.join(now, "movie_id", "left").where(~same)
            .select("movie_id", F.when(F.col("now").isNull(), "removed").otherwise("changed").alias("action"),
                    *[F.col("now")[c].alias(c) for c in ("title", "popularity", "first_popularity", "previous_popularity",
                                                         "popularity_change_since_last", "loaded_at")]))
