"""Named queries: one function per query, each taking ``(spark, landing_dir)``.

``landing_dir`` is a folder holding the landed tables (``listing_records.parquet``,
``detail_responses.parquet``, ``credit_responses.parquet``, ``genre_lists.parquet``).
Each function returns a lazy DataFrame, except where a query's job is to write tables,
in which case the tables are written first and the returned DataFrame reads them back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.operators.scd2 import scd2_apply
from reeltrack.plans import diagnostics, forecast, ingest, marts, profiles, raw, refresh, reports, responses, series
from reeltrack.session import new_state_dir
from reeltrack.sinks.versioned import PublishError
from reeltrack.sources.landings import all_loads, load_landings, read_records_json


def _l(spark: SparkSession, root: str):
    return load_landings(spark, root)


# Raw, per-load tables ---------------------------------------------------------------

def raw_movies(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned row per movie listed in each load, with its details joined in."""
    ld = _l(spark, root)
    return raw.raw_movies(ld.listing, ld.details)


def raw_genres(spark: SparkSession, root: str) -> DataFrame:
    """The genre list fetched by each load, one row per listed genre."""
    return raw.raw_genres(_l(spark, root).genre_lists)


def raw_people(spark: SparkSession, root: str) -> DataFrame:
    """One row per person credited in each load, from the first entry naming them."""
    return raw.raw_people(_l(spark, root).credits)


def raw_movie_credits(spark: SparkSession, root: str) -> DataFrame:
    """One row per cast or crew entry of each load's credits, not deduplicated."""
    return raw.raw_movie_credits(_l(spark, root).credits)


def raw_movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """Distinct movie-genre pairs from every listing record of each load."""
    return raw.raw_movie_genres(_l(spark, root).listing)


def keyed_fetch_results(spark: SparkSession, root: str) -> DataFrame:
    """The one usable response per endpoint, load and requested movie."""
    ld = _l(spark, root)
    return responses.keyed_fetch_results(ld.details, ld.credits)


# Stored staging, history, marts and bridges ---------------------------------------------

def _refreshed(spark: SparkSession, root: str, tables: list[str], checks: bool = False, database: str | None = None):
    """Build the tables from the loads there were before the newest one, then apply that load, as
    a run after each load does."""
    ld = _l(spark, root)
    state = new_state_dir(spark, "refresh")
    *earlier, newest = all_loads(ld) or [None]
    if earlier:
        refresh.refresh(spark, state, ld, earlier, tables, checks=False, database=database)
    return refresh.refresh(spark, state, ld, [newest] if newest else [], tables, checks, database)


def stg_movies(spark: SparkSession, root: str) -> DataFrame:
    """Every movie ever loaded, upserted load by load into a stored table."""
    return _refreshed(spark, root, ["stg_movies"]).read("stg_movies")


def stg_people(spark: SparkSession, root: str) -> DataFrame:
    """Every person ever credited, upserted load by load into a stored table."""
    return _refreshed(spark, root, ["stg_people"]).read("stg_people")


def movies_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of movie metrics over all loads, built in one pass (equal to
    extending it load by load, as the stored refresh does)."""
    return marts.movies_snapshot(_l(spark, root).listing)


def people_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of person popularity over all loads, built in one pass."""
    return marts.people_snapshot(_l(spark, root).credits)


def bridge_movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """Every movie-genre pair ever listed, upserted load by load."""
    return _refreshed(spark, root, ["bridge_movie_genres"]).read("bridge_movie_genres")


def bridge_movie_credits(spark: SparkSession, root: str) -> DataFrame:
    """Every credit ever seen, upserted load by load on its credit id."""
    return _refreshed(spark, root, ["bridge_movie_credits"]).read("bridge_movie_credits")


def _overwrite(spark: SparkSession, name: str, df: DataFrame, warehouse=None) -> DataFrame:
    """Write ``df`` as a fresh table ``name`` and read it back."""
    wh = (warehouse or refresh.mart_warehouse)(spark, new_state_dir(spark, name))
    if name in wh.partitions:
        wh.partitioned(name).overwrite_partitions(df)
        return wh.read(name)
    wh.table(name).publish(df, allow_empty=True)
    return wh.table(name).read()


def dim_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movie trend dimension over all loads, written as a table."""
    return _overwrite(spark, "dim_movies", marts.dim_movies(_l(spark, root).listing))


def dim_people(spark: SparkSession, root: str) -> DataFrame:
    """Person trend dimension over all loads, written as a table."""
    return _overwrite(spark, "dim_people", marts.dim_people(_l(spark, root).credits))


def ref_genres(spark: SparkSession, root: str) -> DataFrame:
    """The latest genre list, written as a table."""
    return _overwrite(spark, "ref_genres", marts.ref_genres(_l(spark, root).genre_lists))


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Whole transformation run over every load; returns the stored tables' sizes."""
    wh = _refreshed(spark, root, refresh.REPORTED_TABLES, checks=True)
    return refresh.table_sizes(wh)


def published_marts(spark: SparkSession, root: str) -> DataFrame:
    """The five marts under fixed names (``marts.dim_movies`` and so on) in Spark's catalog, and an
    overview of their columns, read by these names in a session that didn't build them."""
    _refreshed(spark, root, refresh.MARTS, database="marts")
    reader = spark.newSession()
    return reports.column_overview({name: reader.table(f"marts.{name}") for name in refresh.MARTS})


def withdraw_load(spark: SparkSession, root: str, withdrawn=None) -> DataFrame:
    """Take a load (default: the last but one) back out of all stored tables, and list the movies whose
    trend changes by that."""
    ld = _l(spark, root)
    wh = _refreshed(spark, root, refresh.REPORTED_TABLES)
    before = wh.read("dim_movies")
    if withdrawn is None:
        newest = [r[0] for r in ld.listing.select("load_ts").distinct().orderBy(F.desc("load_ts")).limit(2).collect()]
        withdrawn = newest[1] if len(newest) > 1 else None
    if withdrawn is not None:
        refresh.refresh(spark, wh.root, ld.without(withdrawn), [withdrawn])
    return reports.changed_trends(before, wh.read("dim_movies"))


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """The 17 declared checks over the five marts after every load. The marts are
    built in one pass and written once, so the checks read each mart once."""
    ld = _l(spark, root)
    wh = refresh.mart_warehouse(spark, new_state_dir(spark, "check_suite"))
    built = {
        "dim_movies": marts.dim_movies(ld.listing),
        "dim_people": marts.dim_people(ld.credits),
        "ref_genres": marts.ref_genres(ld.genre_lists),
        "bridge_movie_genres": marts.bridge_movie_genres(ld.listing),
        "bridge_movie_credits": marts.bridge_movie_credits(ld.credits),
    }
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        list(pool.map(lambda kv: wh.table(kv[0]).publish(kv[1], allow_empty=True, reconcile=False),
                      built.items()))
    return refresh.run_declared_checks(wh, {name: wh.table(name).read() for name in built})


# Checks and reports over the marts --------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows whose current popularity is null."""
    return reports.null_popularity(marts.dim_movies(_l(spark, root).listing))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Credit ids repeated inside one load's credit batch."""
    return reports.repeated_credit_ids(raw.raw_movie_credits(_l(spark, root).credits))


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Movie-genre pairs whose genre is missing from the current genre list."""
    ld = _l(spark, root)
    return reports.orphan_genre_pairs(marts.bridge_movie_genres(ld.listing), marts.ref_genres(ld.genre_lists))


def default_sums(spark: SparkSession, root: str) -> DataFrame:
    """Sums of the movie dimension's measures by language and adult flag."""
    return reports.movie_sums_by_language_and_adult(marts.dim_movies(_l(spark, root).listing))


def default_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of non-null ids of the credits bridge by credit type."""
    return reports.credit_id_counts(marts.bridge_movie_credits(_l(spark, root).credits))


def bridge_join(spark: SparkSession, root: str) -> DataFrame:
    """Movie-genre pairs with movie and genre attributes."""
    ld = _l(spark, root)
    return reports.genre_bridge_join(marts.bridge_movie_genres(ld.listing), marts.dim_movies(ld.listing),
                                     marts.ref_genres(ld.genre_lists))


def credit_bridge_join(spark: SparkSession, root: str) -> DataFrame:
    """Credits with their movie title and person name."""
    ld = _l(spark, root)
    return reports.credit_bridge_join(marts.bridge_movie_credits(ld.credits), marts.dim_movies(ld.listing),
                                      marts.dim_people(ld.credits))


def genre_popularity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: movies carrying it and their summed current popularity and change."""
    ld = _l(spark, root)
    return reports.genre_popularity_summary(marts.bridge_movie_genres(ld.listing), marts.dim_movies(ld.listing),
                                            marts.ref_genres_with_ordinal(ld.genre_lists))


def person_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Per person: credits, distinct movies and those movies' summed popularity."""
    ld = _l(spark, root)
    return reports.person_filmography(marts.bridge_movie_credits(ld.credits), marts.dim_movies(ld.listing),
                                      marts.dim_people(ld.credits))


def department_job_counts(spark: SparkSession, root: str) -> DataFrame:
    """Crew credits, people and movies per department and job."""
    return reports.department_job_counts(marts.bridge_movie_credits(_l(spark, root).credits))


def top_popularity_movers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k movies whose popularity rose most since their previous version."""
    return reports.top_movers(marts.dim_movies(_l(spark, root).listing), "movie_id", "title", k)


def top_people_movers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k people whose popularity rose most since their previous version."""
    return reports.top_movers(marts.dim_people(_l(spark, root).credits), "person_id", "person_name", k)


def language_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per normalized original language: movies and current metric totals."""
    return reports.language_summary(marts.dim_movies(_l(spark, root).listing))


def movie_cast_size(spark: SparkSession, root: str) -> DataFrame:
    """Per movie: cast and crew credits and distinct people."""
    ld = _l(spark, root)
    return reports.movie_cast_size(marts.dim_movies(ld.listing), marts.bridge_movie_credits(ld.credits))


def release_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per release year: movies and mean current popularity and rating."""
    return reports.release_year_summary(marts.dim_movies(_l(spark, root).listing))


def movie_person_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct movie-person pairs of the credits bridge with counts and roles."""
    return reports.movie_person_pairs(marts.bridge_movie_credits(_l(spark, root).credits))


def movie_financials(spark: SparkSession, root: str) -> DataFrame:
    """Per movie: last known budget, revenue and runtime, profit, return and growth."""
    ld = _l(spark, root)
    return reports.movie_financials(raw.raw_movies(ld.listing, ld.details))


def collaborations(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of people credited on the same movie, with the movies they share."""
    credits = _l(spark, root).credits
    return reports.collaborations(marts.bridge_movie_credits(credits), marts.dim_people(credits))


def movie_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per movie, written as JSON lines and read back."""
    ld = _l(spark, root)
    profiled = reports.movie_profiles(
        marts.dim_movies(ld.listing), marts.bridge_movie_genres(ld.listing), marts.ref_genres_with_ordinal(ld.genre_lists),
        marts.bridge_movie_credits(ld.credits), marts.dim_people(ld.credits))
    path = new_state_dir(spark, "movie_profiles")
    profiled.write.json(path, ignoreNullFields=False)
    return read_records_json(spark, path, profiled.schema)


def popularity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every listed movie's popularity at the next load, with a backtest on the latest one. The
    backtest's error is written beside the forecasts."""
    path = new_state_dir(spark, "popularity_forecast")
    forecasts = forecast.popularity_forecast(raw.listed_movies(_l(spark, root).listing))
    forecasts.write.parquet(f"{path}/forecasts")
    written = spark.read.schema(forecasts.schema).parquet(f"{path}/forecasts")
    forecast.forecast_errors(written).write.json(f"{path}/errors")
    return written


# Keyed responses -------------------------------------------------------------------------

def fetch_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Keys that never yielded a usable response, written to a table of their own, with whether
    their endpoint and load exceed the budget. :func:`reeltrack.plans.responses.assert_within_budget`
    fails a run on that table."""
    ld = _l(spark, root)
    return _overwrite(spark, "fetch_rejects", responses.fetch_rejects(ld.details, ld.credits),
                      warehouse=ingest.raw_warehouse)


def fetch_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and load: keys, requests, retries, outcomes and time span."""
    ld = _l(spark, root)
    return responses.fetch_run_stats(ld.details, ld.credits)


def late_landings(spark: SparkSession, root: str, threshold_hours: float = 24.0) -> DataFrame:
    """Pages and responses that landed long after their load began."""
    ld = _l(spark, root)
    return responses.late_landings(ld.listing, ld.details, ld.credits, threshold_hours)


def _quarantine(spark: SparkSession, details: DataFrame, credits: DataFrame) -> None:
    _overwrite(spark, "response_quarantine", responses.response_quarantine(details, credits),
               warehouse=ingest.raw_warehouse)


def parse_detail_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every usable details response; unparseable bodies are written
    to the quarantine table."""
    details = _l(spark, root).details
    _quarantine(spark, details, spark.createDataFrame([], details.schema))
    return responses.parse_detail_bodies(details)


def parse_credit_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Every cast and crew entry of every usable credits response; unusable bodies
    are written to the quarantine table."""
    credits = _l(spark, root).credits
    _quarantine(spark, spark.createDataFrame([], credits.schema), credits)
    return responses.parse_credit_bodies(credits)


def response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Successful responses whose bodies are unusable, written to their own table."""
    ld = _l(spark, root)
    return _overwrite(spark, "response_quarantine", responses.response_quarantine(ld.details, ld.credits),
                      warehouse=ingest.raw_warehouse)


def detail_id_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Chosen details bodies naming another movie id."""
    return responses.detail_id_mismatches(_l(spark, root).details)


# Diagnostics of the landings ---------------------------------------------------------------

def movie_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Per load and movie: best listing rank, appearances and pages."""
    return diagnostics.movie_rank_history(_l(spark, root).listing)


def listing_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five listing records of each load in arrival order."""
    return diagnostics.listing_preview(_l(spark, root).listing)


def listing_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Movies listed several times in one load with differing values."""
    return diagnostics.listing_conflicts(_l(spark, root).listing)


def person_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Persons whose attributes disagree between credit entries of one load."""
    return diagnostics.person_conflicts(_l(spark, root).credits)


def release_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Release-date strings that name no calendar date, with their counts."""
    return diagnostics.release_date_rejects(_l(spark, root).listing)


def dropped_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies in staging that the latest load no longer lists."""
    ld = _l(spark, root)
    return diagnostics.dropped_movies(marts.stg_movies(ld.listing), ld.listing)


def fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per load, the movie keys and request paths for details and credits."""
    return diagnostics.fetch_plan(_l(spark, root).listing)


def credit_changes(spark: SparkSession, root: str) -> DataFrame:
    """Credits whose person or role changed between loads."""
    return diagnostics.credit_changes(raw.raw_movie_credits(_l(spark, root).credits))


def lookup_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched genre list flattened in fetch order."""
    return diagnostics.lookup_scan(_l(spark, root).genre_lists)


def paged_scan(spark: SparkSession, root: str, load_ts=None, first: int = 1, last: int = 25) -> DataFrame:
    """An inclusive page range of one load's listing (default: the latest load)."""
    ld = _l(spark, root)
    if load_ts is None:
        load_ts = ld.listing.agg(F.max("load_ts")).first()[0]
    return diagnostics.paged_scan(ld.listing, load_ts, first, last)


# Series over loads -------------------------------------------------------------------------

def movie_metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Per movie and load: metrics and the popularity change since its previous listing."""
    return series.movie_metric_series(_l(spark, root).listing)


def person_metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Per person and load: popularity and its change since the person's previous load."""
    return series.person_metric_series(_l(spark, root).credits)


def genre_pair_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per load: movie-genre pairs listed, added and removed."""
    return series.genre_pair_churn(_l(spark, root).listing)


def genre_load_series(spark: SparkSession, root: str) -> DataFrame:
    """Per load and genre: movies and their summed popularity."""
    return series.genre_load_series(_l(spark, root).listing)


def movie_edits(spark: SparkSession, root: str) -> DataFrame:
    """Edits of titles, release dates, languages and adult flags, which staging overwrites."""
    return series.movie_edits(_l(spark, root).listing)


def listing_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the movies that entered the listing together each later load still lists."""
    return series.listing_retention(_l(spark, root).listing)


def listing_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per load: listed, new, returning, dropped, changed and unchanged movies."""
    return series.listing_churn(_l(spark, root).listing)


def version_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per movie: loads listed, versions, first and last seen, current since."""
    return series.version_stats(_l(spark, root).listing)


def genre_list_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of the genre list."""
    return series.genre_list_history(_l(spark, root).genre_lists)


def genre_rename_impact(spark: SparkSession, root: str) -> DataFrame:
    """Movie-genre pairs whose genre was renamed while they stayed listed."""
    ld = _l(spark, root)
    return series.genre_rename_impact(ld.listing, ld.genre_lists)


def snapshot_delta(spark: SparkSession, root: str) -> DataFrame:
    """Versions the newest load closes and opens; the updated history is written."""
    ld = _l(spark, root)
    newest = ld.listing.agg(F.max("load_ts")).first()[0]
    prior, delta = series.snapshot_delta(ld.listing, newest)
    wh = refresh.mart_warehouse(spark, new_state_dir(spark, "snapshot_delta"))
    table = wh.table("movies_snapshot")
    table.publish(prior, allow_empty=True)
    at = F.lit(newest).cast("timestamp_ntz")
    applied = scd2_apply(table.read(), raw.listed_movies(ld.listing).filter(F.col("loaded_at") == at),
                         "movie_id", "loaded_at", marts.MOVIE_METRICS)
    table.publish(applied, allow_empty=True)
    return delta


def _nth_load(df: DataFrame, n: int):
    loads = [r[0] for r in df.select("load_ts").distinct().orderBy("load_ts").limit(n).collect()]
    return loads[-1] if loads else None


def dim_movies_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The movie dimension as it stood after ``as_of`` (default: the eighth load)."""
    ld = _l(spark, root)
    as_of = as_of if as_of is not None else _nth_load(ld.listing, 8)
    dim = marts.dim_movies(ld.until(as_of).listing)
    return dim.select("movie_id", "title", "popularity", "average_rating", "rating_count",
                      "first_popularity", "first_average_rating", "first_rating_count",
                      "previous_popularity", "previous_average_rating", "previous_rating_count",
                      "popularity_change_since_first", "popularity_change_since_last",
                      "rating_count_change_since_last", "loaded_at")


def dim_people_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The person dimension as it stood after ``as_of`` (default: the eighth load)."""
    ld = _l(spark, root)
    as_of = as_of if as_of is not None else _nth_load(ld.credits, 8)
    return marts.dim_people(ld.until(as_of).credits)


# Load profiles -----------------------------------------------------------------------------

def batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per load and raw table: rows, columns and distinct non-null keys."""
    return profiles.batch_profile(_l(spark, root))


def batch_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per load: exact records and estimated distinct movies and people."""
    ld = _l(spark, root)
    return profiles.batch_profile_approx(ld.listing, ld.credits)


def popularity_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per load: approximate median, 90th and 99th percentile of popularity."""
    return profiles.popularity_quantiles_approx(_l(spark, root).listing)


def movie_popularity_percentiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Per load: exact median, 90th and 99th percentile of popularity."""
    return profiles.popularity_percentiles_exact(_l(spark, root).listing)


# Publishing runs ---------------------------------------------------------------------------

def guarded_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace the live raw movies table with each load's batch, in load order, only
    after the batch is written and audited; returns the live table."""
    ld = _l(spark, root)
    table = ingest.raw_warehouse(spark, new_state_dir(spark, "guarded_replace")).table("raw_movies")
    for version, rows, back in table.write_versions(raw.raw_movies(ld.listing, ld.details), "loaded_at", all_loads(ld)):
        try:
            table.commit(version, rows, read_back=back)
        except PublishError:
            pass
    return table.read()


def ingest_load(spark: SparkSession, root: str) -> DataFrame:
    """The ingestion run for every load in order; returns the per-table report."""
    ld = _l(spark, root)
    return ingest.ingest_all(spark, new_state_dir(spark, "ingest"), ld, all_loads(ld))
