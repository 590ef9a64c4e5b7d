"""The Spark tables equal their reference SQL run by DuckDB on the same landings."""

import pytest

from reeltrack import jobs
from reeltrack.plans import marts, refresh
from reeltrack.plans import reference_sql as sql
from reeltrack.session import new_state_dir
from reeltrack.sources.landings import all_loads, load_landings
from tests.conftest import duck, rows_of, sql_rows

ONE_PASS = ["raw_movies", "raw_genres", "raw_people", "raw_movie_credits", "raw_movie_genres",
            "keyed_fetch_results", "dim_movies", "dim_people", "ref_genres"]
PURE_MARTS = {
    "stg_movies": lambda ld: marts.stg_movies(ld.listing),
    "stg_people": lambda ld: marts.stg_people(ld.credits),
    "movies_snapshot": lambda ld: marts.movies_snapshot(ld.listing),
    "people_snapshot": lambda ld: marts.people_snapshot(ld.credits),
    "bridge_movie_genres": lambda ld: marts.bridge_movie_genres(ld.listing),
    "bridge_movie_credits": lambda ld: marts.bridge_movie_credits(ld.credits),
}
STORED = ["stg_movies", "stg_people", "movies_snapshot", "people_snapshot", "dim_movies",
          "dim_people", "ref_genres", "bridge_movie_genres", "bridge_movie_credits"]


@pytest.mark.parametrize("name", ONE_PASS)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_one_pass_tables(spark, request, name, dataset):
    folder = request.getfixturevalue(dataset)
    got = getattr(jobs, name)(spark, folder)
    assert rows_of(got) == sql_rows(duck(folder), getattr(sql, name.upper()))


@pytest.mark.parametrize("name", sorted(PURE_MARTS))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_one_pass_marts(spark, request, name, dataset):
    folder = request.getfixturevalue(dataset)
    got = PURE_MARTS[name](load_landings(spark, folder))
    assert rows_of(got) == sql_rows(duck(folder), getattr(sql, name.upper()))


@pytest.fixture(scope="module")
def stored(spark, odd):
    ld = load_landings(spark, odd)
    root, loads = new_state_dir(spark, "test-refresh"), all_loads(ld)
    refresh.refresh(spark, root, ld, loads[:-4])  # a new table; the later loads are applied one by one
    return refresh.refresh(spark, root, ld, loads)


@pytest.mark.parametrize("name", STORED)
def test_per_load_refresh_equals_reference(stored, odd, name):
    assert rows_of(stored.read(name)) == sql_rows(duck(odd), getattr(sql, name.upper()))


def test_refresh_again_changes_nothing(spark, stored, odd):
    before = {n: rows_of(stored.read(n)) for n in STORED}
    ld = load_landings(spark, odd)
    again = refresh.refresh(spark, stored.root, ld, all_loads(ld))
    assert {n: rows_of(again.read(n)) for n in STORED} == before


def test_declared_checks_stored(stored):
    checks = {(r.table_name, r.column_name, r.check_name): r.failures for r in stored.read("check_results").collect()}
    assert len(checks) == 17
    assert checks[("dim_movies", "movie_id", "unique")] == 0
    assert checks[("bridge_movie_credits", "credit_id", "unique")] == 0


REPORTS = ["check_not_null", "check_unique", "check_relationship", "default_sums", "default_counts",
           "bridge_join", "credit_bridge_join", "genre_popularity_summary", "person_filmography",
           "department_job_counts", "top_popularity_movers", "top_people_movers", "language_summary",
           "movie_cast_size", "release_year_summary", "movie_person_pairs", "fetch_rejects", "fetch_run_stats",
           "late_landings", "parse_detail_bodies", "parse_credit_bodies", "response_quarantine",
           "detail_id_mismatches", "movie_rank_history", "listing_preview", "listing_conflicts",
           "person_conflicts", "release_date_rejects", "dropped_movies", "fetch_plan", "credit_changes",
           "lookup_scan", "paged_scan", "movie_metric_series", "person_metric_series", "genre_pair_churn", "genre_load_series",
           "listing_churn", "version_stats", "genre_list_history", "snapshot_delta", "dim_movies_as_of",
           "dim_people_as_of", "batch_profile", "genre_rename_impact", "movie_popularity_percentiles_exact",
           "movie_financials", "collaborations", "movie_profiles", "movie_edits", "listing_retention", "published_marts", "withdraw_load"]


@pytest.mark.parametrize("name", ["genre_rename_impact", "movie_popularity_percentiles_exact", "movie_financials",
                                  "collaborations", "movie_profiles", "movie_edits", "listing_retention"])
def test_newer_reports_on_clean_landings(spark, sf001, name):
    got = rows_of(getattr(jobs, name)(spark, sf001))
    assert got and got == sql_rows(duck(sf001), getattr(sql, name.upper()))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_equal_reference(spark, odd, name):
    got = getattr(jobs, name)(spark, odd)
    rel = duck(odd).sql(getattr(sql, name.upper()))
    assert got.columns == list(rel.columns)
    assert rows_of(got) == sql_rows(duck(odd), getattr(sql, name.upper()))


def test_check_suite_one_pass_equals_stored(spark, stored, odd):
    assert rows_of(jobs.check_suite(spark, odd)) == rows_of(stored.read("check_results"))
