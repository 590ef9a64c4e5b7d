"""Hand-written cases for the operators and raw tables. All rows are made up for the
test."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reeltrack.functions.dates import lenient_date
from reeltrack.operators.quality import check_relationship, check_unique
from reeltrack.operators.upsert import key_problems, upsert
from reeltrack.plans import diagnostics, marts, raw, reports, responses
from reeltrack.sources.landings import GENRE_LIST_SCHEMA, LISTING_SCHEMA, RESPONSE_SCHEMA

T0 = datetime(2026, 1, 5, 6, 0)
T1 = datetime(2026, 1, 12, 6, 0)


def listing_row(fetch_id, page, position, movie_id, genre_ids=None, title="t", load=T0, popularity=1.0):
    return (fetch_id, load, page, position, load, movie_id, title, title, "2024-01-05", "en",
            5.0, 10, popularity, False, genre_ids)


def response_row(request_id, movie_id, body, status=200, attempt=1, load=T0, minute=10):
    return (request_id, load, movie_id, attempt, status, load.replace(minute=minute), body)


def test_keep_last_and_all_genre_pairs(spark):
    listing = spark.createDataFrame([
        listing_row(1, 1, 0, 7, [1, 2], title="first"),
        listing_row(2, 2, 3, 7, [2, 3], title="second"),
        listing_row(2, 2, 3, 7, [2, 3], title="second"),
    ], LISTING_SCHEMA)
    movies = raw.listed_movies(listing).collect()
    assert [(m.movie_id, m.title) for m in movies] == [(7, "second")]
    pairs = sorted((r.movie_id, r.genre_id) for r in raw.raw_movie_genres(listing).collect())
    assert pairs == [(7, 1), (7, 2), (7, 3)]


def test_lenient_dates(spark):
    texts = ["2024-01-05", "2024-1-5", "", "2024-02-30", "2024", "junk", " 2024-01-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(lenient_date(F.col("s")).alias("d")).collect()]
    want = [datetime(2024, 1, 5).date()] * 2 + [None] * 6
    assert got == want


def test_absent_empty_or_null_genres_give_no_pairs(spark):
    listing = spark.createDataFrame([
        listing_row(1, 1, 0, 1, None), listing_row(1, 1, 1, 2, []), listing_row(1, 1, 2, 3, [None, 4]),
    ], LISTING_SCHEMA)
    assert [(r.movie_id, r.genre_id) for r in raw.raw_movie_genres(listing).collect()] == [(3, 4)]
    assert raw.listed_movies(listing).count() == 3


def test_movie_without_details_keeps_nulls(spark):
    listing = spark.createDataFrame([listing_row(1, 1, 0, 1), listing_row(1, 1, 1, 2)], LISTING_SCHEMA)
    details = spark.createDataFrame([
        response_row(10, 1, json.dumps({"id": 1, "budget": 5, "revenue": 0, "runtime": 90})),
        response_row(11, 2, '{"id": 2, "budget": 5, "runt'),
        response_row(12, 2, "<html>busy</html>", status=503),
    ], RESPONSE_SCHEMA)
    got = {r.movie_id: (r.budget, r.revenue, r.runtime) for r in raw.raw_movies(listing, details).collect()}
    assert got == {1: (5, 0, 90), 2: (None, None, None)}


def test_detail_choice_latest_usable_and_requested_key(spark):
    details = spark.createDataFrame([
        response_row(10, 1, json.dumps({"id": 1, "runtime": 80}), minute=10),
        response_row(11, 1, json.dumps({"id": 99, "runtime": 81}), minute=20),
        response_row(12, 1, '{"id": 1, "runtime": 82', minute=30),
        response_row(13, 1, None, status=500, minute=40),
    ], RESPONSE_SCHEMA)
    chosen = responses.chosen_details(details).collect()
    assert [(r.movie_id, r.request_id, r.body_id, r.runtime) for r in chosen] == [(1, 11, 99, 81)]
    assert [r.body_id for r in responses.detail_id_mismatches(details).collect()] == [99]


def _credits_body(movie, cast, crew):
    return json.dumps({"id": movie, "cast": cast, "crew": crew})


def _person(pid, name, credit, **extra):
    return {"id": pid, "name": name, "known_for_department": "Acting", "gender": 1,
            "popularity": 1.5, "profile_path": None, "credit_id": credit, **extra}


def test_person_in_cast_and_crew(spark):
    body = _credits_body(1, [_person(5, "Cast Name", "c1", character="Hero", order=0)],
                         [_person(5, "Crew Name", "c2", department="Directing", job="Director")])
    credits = spark.createDataFrame([response_row(20, 1, body)], RESPONSE_SCHEMA)
    people = raw.raw_people(credits).collect()
    assert [(p.person_id, p.person_name) for p in people] == [(5, "Cast Name")]
    rows = sorted((r.credit_id, r.credit_type, r.character_name, r.job, r.cast_order)
                  for r in raw.raw_movie_credits(credits).collect())
    assert rows == [("c1", "CAST", "Hero", None, 0), ("c2", "CREW", None, "Director", None)]


def test_missing_crew_and_null_cast(spark):
    credits = spark.createDataFrame([
        response_row(20, 1, json.dumps({"id": 1, "cast": [_person(5, "A", "c1", character="x", order=0)]})),
        response_row(21, 2, json.dumps({"id": 2, "cast": None, "crew": [_person(6, "B", "c2", job="Editor")]})),
    ], RESPONSE_SCHEMA)
    assert sorted(r.credit_id for r in raw.raw_movie_credits(credits).collect()) == ["c1", "c2"]
    empty = spark.createDataFrame([], RESPONSE_SCHEMA)
    reasons = sorted((r.request_id, r.reason) for r in responses.response_quarantine(empty, credits).collect())
    assert reasons == [(20, "missing_crew"), (21, "missing_cast")]


def test_pair_missing_from_next_load_stays(spark):
    pairs = spark.createDataFrame([(1, 10, T0), (1, 11, T0), (1, 10, T1)], "movie_id bigint, genre_id bigint, loaded_at timestamp_ntz")
    target = spark.createDataFrame([], "movie_id bigint, genre_id bigint, loaded_at timestamp_ntz")
    for ts in (T0, T1):
        target = upsert(target, pairs.filter(F.col("loaded_at") == ts), ["movie_id", "genre_id"])
    assert sorted(map(tuple, target.collect())) == [(1, 10, T1), (1, 11, T0)]


def test_dropped_genre_orphans_its_pairs(spark):
    genre_lists = spark.createDataFrame([
        (T0, T0, [(1, "Drama"), (2, "War")]),
        (T1, T1, [(1, "Drama")]),
    ], GENRE_LIST_SCHEMA)
    listing = spark.createDataFrame([listing_row(1, 1, 0, 7, [1, 2])], LISTING_SCHEMA)
    orphans = check_relationship(marts.bridge_movie_genres(listing), "genre_id", marts.ref_genres(genre_lists), "genre_id")
    assert [(r.movie_id, r.genre_id) for r in orphans.collect()] == [(7, 2)]


def test_repeated_and_null_credit_ids_are_reported(spark):
    batch = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "credit_id string, movie_id bigint")
    got = sorted(((r.credit_id, r.problem, r.rows) for r in key_problems(batch, ["credit_id"]).collect()), key=repr)
    assert got == sorted([("a", "repeated_key", 2), (None, "null_key", 1)], key=repr)
    assert [r.credit_id for r in check_unique(batch, "credit_id").collect()] == ["a"]


def test_page_range_of_one_page(spark):
    listing = spark.createDataFrame([listing_row(1, p, 0, 100 + p) for p in range(1, 6)], LISTING_SCHEMA)
    got = diagnostics.paged_scan(listing, T0, 3, 3).collect()
    assert [(r.ord, r.page, r.id) for r in got] == [(1, 3, 103)]


def test_arrival_numbering_matches_a_window(spark):
    rows = [listing_row(f, p, pos, 1000 * p + pos + f) for f in (1, 2) for p in (1, 2, 3) for pos in range(3)]
    listing = spark.createDataFrame(rows, LISTING_SCHEMA)
    got = sorted((r.fetch_id, r.page, r.position, r.ord) for r in diagnostics.number_in_arrival_order(listing).collect())
    ordered = sorted(rows, key=lambda r: (r[2], r[3], r[4], r[0]))
    want = sorted((r[0], r[2], r[3], i + 1) for i, r in enumerate(ordered))
    assert got == want


@pytest.mark.parametrize("k", [1, 3])
def test_top_movers_ranks(spark, k):
    from reeltrack.plans.reports import top_movers

    dim = spark.createDataFrame([(i, f"m{i}", 1.0, 0.0, float(i % 3)) for i in range(6)],
                                "movie_id bigint, title string, popularity double, previous_popularity double, "
                                "popularity_change_since_last double")
    got = [(r.rank, r.movie_id) for r in top_movers(dim, "movie_id", "title", k).collect()]
    assert got == [(1, 2), (2, 5), (3, 1)][:k]


def test_arrival_numbering_across_page_blocks(spark):
    from reeltrack.plans.diagnostics import page_offsets

    rows = [listing_row(p, p, pos, p * 10 + pos) for p in range(1, 40) for pos in range(p % 3 + 1)]
    listing = spark.createDataFrame(rows, LISTING_SCHEMA)
    got = {r.page: r._offset for r in page_offsets(listing, block=4).collect()}
    counts = {p: p % 3 + 1 for p in range(1, 40)}
    want = {p: sum(counts[q] for q in range(1, p)) for p in counts}
    assert got == want


def test_filmography_counts_each_movie_once(spark):
    bridge = spark.createDataFrame(
        [(1, 10, "CAST"), (1, 10, "CREW"), (1, 10, "CREW"), (1, 20, "CAST"), (2, None, "CREW"), (2, 30, "CAST"), (None, 10, "CAST")],
        "person_id long, movie_id long, credit_type string")
    movies = spark.createDataFrame([(10, 5.0), (20, 2.5)], "movie_id long, popularity double")
    people = spark.createDataFrame([(1, "Ann")], "person_id long, person_name string")
    got = sorted(tuple(r) for r in reports.person_filmography(bridge, movies, people).collect())
    assert got == [(1, "Ann", 2, 2, 2, 7.5), (2, None, 1, 1, 1, None)]


def test_collaborations_of_a_large_movie_are_whole(spark):
    # More people than one part holds, so several parts meet the whole movie.
    n = 2 * reports.PAIRED_PEOPLE + 3
    bridge = spark.range(n).selectExpr("id AS person_id", "7L AS movie_id").unionByName(
        spark.createDataFrame([(0, 8), (1, 8), (1, 8), (None, 8), (2, None)], "person_id long, movie_id long"))
    people = spark.createDataFrame([(0, "Ann"), (1, "Ann")], "person_id long, person_name string")
    got = reports.collaborations(bridge, people)
    assert got.count() == n * (n - 1) // 2
    assert [tuple(r) for r in got.where("movies > 1").collect()] == [(0, 1, "Ann", "Ann", 2)]


def test_financials_outlast_a_failed_request(spark):
    rows = [(1, "a", 0, 50, 90, "2026-01-01"), (1, "b", 100, 150, None, "2026-01-08"), (1, None, None, None, None, "2026-01-15"),
            (2, "c", 10, -1, 0, "2026-01-01")]
    raw_movies = spark.createDataFrame(rows, "movie_id long, title string, budget long, revenue long, runtime long, loaded_at string")
    got = sorted(tuple(r) for r in reports.movie_financials(raw_movies).collect())
    assert got == [(1, None, 100, 150, 90, 50, 100, 50, 1.5), (2, "c", 10, None, None, None, None, None, None)]
