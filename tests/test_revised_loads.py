"""Stored tables stay complete when an earlier run left some out, when a load gains rows after
it was applied, and when a revision leaves a load with none. All landings are made up."""

import json
from datetime import datetime

import pytest

from reeltrack.functions.json_bodies import is_json_object
from reeltrack.plans import marts, refresh, responses
from reeltrack.session import new_state_dir
from reeltrack.sinks.versioned import HadoopFS
from reeltrack.sources.landings import GENRE_LIST_SCHEMA, LISTING_SCHEMA, RESPONSE_SCHEMA, Landings
from reeltrack.streaming import credits_bridge

T0, T1 = datetime(2026, 1, 5, 6), datetime(2026, 1, 12, 6)


def _credits(request_id, load, cast, at=None):
    body = json.dumps({"id": 7, "cast": cast, "crew": []})
    return (request_id, load, 7, 1, 200, at or load, body)


def _landings(spark, movies, credits):
    listing = spark.createDataFrame([(i, load, i, 0, load, movie, "t", "t", "2024-01-05", "en", 5.0, 10, pop, False, [3])
                                     for i, (load, movie, pop) in enumerate(movies)], LISTING_SCHEMA)
    empty = spark.createDataFrame([], RESPONSE_SCHEMA)
    genres = spark.createDataFrame([(T0, T0, [(3, "Drama")]), (T1, T1, [])], GENRE_LIST_SCHEMA)
    return Landings(listing, empty, spark.createDataFrame(credits, RESPONSE_SCHEMA), genres)


PERSON = {"id": 9, "name": "n", "credit_id": "c", "order": 0}
MOVIES = [(T0, 7, 1.0), (T1, 7, 2.0)]


def test_a_full_refresh_catches_up_after_a_partial_one(spark):
    root = new_state_dir(spark, "test-refresh")
    ld = _landings(spark, MOVIES, [_credits(1, T0, [PERSON])])
    refresh.refresh(spark, root, ld, [T0, T1], ["stg_movies"])
    wh = refresh.refresh(spark, root, ld, [T0, T1])
    assert [(r.person_id, r.loaded_at) for r in wh.read("stg_people").collect()] == [(9, T0)]
    assert wh.read("movies_snapshot").count() == 2
    assert wh.read("ref_genres").count() == 0  # the latest list is empty


def test_late_rows_reach_every_table_and_lost_rows_leave(spark):
    root = new_state_dir(spark, "test-refresh")
    refresh.refresh(spark, root, _landings(spark, MOVIES, [_credits(1, T0, [PERSON])]), [T0, T1])
    later = _landings(spark, [*MOVIES, (T0, 8, 5.0)], [_credits(1, T0, [PERSON]), _credits(2, T0, [], T1)])
    wh = refresh.refresh(spark, root, later, [T0, T1])
    assert sorted(r.movie_id for r in wh.read("stg_movies").collect()) == [7, 8]
    assert sorted((r.movie_id, r.popularity) for r in wh.read("movies_snapshot").collect()) == [(7, 1.0), (7, 2.0), (8, 5.0)]
    assert wh.read("bridge_movie_credits").count() == 0
    assert wh.read("stg_people").count() == 0


def test_withdrawn_rows_and_loads_leave_and_come_back(spark):
    root = new_state_dir(spark, "test-refresh")
    first = _landings(spark, MOVIES, [_credits(1, T0, [PERSON])])
    more = _landings(spark, [*MOVIES, (T1, 8, 5.0)], [_credits(1, T0, [PERSON])])
    for ld, loads, movies in ((first, [T0, T1], [7]), (more, [T0, T1], [7, 8]), (first, [T0, T1], [7]), (more, [T0, T1], [7, 8]),
                              (more.only(T1), [T0, T1], [7, 8]), (more, [T0, T1], [7, 8])):
        wh = refresh.refresh(spark, root, ld, loads)
        for table in ("stg_movies", "dim_movies"):
            assert sorted(r.movie_id for r in wh.read(table).collect()) == movies
        kept = ld is not None and ld.credits.count()
        assert wh.read("stg_people").count() == wh.read("dim_people").count() == kept
        history = wh.read("movies_snapshot").where("movie_id = 7").count()
        assert history == 1 + kept  # without the first load, one version is left


def test_a_genre_of_nulls_is_kept(spark):
    ld = _landings(spark, MOVIES, [])
    genres = spark.createDataFrame([(T1, T1, [(None, None), (3, "Drama")])], GENRE_LIST_SCHEMA)
    wh = refresh.refresh(spark, new_state_dir(spark, "test-refresh"), Landings(ld.listing, ld.details, ld.credits, genres), [T0, T1])
    assert sorted((r.genre_id or 0, r.genre_name) for r in wh.read("ref_genres").collect()) == [(0, None), (3, "Drama")]


def test_a_refresh_stages_and_applies_changed_loads_only(spark, monkeypatch):
    root = new_state_dir(spark, "test-refresh")
    ld = _landings(spark, MOVIES, [_credits(1, T0, [PERSON])])
    staged = []
    monkeypatch.setattr(refresh, "stage_batches", lambda wh, ld, loads, real=refresh.stage_batches: (staged.append(loads), real(wh, ld, loads)))
    refresh.refresh(spark, root, ld, [T0])
    wh = refresh.refresh(spark, root, ld, [T0, T1])
    refresh.refresh(spark, root, ld, [T0, T1])
    assert [batches["batch_movies"] for batches in staged] == [[T0], [T1], []]
    assert [(r.movie_id, r.first_popularity, r.popularity) for r in wh.read("dim_movies").collect()] == [(7, 1.0, 2.0)]


def test_people_are_taken_from_their_entries_once_per_staged_load(spark, monkeypatch):
    root = new_state_dir(spark, "test-refresh")
    nameless = {"id": None, "name": "x", "credit_id": None, "order": 1}
    twice = {"id": 9, "name": "later entry", "credit_id": "d", "order": 2}
    taken, real = [], refresh.raw.people_from_entries
    monkeypatch.setattr(refresh.raw, "people_from_entries", lambda entries: (taken.append(entries), real(entries))[1])
    refresh.refresh(spark, root, _landings(spark, MOVIES, [_credits(1, T0, [PERSON, nameless, twice])]), [T0])
    assert len(taken) == 1
    both = [_credits(1, T0, [PERSON, nameless, twice]), _credits(2, T0, [{**PERSON, "id": 8}, twice], T1), _credits(3, T1, [PERSON])]
    wh = refresh.refresh(spark, root, _landings(spark, MOVIES, both), [T0, T1])  # the first is revised, the second new
    assert len(taken) == 2
    assert sorted((r.person_id, r.person_name, r.loaded_at) for r in wh.read("stg_people").collect()) == [(8, "n", T0), (9, "n", T1)]


def test_people_of_loads_that_were_staged_before_people_were_are_kept(spark):
    root = new_state_dir(spark, "test-refresh")
    wh = refresh.refresh(spark, root, _landings(spark, MOVIES, [_credits(1, T0, [PERSON])]), [T0])
    people = HadoopFS(spark, f"{root}/batch_people")
    people.move(people.root, people.path("..", "elsewhere"))
    refresh.refresh(spark, root, _landings(spark, MOVIES, [_credits(1, T0, [PERSON]), _credits(2, T0, [], T1)]), [T0])
    assert wh.read("stg_people").count() == wh.read("people_snapshot").count() == wh.read("dim_people").count() == 0


def test_too_many_rejects_fail_the_budget_check_alone(spark):
    failed = spark.createDataFrame([(i, T0, i, 1, 404, T0, None) for i in range(11)], RESPONSE_SCHEMA)
    rejects = responses.fetch_rejects(failed, failed.limit(0))
    assert rejects.where("over_budget").count() == 11
    with pytest.raises(RuntimeError, match="details"):
        responses.assert_within_budget(rejects)
    responses.assert_within_budget(responses.fetch_rejects(failed.limit(10), failed.limit(0)))


def test_streamed_credits_leave_with_the_response_that_empties_them(spark):
    state = new_state_dir(spark, "test-stream")
    for i, row in enumerate((_credits(1, T0, [PERSON]), _credits(2, T0, [], T1))):
        spark.createDataFrame([row], RESPONSE_SCHEMA).write.parquet(f"{state}/arrivals/c{i}")
        credits_bridge.stream_bridge_movie_credits(spark, f"{state}/arrivals/*", state).awaitTermination()
        assert credits_bridge.read_bridge(spark, state).count() == 1 - i


def test_the_latest_genre_list_counts_even_when_empty(spark):
    genres = spark.createDataFrame([(T0, T0, [(3, "Drama")]), (T1, T1, [])], GENRE_LIST_SCHEMA)
    assert marts.ref_genres(genres).collect() == []


def test_only_one_whole_json_object_is_a_body(spark):
    bodies = ['{"a":1}', '{"a":{"b":1,"b":2},"a":1}', '{"a":1} trailing', '{"a":1}]', '{"a":1}{"b":2}', "{'a':1}", "[1]", "1", "", None, '{"a":', "<html>"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r.i for r in df.where(is_json_object(df.body)).collect()] == [0, 1]


def test_text_fields_of_another_type_are_null(spark):
    odd = {"id": 9, "name": 123, "credit_id": {"x": 1}, "profile_path": "/p", "character": True, "order": 2}
    row = responses.parse_credit_bodies(spark.createDataFrame([_credits(1, T0, [odd])], RESPONSE_SCHEMA)).first()
    assert (row.person_id, row.name, row.credit_id, row.profile_path, row.character, row.cast_order) == (9, None, None, "/p", None, 2)


def test_only_whole_objects_count_as_objects(spark):
    """Bodies made up for the test, some of them damaged."""
    whole = ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}', '{" ": "x"}', '{"_corrupt_record": "x"}']
    other = ['{"a": 1}x', "{}{}", "{},{}", "[{}]", "1", "null", "", "{'a': 1}", '{"a":', '{"a": [1}', '{"a": NaN}', "<html>", None]
    df = spark.createDataFrame(list(enumerate(whole + other)), "i int, body string")
    assert [r.i for r in df.where(is_json_object(df.body)).orderBy("i").collect()] == list(range(len(whole)))
