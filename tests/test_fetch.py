"""Keyed fetch and paged scan through injected callers: no network, no server. The
service answers are made up for the test."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reeltrack.plans.ingest import ingest_loads, raw_warehouse
from reeltrack.plans.live_load import fetch_loads
from reeltrack.session import new_state_dir
from reeltrack.sources import fetch
from reeltrack.sources.service import http_caller

T0 = datetime(2026, 1, 5, 6, 0)


class ScriptedTransport:
    """Answers by path: key 1 succeeds, key 2 fails once then succeeds, key 3 always
    fails. A page path answers one record per page."""

    def __init__(self):
        self.calls = {}

    def get(self, path):
        n = self.calls.get(path, 0) + 1
        self.calls[path] = n
        if path.startswith("movie/popular"):
            page = int(path.split("=")[1])
            return 200, json.dumps({"results": [{"id": page * 10, "title": f"p{page}"}]})
        movie = int(path.split("/")[1])
        if movie == 1 or (movie == 2 and n > 1):
            return 200, json.dumps({"id": movie, "runtime": 90})
        return 503, "<html>unavailable</html>"


def attempt_aware_caller():
    """A caller over the scripted transport that keys its answers on the attempt, so
    task retries cannot change what a request sees."""
    def call(requests):
        def answer(path, attempt):
            t = ScriptedTransport()
            for _ in range(attempt):
                status, body = t.get(path)
            return status, body

        from pyspark.sql import types as T
        schema = T.StructType(requests.schema.fields + [
            T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
            T.StructField("fetched_at", T.TimestampNTZType())])

        def run(batches):
            import pandas as pd
            for pdf in batches:
                out = [answer(p, int(a)) for p, a in zip(pdf["path"], pdf["attempt"])]
                yield pdf.assign(status=pd.Series([o[0] for o in out], dtype="int32"),
                                 body=[o[1] for o in out], fetched_at=pd.Timestamp(T0))
        return requests.mapInPandas(run, schema)
    return call


def test_three_keys_two_bodies_one_reject(spark):
    plan = spark.createDataFrame([(T0, "details", m, f"movie/{m}") for m in (1, 2, 3)],
                                 "load_ts timestamp_ntz, endpoint string, movie_id bigint, path string")
    res = fetch.fetch_keys(spark, plan, attempt_aware_caller(), new_state_dir(spark, "test-fetch"),
                           max_rounds=3, max_failed=10)
    ok = sorted(r.movie_id for r in res.landed.filter("status = 200").collect())
    assert ok == [1, 2]
    rejects = res.rejects.collect()
    assert [(r.movie_id, r.attempts, r.last_status) for r in rejects] == [(3, 3, 503)]


def test_the_responses_of_all_rounds_are_one_scan(spark):
    plan = spark.createDataFrame([(T0, "details", m, f"movie/{m}") for m in (1, 2, 3)],
                                 "load_ts timestamp_ntz, endpoint string, movie_id bigint, path string")
    out = new_state_dir(spark, "test-fetch")
    fetch.fetch_keys(spark, plan, attempt_aware_caller(), out, max_rounds=3)
    landed = fetch.fetch_keys(spark, plan, attempt_aware_caller(), out, max_rounds=2).landed  # the third round is an older run's
    assert landed._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert sorted((r.movie_id, r.attempt, r.status) for r in landed.collect()) == [
        (1, 1, 200), (2, 1, 503), (2, 2, 200), (3, 1, 503), (3, 2, 503)]


def test_budget_exceeded_fails_the_run(spark):
    plan = spark.createDataFrame([(T0, "details", 3, "movie/3")],
                                 "load_ts timestamp_ntz, endpoint string, movie_id bigint, path string")
    with pytest.raises(fetch.FetchBudgetExceeded):
        fetch.fetch_keys(spark, plan, attempt_aware_caller(), new_state_dir(spark, "test-fetch"),
                         max_rounds=2, max_failed=0)


def test_single_page_range(spark):
    res = fetch.scan_pages(spark, T0, attempt_aware_caller(), new_state_dir(spark, "test-pages"), 3, 3)
    got = [(r.page, r.position, r.id, r.title) for r in res.landed.collect()]
    assert got == [(3, 0, 30, "p3")]


def test_http_caller_paces_and_returns_statuses(spark):
    plan = spark.createDataFrame([(T0, "details", m, f"movie/{m}", 1) for m in (1, 3)],
                                 "load_ts timestamp_ntz, endpoint string, movie_id bigint, path string, attempt int")
    call = http_caller(ScriptedTransport, tasks=2, max_requests_per_second=1000)
    got = sorted((r.movie_id, r.status) for r in call(plan).collect())
    assert got == [(1, 200), (3, 503)]


class Catalogue:
    """Two pages of one movie each, with details, credits and a genre list."""

    def get(self, path):
        if path == "genre/movie/list":
            return 200, json.dumps({"genres": [{"id": 5, "name": "Drama"}]})
        if path.startswith("movie/popular"):
            page = int(path.split("=")[1])
            return 200, json.dumps({"results": [{"id": page, "title": f"m{page}", "genre_ids": [5]}]})
        movie = int(path.split("/")[1])
        if path.endswith("credits"):
            return 200, json.dumps({"id": movie, "cast": [{"id": 9, "name": "P", "credit_id": f"c{movie}"}], "crew": []})
        return 200, json.dumps({"id": movie, "runtime": 90 + movie})


def test_a_live_load_reaches_the_raw_tables(spark):
    call = http_caller(Catalogue, tasks=2, max_requests_per_second=1000)
    landed = fetch_loads(spark, [(T0, 2)], call, new_state_dir(spark, "test-live"), wait_seconds=0)
    root = new_state_dir(spark, "test-live-raw")
    report = ingest_loads(spark, root, landed, [T0])
    assert {r["table_name"]: r["row_count"] for r in report} == {
        "raw_movies": 2, "raw_people": 1, "raw_movie_credits": 2, "raw_movie_genres": 2, "raw_genres": 1}
    wh = raw_warehouse(spark, root)
    assert sorted((r.movie_id, r.title, r.runtime) for r in wh.read("raw_movies").collect()) == [(1, "m1", 91), (2, "m2", 92)]
    assert [(r.genre_id, r.genre_name) for r in wh.read("raw_genres").collect()] == [(5, "Drama")]
