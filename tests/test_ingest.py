"""The ingestion run's report and guards on made-up landings: the second load has no
genre fetch, so its raw_genres batch is empty."""

import json
from datetime import datetime

import pytest

from reeltrack.plans import ingest
from reeltrack.session import new_state_dir
from reeltrack.sources.landings import GENRE_LIST_SCHEMA, LISTING_SCHEMA, RESPONSE_SCHEMA, Landings

T0, T1 = datetime(2026, 1, 5, 6), datetime(2026, 1, 12, 6)


def _landings(spark):
    listing = spark.createDataFrame([
        (1, t, 1, 0, t, 7, "t", "t", "2024-01-05", "en", 5.0, 10, 1.0, False, [3]) for t in (T0, T1)
    ], LISTING_SCHEMA)
    body = json.dumps({"id": 7, "cast": [{"id": 9, "name": "n", "credit_id": "c", "order": 0}], "crew": []})
    credits = spark.createDataFrame([(10 + i, t, 7, 1, 200, t, body) for i, t in enumerate((T0, T1))], RESPONSE_SCHEMA)
    details = spark.createDataFrame([(20 + i, t, 7, 1, 200, t, '{"id": 7, "runtime": 90}')
                                     for i, t in enumerate((T0, T1))], RESPONSE_SCHEMA)
    genres = spark.createDataFrame([(T0, T0, [(3, "Drama")])], GENRE_LIST_SCHEMA)
    return Landings(listing, details, credits, genres)


def test_empty_batch_fails_that_table_and_keeps_the_live_one(spark):
    root = new_state_dir(spark, "test-ingest")
    with pytest.raises(ingest.IngestFailed) as failed:
        ingest.ingest_loads(spark, root, _landings(spark), [T0, T1])
    report = {(r["loaded_at"], r["table_name"]): (r["row_count"], r["status"]) for r in failed.value.report}
    assert report[(T1, "raw_genres")] == (0, "failed")
    assert report[(T1, "raw_movies")] == (1, "updated")
    assert all(status == "updated" for (ts, _), (_, status) in report.items() if ts == T0)
    wh = ingest.raw_warehouse(spark, root)
    assert [(r.genre_id, r.loaded_at) for r in wh.read("raw_genres").collect()] == [(3, T0)]
    assert [r.loaded_at for r in wh.read("raw_movies").collect()] == [T1]


def test_rerunning_a_load_gives_the_same_rows(spark):
    root = new_state_dir(spark, "test-ingest")
    ld = _landings(spark)
    ingest.ingest_loads(spark, root, ld, [T0])
    first = sorted(map(tuple, ingest.raw_warehouse(spark, root).read("raw_movie_credits").collect()))
    ingest.ingest_loads(spark, root, ld, [T0])
    again = sorted(map(tuple, ingest.raw_warehouse(spark, root).read("raw_movie_credits").collect()))
    assert first == again
