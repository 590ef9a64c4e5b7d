"""Hand-written history and trend cases: three loads, ten movies, expected popularity
trends. Values are made up for the test."""

from datetime import datetime

from reeltrack.operators.dedup import keep_last
from reeltrack.operators.scd2 import scd2_apply, scd2_backfill
from reeltrack.operators.upsert import upsert
from reeltrack.plans import marts, schemas

L1, L2, L3 = datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)
N = None
# movie id -> metrics (popularity, average_rating, rating_count) per load; None = absent.
LOADS = {
    1: [(10, 7, 100), (12, 7, 110), (15, 7.5, 130)],
    2: [(5, 6, 50), (5, 6, 50), (5, 6, 50)],
    3: [(8, 5, 10), (9, 5, 10), (9, 5, 10)],
    4: [(4, 4, 4), N, N],
    5: [N, N, (1, 1, 1)],
    6: [(2, 3, 7), (6, 3, 7), (2, 3, 7)],
    7: [(N, 2, 1), (3, 2, 1), N],
    8: [(1, 5, 5), (4, 5, 5), (4, 5, 6)],
    9: [(7, 1, 1), N, (7, 1, 1)],
    10: [(N, N, N), N, (N, N, N)],
}
# id -> versions, first, previous, change since first, change since last, loaded_at
EXPECTED = {
    1: (3, 10, 12, 5, 3, L3), 2: (1, 5, 5, 0, 0, L3), 3: (2, 8, 8, 1, 1, L3), 4: (1, 4, 4, 0, 0, L1),
    5: (1, 1, 1, 0, 0, L3), 6: (3, 2, 6, 0, -4, L3), 7: (2, N, 3, N, 0, L2), 8: (3, 1, 4, 3, 0, L3),
    9: (1, 7, 7, 0, 0, L3), 10: (1, N, N, N, N, L3),
}


def _rows(spark):
    out = []
    for mid, per_load in LOADS.items():
        for ts, m in zip((L1, L2, L3), per_load):
            if m is None:
                continue
            pop, rating, count = m
            out.append((mid, f"title {mid} at {ts.day}", None, None, "en",
                        None if rating is None else float(rating), count,
                        None if pop is None else float(pop), False, ts))
    return spark.createDataFrame(out, schemas.STG_MOVIES)


def _check(dim, versions):
    got = {r.movie_id: r for r in dim.collect()}
    assert set(got) == set(EXPECTED)
    for mid, (nv, first, prev, since_first, since_last, loaded) in EXPECTED.items():
        r = got[mid]
        assert versions[mid] == nv, mid
        assert r.first_popularity == first, mid
        assert r.previous_popularity == prev, mid
        assert r.popularity_change_since_first == since_first, mid
        assert r.popularity_change_since_last == since_last, mid
        assert r.loaded_at == loaded, mid
    assert got[2].title == "title 2 at 3"


def test_one_pass_trends(spark):
    rows = _rows(spark)
    snap = scd2_backfill(rows, "movie_id", "loaded_at", marts.MOVIE_METRICS)
    versions = {r.movie_id: r.n for r in snap.groupBy("movie_id").count().withColumnRenamed("count", "n").collect()}
    _check(marts.dim_movies_from_rows(rows), versions)


def test_load_by_load_trends(spark):
    rows = _rows(spark)
    stg = spark.createDataFrame([], schemas.STG_MOVIES)
    snap = spark.createDataFrame([], schemas.MOVIES_SNAPSHOT)
    for ts in (L1, L2, L3):
        batch = rows.filter(rows.loaded_at == ts)
        # Each applied load is materialized, as the stored refresh reads it back.
        stg = upsert(stg, batch, ["movie_id"]).checkpoint()
        snap = scd2_apply(snap, batch, "movie_id", "loaded_at", marts.MOVIE_METRICS).checkpoint()
    versions = {r.movie_id: r.n for r in snap.groupBy("movie_id").count().withColumnRenamed("count", "n").collect()}
    _check(marts.dim_movies_stored(stg, snap), versions)
    one_pass = scd2_backfill(rows, "movie_id", "loaded_at", marts.MOVIE_METRICS).select(*snap.columns)
    assert sorted(map(tuple, snap.collect()), key=repr) == sorted(map(tuple, one_pass.collect()), key=repr)


def test_each_movie_has_one_open_version(spark):
    snap = scd2_backfill(_rows(spark), "movie_id", "loaded_at", marts.MOVIE_METRICS)
    open_counts = {r.movie_id: r.n for r in snap.filter("valid_to is null").groupBy("movie_id")
                   .count().withColumnRenamed("count", "n").collect()}
    assert open_counts == {mid: 1 for mid in LOADS}


def test_replaying_a_load_is_a_no_op(spark):
    rows = _rows(spark)
    snap = scd2_backfill(rows, "movie_id", "loaded_at", marts.MOVIE_METRICS).select(*schemas.MOVIES_SNAPSHOT.names)
    again = scd2_apply(snap, rows.filter(rows.loaded_at == L3), "movie_id", "loaded_at", marts.MOVIE_METRICS)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, snap.collect()), key=repr)
    stg = keep_last(rows, ["movie_id"], ["loaded_at"])
    stg2 = upsert(stg, keep_last(rows.filter(rows.loaded_at == L3), ["movie_id"], ["loaded_at"]), ["movie_id"])
    assert sorted(map(tuple, stg2.collect()), key=repr) == sorted(map(tuple, stg.collect()), key=repr)


def test_other_metric_resets_change(spark):
    dim = {r.movie_id: r for r in marts.dim_movies_from_rows(_rows(spark)).collect()}
    assert dim[8].popularity_change_since_last == 0
    assert dim[8].rating_count_change_since_last == 1


def test_prior_history_plus_newest_load_equals_full_history(spark, odd):
    from pyspark.sql import functions as F

    from reeltrack.plans import raw, series
    from reeltrack.sources.landings import load_landings

    listing = load_landings(spark, odd).listing
    newest = listing.agg(F.max("load_ts")).first()[0]
    prior, delta = series.snapshot_delta(listing, newest)
    batch = raw.listed_movies(listing).filter(F.col("loaded_at") == F.lit(newest))
    applied = scd2_apply(prior.checkpoint(), batch, "movie_id", "loaded_at", marts.MOVIE_METRICS)
    full = marts.movies_snapshot(listing)
    assert sorted(map(tuple, applied.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    opened = {(r.movie_id, r.valid_from) for r in delta.filter("action = 'open'").collect()}
    assert opened == {(r.movie_id, r.valid_from) for r in full.filter(F.col("valid_from") == F.lit(newest)).collect()}
