"""Approximate profiles stay within their stated error against exact brute force."""

import math

from pyspark.sql import functions as F

from reeltrack import jobs
from reeltrack.plans import raw
from reeltrack.plans.responses import usable
from reeltrack.functions.json_bodies import credit_entries, parse_credit_body
from reeltrack.sources.landings import load_landings


def test_distinct_estimates_within_five_percent(spark, sf001):
    ld = load_landings(spark, sf001)
    got = {r.load_ts: r for r in jobs.batch_profile_approx(spark, sf001).collect()}
    landed = raw.landed_listing(ld.listing)
    exact_records = {r.load_ts: r.n for r in landed.groupBy("load_ts").agg(F.count(F.lit(1)).alias("n")).collect()}
    exact_movies = {r.load_ts: r.n for r in landed.groupBy("load_ts").agg(F.count_distinct("id").alias("n")).collect()}
    people = (usable(ld.credits).select("load_ts", F.inline(credit_entries(parse_credit_body(F.col("body")))))
              .groupBy("load_ts").agg(F.count_distinct("person_id").alias("n")))
    exact_people = {r.load_ts: r.n for r in people.collect()}
    assert set(got) == set(exact_records)
    for ts, r in got.items():
        assert r.records == exact_records[ts]
        assert abs(r.approx_movies - exact_movies[ts]) <= 0.05 * exact_movies[ts]
        want = exact_people.get(ts, 0)
        assert abs(r.approx_people - want) <= 0.05 * max(want, 1)


def test_quantiles_within_rank_tolerance(spark, sf001):
    rows = raw.listed_movies(load_landings(spark, sf001).listing).filter(F.col("popularity").isNotNull())
    values = {}
    for r in rows.select("loaded_at", "popularity").collect():
        values.setdefault(r.loaded_at, []).append(r.popularity)
    got = {r.load_ts: r for r in jobs.popularity_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(values)
    for ts, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ts].movies == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[ts].p50), (0.9, got[ts].p90), (0.99, got[ts].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
