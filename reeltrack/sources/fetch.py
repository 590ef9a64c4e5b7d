"""Fetching from the remote service in bounded retry rounds, landing every response.

Requests are side effects, so each round is written once (to its own folder,
overwritten if the round is run again) and everything downstream reads the landed
rows; a task retry or a second action never repeats a finished round.

Keyed fetch: round 1 requests every key; each later round requests only the keys
without a usable response (status 200 and a JSON-object body). After the last round,
keys still without one are the rejects; more than ``max_failed`` rejects for one
endpoint and load fails the run.

Paged scan: the same rounds over page numbers. A failed page never stops the scan:
the remaining pages are fetched, the failed one is retried in the next round, and
pages that fail every round are reported against an error budget.

Rounds end early when nothing is left to request. Before a further round both wait ``wait_seconds`` times the rounds done, so a service that
answers with "too many requests" gets more time after each failure.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reeltrack.functions.json_bodies import is_json_object
from reeltrack.sources.landings import GENRE_LIST_SCHEMA, LISTING_SCHEMA

Caller = Callable[[DataFrame], DataFrame]

LISTING_PAGE_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType(
        [f for f in LISTING_SCHEMA.fields if f.name not in ("fetch_id", "load_ts", "page", "position", "fetched_at")]))),
])


class FetchBudgetExceeded(RuntimeError):
    """More keys or pages than the budget were never fetched."""


@dataclass(frozen=True)
class FetchResult:
    landed: DataFrame
    rejects: DataFrame


def _request_id(*cols) -> F.Column:
    return F.xxhash64(*cols)


def _usable(df: DataFrame) -> F.Column:
    return (F.col("status") == 200) & is_json_object(F.col("body"))


def _in_rounds(spark: SparkSession, requests: DataFrame, key: list[str], call: Caller, ok: Callable[[DataFrame], F.Column],
               out: str, max_rounds: int, wait_seconds: float) -> tuple[DataFrame, DataFrame]:
    """Land the responses to ``requests`` below ``out``, round by round. Returns them, and the requests
    that no round got a usable response for. Each round writes down what it leaves to the next, so
    its bodies are judged once. The rounds are returned as one table, so that a job over them scans
    one, however many rounds there were."""
    pending, rounds = requests, []
    for r in range(1, max_rounds + 1):
        if r > 1:
            if pending.isEmpty():
                break
            time.sleep(wait_seconds * (r - 1))
        answered = call(pending.withColumn("attempt", F.lit(r))).select(
            _request_id(*key, "attempt").alias("request_id"), *key,
            F.col("attempt").cast("int"), F.col("status").cast("int"), "fetched_at", "body")
        rounds.append(f"{out}/round={r}")
        answered.write.mode("overwrite").parquet(rounds[-1])
        this = spark.read.schema(answered.schema).parquet(rounds[-1])
        left = pending.join(this.filter(ok(this)).select(*key), key, "left_anti")
        left.write.mode("overwrite").parquet(f"{out}_left/round={r}")
        pending = spark.read.schema(left.schema).parquet(f"{out}_left/round={r}")
    return spark.read.schema(answered.schema).parquet(*rounds), pending


def fetch_keys(spark: SparkSession, plan: DataFrame, call: Caller, out: str,
               max_rounds: int = 3, max_failed: int = 10, strict: bool = True,
               wait_seconds: float = 0.0) -> FetchResult:
    """Fetch every ``(load_ts, endpoint, movie_id, path)`` of ``plan``.

    Landed responses have the landing schema plus ``endpoint``; ``request_id`` is a
    hash of the request, so a repeated round lands identical rows.
    """
    key = ["endpoint", "load_ts", "movie_id"]
    landed, left = _in_rounds(spark, plan.select(*key, "path"), key, call, _usable, f"{out}/responses", max_rounds, wait_seconds)
    rejects = _rejects(landed, left, key, max_failed)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    rejects = spark.read.parquet(f"{out}/rejects")
    if strict:
        _check_budget(rejects, ["endpoint", "load_ts"], max_failed)
    return FetchResult(landed, rejects)


def fetch_genres(spark: SparkSession, loads: list, call: Caller, out: str, max_rounds: int = 3,
                 wait_seconds: float = 0.0, strict: bool = True) -> DataFrame:
    """Fetch the genre list for each of ``loads``, as rows of ``genre_lists``. If no round got one,
    it fails, or gives no rows for that load where it isn't ``strict``. The request has no movie,
    so its key is 0."""
    plan = (spark.createDataFrame([(at,) for at in loads], "load_ts timestamp_ntz")
            .select("load_ts", F.lit("genres").alias("endpoint"), F.lit(0).cast("long").alias("movie_id"), F.lit("genre/movie/list").alias("path")))
    answers = fetch_keys(spark, plan, call, out, max_rounds, max_failed=0, strict=strict, wait_seconds=wait_seconds).landed
    body = F.from_json(F.col("body"), T.StructType([GENRE_LIST_SCHEMA["genres"]]))
    return (answers.filter(_usable(answers)).select("load_ts", "fetched_at", body["genres"].alias("genres"))
            .filter(F.col("genres").isNotNull()))


def _rejects(landed: DataFrame, left: DataFrame, key: list[str], budget: int) -> DataFrame:
    """The requests ``left`` without a usable response, with their attempts and last status."""
    failed = landed.join(left.select(*key), key, "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("fetched_at", "request_id")).alias("last_status"))
    group = key[:-1]
    counts = failed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return failed.join(counts, group).withColumn("over_budget", F.col("_n") > budget).drop("_n")


def _check_budget(rejects: DataFrame, group: list[str], budget: int) -> None:
    over = rejects.filter("over_budget").select(*group).distinct()
    if n := over.count():
        raise FetchBudgetExceeded(f"more than {budget} requests never succeeded for {n} endpoints and loads, "
                                  f"the first being {over.orderBy(*group).limit(10).collect()}")


def scan_pages(spark: SparkSession, load_ts, call: Caller, out: str, first: int, last: int, **how) -> FetchResult:
    """Fetch pages ``first..last`` (inclusive; one page is a valid range) of the ranked
    listing for one load. ``how`` goes to :func:`fetch_pages`."""
    pages = spark.range(first, last + 1).select(F.lit(load_ts).cast("timestamp_ntz").alias("load_ts"), F.col("id").alias("page"))
    return fetch_pages(spark, pages, call, out, **how)


def fetch_pages(spark: SparkSession, pages: DataFrame, call: Caller, out: str,
                max_rounds: int = 5, max_failed_pages: int = 5, strict: bool = True,
                wait_seconds: float = 0.0) -> FetchResult:
    """Fetch listing ``pages`` (load_ts, page) and land their records with fetch metadata."""
    key = ["endpoint", "load_ts", "page"]
    requests = pages.select(F.lit("listing").alias("endpoint"), "load_ts", "page",
                            F.concat(F.lit("movie/popular?page="), F.col("page").cast("string")).alias("path"))
    landed, left = _in_rounds(spark, requests, key, call, lambda _: _page_ok(), f"{out}/pages", max_rounds, wait_seconds)
    records = _page_records(landed)
    records.write.mode("overwrite").parquet(f"{out}/records")
    rejects = _rejects(landed, left, key, max_failed_pages)
    rejects.write.mode("overwrite").parquet(f"{out}/page_rejects")
    rejects = spark.read.parquet(f"{out}/page_rejects")
    if strict:
        _check_budget(rejects, ["endpoint", "load_ts"], max_failed_pages)
    return FetchResult(spark.read.schema(LISTING_SCHEMA).parquet(f"{out}/records"), rejects)


def _page_ok() -> F.Column:
    parsed = F.from_json(F.col("body"), LISTING_PAGE_SCHEMA)
    return F.coalesce((F.col("status") == 200) & is_json_object(F.col("body")) & parsed["results"].isNotNull(), F.lit(False))


def _page_records(landed: DataFrame) -> DataFrame:
    """Records of every usable page response, with the fetch's metadata: the request
    id is the fetch id and the array position the slot on the page."""
    ok = landed.filter(_page_ok())
    parsed = ok.select("request_id", "load_ts", "page", "fetched_at",
                       F.posexplode(F.from_json(F.col("body"), LISTING_PAGE_SCHEMA)["results"]).alias("position", "r"))
    cols = [F.col(f"r.{f.name}").alias(f.name) for f in LISTING_PAGE_SCHEMA["results"].dataType.elementType.fields]
    return parsed.select(F.col("request_id").alias("fetch_id"), "load_ts", "page",
                         F.col("position").cast("int").alias("position"), "fetched_at", *cols)
