"""Keyed responses: choosing the usable body per key, parsing, quarantine and rejects.

A key is ``(endpoint, load_ts, movie_id)``. A response is usable when its status is
200 and its body parses as a JSON object; the chosen one is the usable response with
the latest ``fetched_at``, then the greatest ``request_id``. The requested
``movie_id`` is the key even when the body names another id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.functions.json_bodies import (credit_entries, is_json_object,
                                             parse_credit_body, parse_detail_body)
from reeltrack.operators.dedup import drop_copies, keep_last

CHOICE_ORDER = ["fetched_at", "request_id"]
# Rejected keys per endpoint and load that a run tolerates.
REJECT_BUDGET = 10


def usable(responses: DataFrame) -> DataFrame:
    return responses.filter((F.col("status") == 200) & is_json_object(F.col("body")))


def chosen_bodies(responses: DataFrame) -> DataFrame:
    """``load_ts, movie_id, request_id, attempt, fetched_at, body`` per key with a
    usable response. Copies and retries reduce inside each map task first."""
    return keep_last(usable(responses), ["load_ts", "movie_id"], CHOICE_ORDER,
                     cols=["request_id", "attempt", "fetched_at", "body"])


def keyed_fetch_results(details: DataFrame, credits: DataFrame) -> DataFrame:
    parts = [chosen_bodies(df).select(F.lit(ep).alias("endpoint"), "load_ts", "movie_id",
                                      "request_id", "attempt", "fetched_at", "body")
             for ep, df in (("details", details), ("credits", credits))]
    return parts[0].unionByName(parts[1])


def chosen_details(details: DataFrame) -> DataFrame:
    """Typed fields of the chosen details body per ``(load_ts, movie_id)``. Bodies are parsed
    before the choice, so four integers are shuffled instead of the texts."""
    fields = F.explode(F.array(parse_detail_body(F.col("body")))).alias("p")
    parsed = usable(details).select("load_ts", "movie_id", "request_id", "fetched_at", fields)
    return (keep_last(parsed, ["load_ts", "movie_id"], CHOICE_ORDER, cols=["request_id", "p"])
            .select("load_ts", "movie_id", "request_id", F.col("p.id").alias("body_id"),
                    F.col("p.budget").alias("budget"), F.col("p.revenue").alias("revenue"),
                    F.col("p.runtime").alias("runtime")))


ENTRY_COLUMNS = ["section", "section_order", "entry_pos", "person_id", "name",
                 "known_for_department", "gender", "popularity", "profile_path",
                 "credit_id", "character", "cast_order", "department", "job"]


def _parsed_credits(responses: DataFrame) -> DataFrame:
    """Responses with their credits body ``parsed``. Behind a generator the parser runs once
    for cast and crew together; as a plain column it would run for each use."""
    return responses.withColumn("parsed", F.explode(F.array(parse_credit_body(F.col("body"))))).drop("body")


def chosen_credit_entries(credits: DataFrame) -> DataFrame:
    """One row per cast or crew entry of each chosen credits body, with
    ``load_ts, movie_id, request_id`` and the entry's section and position."""
    return (_parsed_credits(chosen_bodies(credits))
            .select("load_ts", "movie_id", "request_id", F.inline(credit_entries(F.col("parsed")))))


def distinct_requests(responses: DataFrame) -> DataFrame:
    """Responses with landed copies (same ``request_id``) removed."""
    return drop_copies(responses, ["request_id"])


def parse_detail_bodies(details: DataFrame) -> DataFrame:
    p = parse_detail_body(F.col("body"))
    return (distinct_requests(usable(details))
            .select("request_id", "load_ts", "movie_id", "attempt", "fetched_at", p.alias("p"))
            .select("request_id", "load_ts", "movie_id", "attempt", "fetched_at",
                    F.col("p.id").alias("body_id"), F.col("p.budget").alias("budget"),
                    F.col("p.revenue").alias("revenue"), F.col("p.runtime").alias("runtime")))


def parse_credit_bodies(credits: DataFrame) -> DataFrame:
    return (_parsed_credits(distinct_requests(usable(credits)))
            .select("request_id", "load_ts", "movie_id", F.inline(credit_entries(F.col("parsed"))))
            .select("request_id", "load_ts", "movie_id", "section", "entry_pos", "person_id",
                    "name", "known_for_department", "gender", "popularity", "profile_path",
                    "credit_id", "character", "cast_order", "department", "job"))


def response_quarantine(details: DataFrame, credits: DataFrame) -> DataFrame:
    """Status-200 responses whose bodies are unusable: ``unparseable`` bodies, and
    credits bodies without a ``cast`` or ``crew`` array."""
    unparseable = F.when(~is_json_object(F.col("body")), F.array(F.lit("unparseable")))
    gaps = F.array_compact(F.array(F.when(F.col("parsed.cast").isNull(), F.lit("missing_cast")),
                                   F.when(F.col("parsed.crew").isNull(), F.lit("missing_crew"))))

    def found(df: DataFrame, name: str, reasons: F.Column) -> DataFrame:
        # Behind a generator a body is judged once. Copies are dropped last, when few bodies are left.
        return (df.select(F.lit(name).alias("table_name"), "request_id", "load_ts", "movie_id", "body",
                          F.explode(F.array(reasons)).alias("reasons"))
                .select("table_name", "request_id", "load_ts", "movie_id", F.explode("reasons").alias("reason"), "body")
                .dropDuplicates(["request_id", "reason"]))

    answered = [df.filter(F.col("status") == 200) for df in (details, credits)]
    parsed = answered[1].withColumn("parsed", F.explode(F.array(parse_credit_body(F.col("body")))))
    return found(answered[0], "detail_responses", unparseable).unionByName(
        found(parsed, "credit_responses", F.coalesce(unparseable, gaps)))


def detail_id_mismatches(details: DataFrame) -> DataFrame:
    return (chosen_details(details)
            .filter(F.col("body_id").isNull() | (F.col("body_id") != F.col("movie_id")))
            .select("load_ts", "movie_id", "request_id", "body_id"))


def _per_endpoint(details: DataFrame, credits: DataFrame, fn) -> DataFrame:
    a = fn(details).withColumn("endpoint", F.lit("details"))
    b = fn(credits).withColumn("endpoint", F.lit("credits"))
    return a.unionByName(b)


def _key_outcomes(responses: DataFrame) -> DataFrame:
    """Per key: attempts, whether a usable response exists, any 200, the last status."""
    ok = (F.col("status") == 200) & is_json_object(F.col("body"))
    return (responses.groupBy("load_ts", "movie_id").agg(
        F.count_distinct("request_id").alias("attempts"),
        F.max(ok.cast("int")).alias("succeeded"),
        F.max((F.col("status") == 200).cast("int")).alias("any_200"),
        F.max_by(F.col("status"), F.struct(*CHOICE_ORDER)).alias("last_status")))


def fetch_rejects(details: DataFrame, credits: DataFrame, budget: int = REJECT_BUDGET) -> DataFrame:
    """Keys that never yielded a usable response, flagged when their endpoint and load
    exceed the reject budget."""
    def rejects(df):
        return (_key_outcomes(df).filter(F.col("succeeded") == 0)
                .select("load_ts", "movie_id", "attempts", "last_status",
                        F.when(F.col("any_200") == 1, F.lit("unparseable")).otherwise(F.lit("http_error")).alias("reason")))

    out = _per_endpoint(details, credits, rejects)
    per_run = out.groupBy("endpoint", "load_ts").agg(F.count(F.lit(1)).alias("_rejects"))
    return (out.join(per_run, ["endpoint", "load_ts"])
            .select("endpoint", "load_ts", "movie_id", "attempts", "last_status", "reason",
                    (F.col("_rejects") > budget).alias("over_budget")))


def assert_within_budget(rejects: DataFrame) -> None:
    """Fail the run when some endpoint and load exceed the reject budget."""
    over = rejects.filter("over_budget").select("endpoint", "load_ts").distinct()
    if n := over.count():
        runs = ", ".join(f"{r.endpoint}@{r.load_ts}" for r in over.orderBy("load_ts", "endpoint").limit(20).collect())
        raise RuntimeError(f"more than {REJECT_BUDGET} keys were never fetched for {n} endpoints and loads, the first being: {runs}")


def fetch_run_stats(details: DataFrame, credits: DataFrame) -> DataFrame:
    def stats(df):
        ok = (F.col("status") == 200) & is_json_object(F.col("body"))
        per_key = df.groupBy("load_ts", "movie_id").agg(F.max(ok.cast("int")).alias("ok"))
        keys = per_key.groupBy("load_ts").agg(F.count(F.lit(1)).alias("keys"),
                                              F.sum("ok").alias("succeeded"))
        reqs = (distinct_requests(df).groupBy("load_ts").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(F.col("status") == 429).alias("status_429"),
            F.count_if(F.col("status").between(500, 599)).alias("status_5xx"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at")))
        return keys.join(reqs, "load_ts")

    out = _per_endpoint(details, credits, stats)
    return out.select("endpoint", "load_ts", "keys", "requests", "retries",
                      F.col("succeeded").cast("bigint").alias("succeeded"),
                      (F.col("keys") - F.col("succeeded")).cast("bigint").alias("rejected"),
                      "status_429", "status_5xx", "first_fetched_at", "last_fetched_at")


def late_landings(listing: DataFrame, details: DataFrame, credits: DataFrame,
                  threshold_hours: float = 24.0) -> DataFrame:
    """Page fetches and keyed responses that landed ``threshold_hours`` or more after
    their load began; each landing counts once."""
    def late(df, name, item):
        micros = F.timestamp_diff("MICROSECOND", F.col("load_ts"), F.col("fetched_at"))
        return (df.select(F.lit(name).alias("table_name"), F.col(item).alias("item_id"),
                          "load_ts", "fetched_at")
                .filter(micros >= F.lit(int(threshold_hours * 3_600_000_000)))
                .distinct()
                .withColumn("hours_late", micros / F.lit(3_600_000_000.0)))

    return (late(listing, "listing_records", "fetch_id")
            .unionByName(late(details, "detail_responses", "request_id"))
            .unionByName(late(credits, "credit_responses", "request_id")))
