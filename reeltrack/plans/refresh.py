"""Transformation run: apply loads to staging, history and bridges, then update the
dimensions and the genre lookup and run the declared checks.

Loads are applied in ``loaded_at`` order. Every table is kept by key (see
:mod:`reeltrack.sinks.bucketed`), so a load rewrites only the buckets of its keys, and readers
always see a complete table. Per load:

- ``stg_movies``, ``stg_people``: keyed upsert of the load's rows;
- ``movies_snapshot``, ``people_snapshot``: the load's rows extend the type-2 history, of which
  only the open versions are read;
- ``bridge_movie_genres``: upsert on ``(movie_id, genre_id)``;
- ``bridge_movie_credits``: null and repeated credit ids of the batch are reported to
  ``credit_key_problems``; a repeated id resolves to its last entry; then upsert.

The dimensions then take the keys that the loads touched from staging and history.

Every table notes the loads that it has taken in, each with a digest of its landings. Only loads
whose digest differs from the noted one are staged and applied. So a table left out of an earlier
run catches up, a load that gained or lost landings since is revised (see
:mod:`reeltrack.plans.revise`), one whose landings are gone is withdrawn, and running the refresh
again changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.operators.dedup import keep_last
from reeltrack.operators.quality import Check, run_checks
from reeltrack.operators.scd2 import scd2_apply, scd2_backfill
from reeltrack.operators.upsert import key_problems, upsert
from reeltrack.plans import marts, raw, responses, schemas
from reeltrack.sinks.versioned import inline
from reeltrack.sinks.warehouse import Warehouse
from reeltrack.sources.landings import Landings

MART_SCHEMAS = {
    "stg_movies": schemas.STG_MOVIES,
    "stg_people": schemas.STG_PEOPLE,
    "movies_snapshot": schemas.MOVIES_SNAPSHOT,
    "people_snapshot": schemas.PEOPLE_SNAPSHOT,
    "dim_movies": schemas.DIM_MOVIES,
    "dim_people": schemas.DIM_PEOPLE,
    "ref_genres": schemas.REF_GENRES,
    "bridge_movie_genres": schemas.BRIDGE_MOVIE_GENRES,
    "bridge_movie_credits": schemas.BRIDGE_MOVIE_CREDITS,
    "check_results": schemas.CHECK_RESULTS,
    "credit_key_problems": schemas.CREDIT_KEY_PROBLEMS,
    "batch_movies": schemas.STG_MOVIES,
    "batch_entries": schemas.CREDIT_ENTRIES,
    "batch_people": schemas.STG_PEOPLE,
    "batch_movie_genres": schemas.RAW_MOVIE_GENRES,
    "batch_genres": schemas.RAW_GENRES,
}
BATCH_PARTITIONS = {name: ["loaded_at"] for name in
                    ("batch_movies", "batch_entries", "batch_people", "batch_movie_genres", "batch_genres",
                     "credit_key_problems")}
#: Columns by which tables are kept up to date.
MART_KEYS = {
    "stg_movies": ["movie_id"], "stg_people": ["person_id"],
    "movies_snapshot": ["movie_id"], "people_snapshot": ["person_id"],
    "bridge_movie_genres": ["movie_id", "genre_id"], "bridge_movie_credits": ["credit_id"],
    "dim_movies": ["movie_id"], "dim_people": ["person_id"],
}
HISTORIES = {"movies_snapshot": marts.MOVIE_METRICS, "people_snapshot": marts.PERSON_METRICS}
MARTS = ["dim_movies", "dim_people", "ref_genres", "bridge_movie_genres", "bridge_movie_credits"]

REPORTED_TABLES = ["stg_movies", "stg_people", "movies_snapshot", "people_snapshot", "dim_movies",
                   "dim_people", "ref_genres", "bridge_movie_genres", "bridge_movie_credits"]

# The declared checks over the five marts.
DECLARED_CHECKS = [
    Check("dim_movies", "movie_id", "not_null"),
    Check("dim_movies", "movie_id", "unique"),
    Check("dim_movies", "popularity", "not_null"),
    Check("dim_people", "person_id", "not_null"),
    Check("dim_people", "person_id", "unique"),
    Check("ref_genres", "genre_id", "not_null"),
    Check("ref_genres", "genre_id", "unique"),
    Check("bridge_movie_genres", "movie_id", "not_null"),
    Check("bridge_movie_genres", "movie_id", "relationships", "dim_movies", "movie_id"),
    Check("bridge_movie_genres", "genre_id", "not_null"),
    Check("bridge_movie_genres", "genre_id", "relationships", "ref_genres", "genre_id"),
    Check("bridge_movie_credits", "credit_id", "not_null"),
    Check("bridge_movie_credits", "credit_id", "unique"),
    Check("bridge_movie_credits", "movie_id", "not_null"),
    Check("bridge_movie_credits", "movie_id", "relationships", "dim_movies", "movie_id"),
    Check("bridge_movie_credits", "person_id", "not_null"),
    Check("bridge_movie_credits", "person_id", "relationships", "dim_people", "person_id"),
]

PER_LOAD_TABLES = ["stg_movies", "movies_snapshot", "stg_people", "people_snapshot",
                   "bridge_movie_genres", "bridge_movie_credits"]


def mart_warehouse(spark: SparkSession, root: str, database: str | None = None, buckets: int = 4) -> Warehouse:
    """The stored tables below ``root``. With ``database``, the five marts can be read as
    ``database.name`` from Spark's catalog. Choose ``buckets`` once, so that one holds about a
    gigabyte."""
    views = {name: f"{database}.{name}" for name in MARTS} if database else {}
    return Warehouse(spark, root, MART_SCHEMAS, BATCH_PARTITIONS, MART_KEYS, dict.fromkeys(HISTORIES, "valid_to"), buckets, views)


def staged_batches(ld: Landings) -> dict[str, DataFrame]:
    """The per-load batches the refresh applies, for the loads present in ``ld``."""
    return {
        "batch_movies": raw.listed_movies(ld.listing).select(*marts.STG_MOVIES_COLUMNS),
        "batch_entries": chosen_entries(ld.credits),
        "batch_movie_genres": raw.raw_movie_genres(ld.listing),
        "batch_genres": raw.raw_genres(ld.genre_lists),
    }


#: The staged batch that each stored table is built from.
BATCH_OF = {
    "stg_movies": "batch_movies", "movies_snapshot": "batch_movies", "dim_movies": "batch_movies",
    "stg_people": "batch_people", "people_snapshot": "batch_people", "dim_people": "batch_people",
    "bridge_movie_genres": "batch_movie_genres", "bridge_movie_credits": "batch_entries", "ref_genres": "batch_genres",
}


def stage_batches(wh: Warehouse, ld: Landings, loads: dict[str, list]) -> None:
    """Write each batch for its ``loads``, replacing their partitions, as concurrent jobs.
    Credits bodies are parsed once; people and credit rows derive from the staged entries. People
    are staged too, as several tables take them and most are named by many entries. The
    credit-id problems of the staged batches are reported before any reaches the upsert."""
    def write(name: str) -> None:
        staged = inline(wh.spark, "loaded_at", "timestamp_ntz", loads[name])
        fetched = staged
        if name == "batch_genres":  # only a load that fetched genres has a list of them
            fetched = ld.genre_lists.select(F.col("load_ts").alias("loaded_at")).join(F.broadcast(staged), "loaded_at", "left_semi")
        wh.partitioned(name).overwrite_partitions(staged_batches(ld.among(loads[name]))[name], fetched, staged)
        if name == "batch_entries":
            if loads.get("batch_people"):
                stage_people(wh, loads["batch_people"])
            report_credit_key_problems(wh, staged.withColumnRenamed("loaded_at", "load_ts"))

    due = [name for name in loads if loads[name] and name != "batch_people"]
    with ThreadPoolExecutor(max_workers=len(due) or 1) as pool:
        list(pool.map(write, due))


def stage_people(wh: Warehouse, loads: list | None = None) -> None:
    """Write the people that the staged entries of ``loads`` (by default all) name."""
    entries = wh.read("batch_entries") if loads is None else among(wh.read("batch_entries"), loads)
    replaced = None if loads is None else inline(wh.spark, "loaded_at", "timestamp_ntz", loads)
    people = raw.people_from_entries(entries.withColumnRenamed("loaded_at", "load_ts"))
    wh.partitioned("batch_people").overwrite_partitions(people, replaced)


def report_credit_key_problems(wh: Warehouse, loads: DataFrame) -> None:
    """Null and repeated credit ids of the staged batches of ``loads`` (a frame of
    ``load_ts``), replacing those loads' rows of ``credit_key_problems``."""
    entries = (wh.read("batch_entries")
               .join(F.broadcast(loads.select(F.col("load_ts").alias("loaded_at"))), "loaded_at", "left_semi")
               .withColumn("load_ts", F.col("loaded_at")))
    problems = key_problems(raw.credit_rows_from_entries(entries), ["loaded_at", "credit_id"]).filter(
        F.col("loaded_at").isNotNull()).select("loaded_at", "credit_id", "problem", "rows")
    wh.partitioned("credit_key_problems").overwrite_partitions(problems, loads.select(F.col("load_ts").alias("loaded_at")))


def chosen_entries(credits: DataFrame) -> DataFrame:
    return (responses.chosen_credit_entries(credits)
            .withColumn("loaded_at", F.col("load_ts")).drop("load_ts", "request_id"))


def staged_rows(wh: Warehouse, table: str) -> DataFrame:
    """The rows that all staged loads have for a table, before one is chosen per credit id."""
    batch = wh.read(BATCH_OF[table])
    if BATCH_OF[table] != "batch_entries":
        return batch
    return raw.credit_rows_from_entries(batch.withColumn("load_ts", F.col("loaded_at")))


def among(df: DataFrame, loads: list) -> DataFrame:
    """Rows of ``loads``; other loads' partitions aren't read."""
    return df.where(F.col("loaded_at").isin([F.lit(x).cast("timestamp_ntz") for x in loads]))


def landing_digests(ld: Landings) -> dict:
    """Per load, a digest of which landings it has. Rows never change once landed, so their ids
    tell. One number per load comes to the driver."""
    ids = [df.select("load_ts", F.xxhash64(F.lit(i), *keys).cast("decimal(20,0)").alias("h")) for i, (df, keys) in enumerate((
        (ld.listing, ["fetch_id", "position"]), (ld.credits, ["request_id"]), (ld.genre_lists, ["fetched_at"])))]
    both = ids[0].unionByName(ids[1]).unionByName(ids[2]).groupBy("load_ts").agg(F.sum("h").alias("h"), F.count("*").alias("n"))
    return {r.load_ts: r.digest for r in both.select("load_ts", F.hex(F.xxhash64("h", "n")).alias("digest")).collect()}


def after_all_loads(wh: Warehouse, name: str, upto, keys: DataFrame | None = None) -> DataFrame:
    """A table, or its rows for some keys, as the staged loads up to ``upto`` leave it when they are
    applied one after another."""
    on = MART_KEYS[name]
    rows = staged_rows(wh, name).where(F.col("loaded_at") <= F.lit(upto).cast("timestamp_ntz"))
    rows = rows if keys is None else rows.join(keys, on, "left_semi")
    if name in HISTORIES:
        rows = scd2_backfill(rows, on[0], "loaded_at", HISTORIES[name])
    else:
        rows = marts.bridge_from_credit_rows(rows) if name == "bridge_movie_credits" else keep_last(rows, on, ["loaded_at"])
    return rows.select(*wh.schemas[name].names)


def apply_loads(wh: Warehouse, name: str, digests: dict) -> None:
    """Apply staged loads to a table one after another, noting each with its digest. A new table
    takes all loads that are there in one pass, which writes it once and gives the same rows."""
    table, keys = wh.keyed(name), MART_KEYS[name]
    if digests and not table.live().number:
        return table.replace(after_all_loads(wh, name, max(digests)), loads=digests)
    touched: dict = {load_ts: [] for load_ts in digests}
    held = among(wh.read(BATCH_OF[name]), list(digests)).where(F.col(keys[0]).isNotNull())
    for load_ts, bucket in held.select("loaded_at", table.bucket()).distinct().collect():
        touched[load_ts].append(bucket)
    for load_ts, buckets in sorted(touched.items()):
        batch = among(staged_rows(wh, name), [load_ts])
        if name in HISTORIES:
            rows = scd2_apply(table.read(buckets, open_only=True), batch, keys[0], "loaded_at", HISTORIES[name])
        else:
            batch = marts.bridge_from_credit_rows(batch) if name == "bridge_movie_credits" else batch
            rows = upsert(table.read(buckets), batch, keys)
        table.replace(rows, buckets, load_ts if name in HISTORIES else None, {load_ts: digests[load_ts]})


def update_dimension(wh: Warehouse, name: str, keys: DataFrame | None, digests: dict) -> None:
    """Take the rows of ``keys`` (of all, if None) anew from staging and history."""
    table, (key,) = wh.keyed(name), MART_KEYS[name]
    kind = name.removeprefix("dim_")
    build = marts.dim_movies_stored if kind == "movies" else marts.dim_people_stored
    staging, history = wh.keyed(f"stg_{kind}"), wh.keyed(f"{kind}_snapshot")
    if keys is None:
        return table.replace(build(staging.read(), history.read()), loads=digests)
    buckets = table.buckets_of(keys)
    current, past = (t.read(buckets).join(keys, key, "left_semi") for t in (staging, history))
    kept = table.read(buckets).join(keys, key, "left_anti")
    return table.replace(kept.unionByName(build(current, past)), buckets, loads=digests)


def run_declared_checks(wh: Warehouse, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run the 17 declared checks over the marts (by default the stored ones) and store the results."""
    tables = tables or {n: wh.read(n) for n in MARTS}
    wh.table("check_results").publish(run_checks(DECLARED_CHECKS, tables))
    return wh.read("check_results")


def _needs(tables: list[str]) -> list[str]:
    need = set(tables)
    if "dim_movies" in need:
        need |= {"stg_movies", "movies_snapshot"}
    if "dim_people" in need:
        need |= {"stg_people", "people_snapshot"}
    return [t for t in PER_LOAD_TABLES if t in need]


def refresh(spark: SparkSession, root: str, ld: Landings, loads: list, tables: list[str] | None = None,
            checks: bool = True, database: str | None = None) -> Warehouse:
    """Bring the tables below ``root`` in line with ``loads`` of ``ld``: revise applied loads whose
    landings changed, apply new ones in order, update the marts and check them. A load without
    landings leaves the tables as if it had never run. Other loads stay as they are.

    ``tables`` limits the run to some tables (and what they depend on); by default
    everything is refreshed. ``database`` lets all sessions read the marts by name.
    """
    from reeltrack.plans import revise

    tables = list(tables or REPORTED_TABLES)
    wh = mart_warehouse(spark, root, database)
    per_load = _needs(tables)
    found = landing_digests(ld)
    digests = {x: found.get(x, "") for x in loads}
    kept_by_key = [*per_load, *(t for t in tables if t.startswith("dim_"))]
    known = {t: wh.keyed(t).live().loads for t in kept_by_key}
    changed = {t: {x: d for x, d in digests.items() if known[t].get(x, "") != d} for t in kept_by_key}
    late = {t: {x: d for x, d in changed[t].items() if known[t] and x <= max(known[t])} for t in per_load}

    batches: dict[str, set] = {"batch_genres": set(loads)} if "ref_genres" in tables else {}
    for t in per_load:
        batches.setdefault(BATCH_OF[t], set()).update(changed[t])
    if "batch_people" in batches:
        batches.setdefault("batch_entries", set()).update(batches["batch_people"])
        if wh.partitioned("batch_entries").exists() and not wh.partitioned("batch_people").exists():
            stage_people(wh)  # loads that were staged before people were
    stage = lambda: stage_batches(wh, ld, {name: sorted(due) for name, due in batches.items()})
    before = revise.stage_and_revise(wh, stage, late, known)

    def catch_up(name: str) -> None:
        apply_loads(wh, name, {x: d for x, d in changed[name].items() if x not in late[name]})

    def dimension(name: str) -> None:
        source = f"stg_{name.removeprefix('dim_')}"
        if not changed[name]:
            return
        keys = None
        if known[name] and known[name] == known[source]:  # else it missed changes of an earlier run
            key = MART_KEYS[name][0]
            keys = among(wh.read(BATCH_OF[name]), list(changed[name])).select(key)
            if late[source]:
                keys = keys.unionByName(before(BATCH_OF[name]).select(key))
            keys = keys.where(F.col(key).isNotNull()).distinct()
        update_dimension(wh, name, keys, changed[name])

    with ThreadPoolExecutor(max_workers=len(PER_LOAD_TABLES)) as pool:
        list(pool.map(catch_up, per_load))
        jobs = [pool.submit(dimension, t) for t in tables if t.startswith("dim_")]
        if "ref_genres" in tables:
            genres = marts.ref_genres_from_raw(wh.read("batch_genres"), wh.partitioned("batch_genres").partitions())
            jobs.append(pool.submit(wh.table("ref_genres").publish, genres, allow_empty=True, reconcile=False))
        for job in jobs:
            job.result()
    if checks and set(REPORTED_TABLES) <= set(tables):
        run_declared_checks(wh)
    return wh


def table_sizes(wh: Warehouse) -> DataFrame:
    """``(table_name, row_count)`` of the reported tables, counted in one job."""
    parts = [wh.read(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in REPORTED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
