"""Revision of stored tables when loads that they have applied gain or lose rows.

The keys that a revised load held before and holds now are rebuilt, in every table concerned,
from the staged batches of all applied loads. Other keys keep their rows, and buckets without
such keys aren't rewritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.plans import refresh
from reeltrack.sinks.versioned import HadoopFS
from reeltrack.sinks.warehouse import Warehouse
from reeltrack.streaming.landing import in_parallel

#: Key columns that the staged batches hold.
BATCH_KEYS = {"batch_movies": ["movie_id"], "batch_movie_genres": ["movie_id", "genre_id"], "batch_people": ["person_id"],
              "batch_entries": ["credit_id"]}


def stage_and_revise(wh: Warehouse, stage: Callable[[], None], late: dict[str, dict], known: dict[str, dict]) -> Callable[[str], DataFrame]:
    """Stage batches and bring tables that applied some of their loads before up to date.

    ``late`` has those loads by table, with their new digests; ``known`` the digests each table has
    noted. The keys that the loads held so far are written down first, in a folder named after
    the change, so a run that stops halfway can be repeated. Returns what reads those keys.
    """
    changes = sorted((x.isoformat(), known[t].get(x, ""), d) for t, due in late.items() for x, d in due.items())
    if not changes:
        stage()
        return lambda batch: wh.read(batch).limit(0)
    folder = f"{wh.root}/revised/{hashlib.sha256(repr(changes).encode()).hexdigest()[:16]}"
    fs = HadoopFS(wh.spark, folder)
    loads = {b: sorted(set().union(*(late[t] for t in late if refresh.BATCH_OF[t] == b))) for b in BATCH_KEYS}
    loads = {b: due for b, due in loads.items() if due}

    def save(batch: str) -> Callable[[], None]:
        held = refresh.among(wh.read(batch), loads[batch]).select(*BATCH_KEYS[batch])
        return lambda: held.distinct().write.mode("overwrite").parquet(f"{folder}/{batch}")

    in_parallel([save(b) for b in loads if not fs.exists(fs.path(b, "_SUCCESS"))])
    before = lambda batch: wh.spark.read.parquet(f"{folder}/{batch}")
    stage()

    def revise(name: str) -> Callable[[], None]:
        table, on, batch = wh.keyed(name), refresh.MART_KEYS[name], refresh.BATCH_OF[name]
        now = refresh.among(wh.read(batch), list(late[name])).select(*on)
        keys = before(batch).select(*on).unionByName(now).where(F.col(on[0]).isNotNull()).distinct()

        def run() -> None:
            buckets = table.buckets_of(keys)
            kept = table.read(buckets).join(keys, on, "left_anti")
            rows = refresh.after_all_loads(wh, name, max(known[name]), keys)
            table.replace(kept.select(*rows.columns).unionByName(rows), buckets, loads=late[name])

        return run

    in_parallel([revise(t) for t, due in late.items() if due])
    return before
