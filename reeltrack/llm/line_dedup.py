"""Removal of lines that earlier documents already hold.

The lines seen so far are kept as *runs*: tables of line hashes, bucketed and sorted by
hash. A new batch of documents reduces its lines to distinct hashes, anti-joins them with
every run (a merge join without a shuffle of the runs), and adds what is left as a run of
its own. Whenever a level holds ``fanout`` runs they are merged into one run of the next
level, so a batch meets a number of runs that grows with the logarithm of the batches.

A line's key is the line without white space at both ends and with A-Z in lower case. Keys
are compared by 128 bits of hash. Only hashes are shuffled to find repeats; whole texts move
once, to meet the positions of their dropped lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.llm.staging import stage
from reeltrack.llm.text_columns import SPACES, ascii_lower, text_of
from reeltrack.session import new_state_dir

KEY = ["h1", "h2"]


class LineRuns:
    """Levelled sorted runs of line hashes, each hash with the smallest doc_id of the batch
    that brought it. A hash is in one run only."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark = spark
        self.fanout = fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self.buckets, *KEY).write.format("parquet")
         .bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", new_state_dir(self.spark, "line-run")).saveAsTable(name))
        return name

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Take in one batch of ``lines`` (doc_id, h1, h2). Batches come in order of doc_id."""
        fresh = lines.groupBy(*KEY).agg(F.min("doc_id").alias("first_doc"))
        for run in self.tables():
            fresh = fresh.join(run.select(*KEY).hint("merge"), KEY, "left_anti")
        self.levels[0].append(self._write(fresh))
        self._compact()

    def _compact(self) -> None:
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self.first_seen([self.spark.table(name) for name in self.levels[level]])
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(merged))
            self.levels[level] = []
            level += 1

    def first_seen(self, tables: list[DataFrame] | None = None) -> DataFrame:
        """Every known hash with the document that keeps its lines."""
        tables = self.tables() if tables is None else tables
        out = tables[0]
        for other in tables[1:]:
            out = out.unionByName(other)
        return out


def _lines(text: Column) -> Column:
    return F.split(text_of(text), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` code points."""
    key = ascii_lower(F.btrim(F.col("line"), F.lit(SPACES)))
    return (docs.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
            .select("doc_id", "text_hash", "pos", key.alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), F.col("key")).alias("h2")))


def _kept_mask(dropped: Column) -> Column:
    """One boolean per line up to the last dropped one, from the sorted dropped positions.
    Built from the gaps between them, so it takes time in proportion to its length."""
    gap = lambda pos, i: pos - F.when(i == 0, F.lit(-1)).otherwise(F.get(dropped, i - 1)) - 1
    return F.flatten(F.transform(dropped, lambda pos, i: F.concat(
        F.array_repeat(F.lit(True), gap(pos, i).cast("int")), F.array(F.lit(False)))))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """Drop every line whose key an earlier document (by doc_id) holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    n_lines, n_dropped and kept_text, one row per input row.

    - Lines whose key is shorter than ``min_chars`` code points always stay.
    - Repeats within the one document that keeps a line stay as well.
    - A null or empty text is one empty line.
    - A row without doc_id stays whole and counts as no evidence against others.
    - Rows that share a doc_id are one document; each loses the lines of its own text.
    """
    docs = docs.select("doc_id", "text")
    lines = stage(line_hashes(docs, min_chars), "line-hashes")
    shares = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("doc_id", shares, 1000).alias("cuts")).first()["cuts"] or []
    edges = [None, *sorted(set(cuts)), None]
    runs = LineRuns(docs.sparkSession, fanout)
    for low, high in zip(edges, edges[1:]):
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))

    # A line stays in the document that keeps its key. Joining on the document as well deals
    # a frequent line out over all the documents that hold it.
    keepers = runs.first_seen().withColumnRenamed("first_doc", "doc_id")
    dropped = (lines.join(keepers, [*KEY, "doc_id"], "left_anti")
               .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
               .select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), "dropped"))
    met = docs.join(dropped, (F.col("doc_id") == F.col("d")) & (F.xxhash64("text") == F.col("t")), "left")
    mask = F.when(F.col("dropped").isNotNull(), _kept_mask(F.col("dropped")))
    out = met.select("doc_id", "text", F.coalesce(F.size("dropped"), F.lit(0)).alias("n"), mask.alias("mask"))
    kept = F.array_join(F.filter(_lines(F.col("text")), lambda _, i: F.coalesce(F.get("mask", i), F.lit(True))), "\n")
    return out.select(
        "doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.when(F.col("mask").isNull(), 0).otherwise(F.col("n")).cast("long").alias("n_dropped"),
        F.when(F.col("mask").isNull(), text_of(F.col("text"))).otherwise(kept).alias("kept_text"))
