"""Mixing sources to target weights, in blocks of a fixed number of words.

Each source's documents are laid end to end and cut into blocks. A source is due as many
blocks as its target asks for; how many of them each output shard takes is drawn by the
multinomial law, given that the shards' counts add up to what the source is due. The slots of
a source are numbered through all shards, and each pass over the source maps them to blocks by
a pseudorandom permutation of the block numbers. So a source is repeated evenly, and a block
comes again only when all others have come. Slots and blocks meet in a join on the block's
number, which no source, however large, makes uneven.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.llm.sharding import exchange_matrix
from reeltrack.llm.staging import stage
from reeltrack.llm.text_columns import WORD, text_of, word_count

#: Slots that one task row stands for before they are listed.
SLOTS_PER_ROW = 50_000


def share_out(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, no share above ``most`` times its size; what is
    above goes to the others by weight, until none is above."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def permuted(place: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key: a four-round Feistel network on
    the next even number of bits, applied again while the result is out of range."""
    bits = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << bits) - np.uint64(1)

    def once(x, bits, mask, key):
        left, right = x >> bits, x & mask
        for r in range(1, 5):
            mixed = (right + key * np.uint64(0x9E3779B97F4A7C15) + np.uint64(r)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return left << bits | right

    out, size, key = place.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        out[todo] = once(out[todo], bits[todo], mask[todo], key[todo])
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


@dataclass
class Mixture:
    """``docs``: id, size and the input's columns as ``row``. ``sources``: sid, source,
    source_size, target. ``rows``: id, sid, size, start (in its source's words). ``slots``: shard,
    slot, sid, block, pass. Only ``docs`` holds texts, so they move once, to meet their parts."""

    docs: DataFrame
    sources: DataFrame
    rows: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """The parts of documents that the mixture takes: id, pass, first and last word (from
        0, the last excluded), shard and slot."""
        b = self.block_words
        held = self.rows.where("size > 0").select("id", "sid", "start", "size", F.explode(F.sequence(
            F.floor(F.col("start") / b), F.floor((F.col("start") + F.col("size") - 1) / b))).alias("block"))
        # A few rows are listed as very many slots, which Spark's size estimate doesn't see: without
        # the hint it would broadcast them.
        return held.join(self.slots.hint("merge"), ["sid", "block"]).select(
            "id", "pass", F.greatest(F.lit(0), F.col("block") * b - F.col("start")).alias("first"),
            F.least("size", (F.col("block") + 1) * b - F.col("start")).alias("last"), "shard", "slot")


def _running_start(rows: DataFrame) -> DataFrame:
    """Adds ``start``: the words of the same source before each row. Sums run within chunks
    of rows and then over the chunks, so a large source is summed by many tasks."""
    rows = rows.withColumn("chunk", F.shiftright("nth", 12))
    inside = Window.partitionBy("sid", "chunk").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("sid").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy("sid", "chunk").agg(F.sum("size").alias("words"))
              .select("sid", "chunk", F.coalesce(F.sum("words").over(across), F.lit(0)).alias("before")))
    return (rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(chunks, ["sid", "chunk"]).withColumn("start", F.col("before") + F.col("within"))
            .select("id", "sid", "size", "start"))


def mix_sources(docs: DataFrame, order: str = "doc_id", size: Column | None = None, weights: tuple[float, ...] = (1, 2, 3), most: float = 3,
                block_words: int = 128, n_shards: int = 16, seed: int = 0) -> Mixture:
    """Plan a mixture of all ``docs`` (``source``, ``text`` and any other columns).

    Sources in order of their names, null last, have the ``weights`` in turn. Together they get
    as many words as the input has, none more than ``most`` times its own. ``size`` gives a
    row's number of words if it is known. Rows without words take no part; repeated rows are
    rows of their own. One row per source comes to the driver. Documents are laid out in the
    order of column ``order``, so where its values are unique the same rows and seed always
    give the same mixture.
    """
    spark = docs.sparkSession
    counted = docs.select(F.struct("*").alias("row"), F.col("source"), (word_count(F.col("text")) if size is None else size).alias("size"))
    whole = stage(counted.withColumn("id", F.monotonically_increasing_id()), "mixed-documents")
    rows = stage(whole.select("id", "source", "size", F.col("row")[order].alias("key")).orderBy("key")
                 .select("id", "source", "size", F.monotonically_increasing_id().alias("nth")), "mixing-order")
    totals = sorted(rows.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [int(r[1] or 0) for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    sources = spark.createDataFrame([(i, r[0], s, t) for i, (r, s, t) in enumerate(zip(totals, sizes, targets))],
                                    "sid int, source string, source_size long, target double")

    blocks = [-(-s // block_words) for s in sizes]
    due = [min(int(most) * n, round(t * n / s)) if s else 0 for n, s, t in zip(blocks, sizes, targets)]
    total = sum(due)
    counts = exchange_matrix([total // n_shards + (j < total % n_shards) for j in range(n_shards)], due, seed)
    ranges, done = [], [0] * len(due)
    for shard, row in enumerate(counts):
        slot = 0
        for sid, n in enumerate(row):
            for k in range(0, n, SLOTS_PER_ROW):
                ranges.append((shard, slot + k, sid, done[sid] + k, min(n - k, SLOTS_PER_ROW), blocks[sid]))
            slot, done[sid] = slot + n, done[sid] + n
    listed = (spark.createDataFrame(ranges, "shard int, slot long, sid int, k long, n long, blocks long")
              .repartition(max(1, min(len(ranges), int(spark.conf.get("spark.sql.shuffle.partitions")))))
              .select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")))

    @F.pandas_udf("long")
    def block_of(k: pd.Series, n: pd.Series, sid: pd.Series) -> pd.Series:
        k, n = k.to_numpy(), n.to_numpy()
        return pd.Series(permuted(k % n, n, (sid.to_numpy() * 1009 + k // n) * 7919 + seed))

    nth = F.col("k") + F.col("i")
    slots = listed.select("shard", (F.col("slot") + F.col("i")).alias("slot"), "sid",
                          F.floor(nth / F.col("blocks")).cast("int").alias("pass"),
                          block_of(nth, F.col("blocks"), F.col("sid")).alias("block"))
    known = rows.join(sources.select("sid", F.col("source").alias("s")), F.col("source").eqNullSafe(F.col("s")))
    return Mixture(whole.select("id", "row", "size"), sources, _running_start(known.select("id", "sid", "size", "nth")), slots, block_words)


def words_taken(mixture: Mixture) -> DataFrame:
    """Per input row: its columns as ``row``, size, its source's source_size and target, and
    ``taken``: the words that the mixture takes of it, repeats counted."""
    taken = mixture.pieces().groupBy("id").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return (mixture.rows.join(taken, "id", "left").join(mixture.sources, "sid").join(mixture.docs.select("id", "row"), "id")
            .select("row", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(mixture: Mixture) -> DataFrame:
    """The mixture as documents: one row per document and pass with the words taken in that
    pass. A document that a pass takes whole keeps its text as it is; of others the parts are
    joined by a line break. The other columns are the document's own."""
    parts = (mixture.pieces().groupBy("id", "pass")
             .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("parts"), F.sum(F.col("last") - F.col("first")).alias("words"))
             .groupBy("id").agg(F.collect_list(F.struct("pass", "parts", "words")).alias("passes")))
    met = mixture.docs.join(parts, "id").select("row", "size", F.explode("passes").alias("p"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    part = lambda p: F.array_join(F.slice("words", p["first"].cast("int") + 1, (p["last"] - p["first"]).cast("int")), " ")
    whole = met.where("p.words = size").select("row.*")
    cut = (met.where("p.words < size").select("row", "row.text", "p").select("row", "p", words.alias("words"))
           .select("row", F.array_join(F.transform("p.parts", part), "\n").alias("text")))
    return whole.unionByName(cut.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in whole.columns)))
