"""A uniform shuffle of rows into shards of exact sizes.

The number of rows that each input partition sends to each shard is drawn first, as one
matrix whose row sums are the partitions' sizes and whose column sums are the shards' sizes
(a multivariate hypergeometric law). Each partition then permutes its own rows and deals them
out by these counts, the rows are exchanged, and each shard permutes what it received. The
result is distributed as a shuffle of the whole table, though no task sees more than a part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.llm.staging import stage

#: From this population on, numpy refuses to draw hypergeometric numbers.
NUMPY_BELOW = 10**9
#: The matrix is broadcast up to this size, and joined by partition beyond it.
BROADCAST_BYTES = 64 << 20


def _draw(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows, taken without replacement, are among the ``good``.

    For large populations the law itself is summed up outwards from its peak, from the ratios
    between neighbours, as far as a double can tell its terms from zero.
    """
    total = good + bad
    if total < NUMPY_BELOW:
        return int(rng.hypergeometric(good, bad, sample)) if total else 0
    peak = (good + 1) * (sample + 1) // (total + 2)
    spread = (sample * (good / total) * (bad / total) * (total - sample) / (total - 1)) ** 0.5
    reach = int(12 * spread) + 40
    low, high = max(0, sample - bad, peak - reach), min(good, sample, peak + reach)
    k = np.arange(low, high, dtype=float)
    ratios = np.log((good - k) * (sample - k)) - np.log((k + 1) * (bad - sample + k + 1))
    law = np.r_[0.0, np.cumsum(ratios)]
    below = np.cumsum(np.exp(law - law.max()))
    return low + min(int(np.searchsorted(below, rng.random() * below[-1], "right")), high - low)


def exchange_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, with exact sums on both sides."""
    rng, left, matrix = np.random.default_rng(seed), list(shard_rows), []
    for rows in partition_rows:
        sent, rest = [], sum(left)
        for j, room in enumerate(left):
            rest -= room
            sent.append(_draw(rng, room, rest, rows))
            rows -= sent[j]
        left = [a - b for a, b in zip(left, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0, block_rows: int = 10_000) -> DataFrame:
    """Deal all rows into ``n_shards`` shards in uniformly random order.

    Returns the columns of ``rows`` plus ``shard`` (0 to n_shards - 1) and ``slot`` (the row's
    place in its shard, from 0 without gaps); input columns of these names are replaced. Shard
    sizes differ by one row at most. Nulls and repeated rows are rows like any other, and an
    empty table gives an empty result. The same files read in the same way give the same
    shuffle. Within a shard, blocks of about ``block_rows`` rows are permuted side by side.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    # Shards and slots are drawn for numbers alone. The rows themselves move once, at the end.
    whole = stage(rows.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-rows")
    local = (whole.select("number", F.rand(seed).alias("draw"), F.rand(seed + 1).alias("place"))
             .sortWithinPartitions("draw").withColumn("id", F.monotonically_increasing_id()).drop("draw"))
    # The id holds the partition above bit 33 and the place in the permuted partition below.
    dealt = (stage(local, "shuffled-partitions").withColumn("part", F.shiftright("id", 33))
             .withColumn("nth", F.col("id").bitwiseAND((1 << 33) - 1)))

    sizes = sorted(tuple(r) for r in dealt.groupBy("part").count().collect())
    total = sum(n for _, n in sizes)
    shard_rows = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    matrix = exchange_matrix([n for _, n in sizes], shard_rows, seed)
    ends = spark.createDataFrame([(p, np.cumsum(sent).tolist()) for (p, _), sent in zip(sizes, matrix)],
                                 "part long, ends array<long>")
    if 8 * n_shards * len(sizes) <= BROADCAST_BYTES:
        ends = F.broadcast(ends)
    shard = F.size(F.filter("ends", lambda end: end <= F.col("nth"))).cast("int")
    blocks = [max(1, -(-n // block_rows)) for n in shard_rows[:1]][0]
    sent = dealt.join(ends, "part").select(
        "number", "id", "place", shard.alias("shard"), F.floor(F.col("place") * blocks).cast("int").alias("block"))

    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sent.groupBy("shard", "block").count()
               .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    nth = F.row_number().over(Window.partitionBy("shard", "block").orderBy("place", "id"))
    slots = (sent.withColumn("nth", nth).join(offsets, ["shard", "block"])
             .select("number", "shard", (F.col("offset") + F.col("nth") - 1).alias("slot")))
    # The numbers are the small side, so the rows needn't be sorted to meet them.
    return whole.join(slots.hint("shuffle_hash"), "number").select("row.*", "shard", "slot")
