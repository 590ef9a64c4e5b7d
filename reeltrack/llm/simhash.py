"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the hashes of the text's word shingles have it
set. Documents are linked when their fingerprints differ in at most ``max_bits`` bits.

To find the links, each fingerprint becomes a point: the numbers of set bits in its 32
segments of two bits. The Manhattan distance of two points is never above the number of
differing bits, so only points within ``max_bits`` of each other matter. The axes form
``max_bits + 4`` slabs; points that close agree on all but ``max_bits`` slabs, so they share a
grid cell for at least one choice of four slabs. Pairs in a cell are held against the
Manhattan bound and then against the fingerprints themselves.

Equal fingerprints are one point, whatever the number of copies. Cells with very many
different fingerprints, as a large family of variants makes them, are not paired: their
members are linked through the fingerprints one bit away from them, which connects the same
documents in time proportional to the members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrack.llm.components import connected_components
from reeltrack.llm.staging import stage
from reeltrack.llm.words import text_groups

SEED = 42
#: Cells with more members than this are linked without pairing.
PAIRED_MEMBERS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    line, ends, at = memoryview(b" ".join(words)), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], SEED) for s, e in zip(starts, last)), np.uint64, len(last))
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (long) of every document, over its whole text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())],
                ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, fingerprint long")


def _segment_counts(fp: Column) -> Column:
    """The set bits of each two-bit segment, written in place as 00, 01 or 11. So two points'
    Manhattan distance is the number of bits in which they differ."""
    odd = F.lit(0x5555555555555555)
    low, high = fp.bitwiseAND(odd), F.shiftrightunsigned(fp, 1).bitwiseAND(odd)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _slab_choices(max_bits: int) -> list[int]:
    """Masks over the packed points, one for each choice of four slabs."""
    slabs = [0] * (max_bits + 4)
    for segment in range(32):
        slabs[segment % len(slabs)] |= 3 << 2 * segment
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(sum(choice)) for choice in combinations(slabs, 4)]


def fingerprint_links(points: DataFrame, max_bits: int, paired_members: int = PAIRED_MEMBERS) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints (column ``fp``, unique) that connect exactly
    those that chains of steps of at most ``max_bits`` bits connect."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    cell = F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), F.col("point").bitwiseAND(F.lit(mask)).alias("at"))
                               for i, mask in enumerate(_slab_choices(max_bits)))))
    cells = points.select("fp", _segment_counts(F.col("fp")).alias("point")).select("fp", cell.alias("c")).select("fp", "c.*")
    shared = cells.groupBy("choice", "at").agg(F.count("*").alias("members")).where("members > 1")
    members = stage(cells.join(shared, ["choice", "at"]), "shared-cells")

    few = members.where(F.col("members") <= paired_members).select("choice", "at", "fp")
    a, b = few.withColumnRenamed("fp", "a"), few.withColumnRenamed("fp", "b")
    close = ((F.col("a") < F.col("b"))
             & (F.bit_count(_segment_counts(F.col("a")).bitwiseXOR(_segment_counts(F.col("b")))) <= max_bits)
             & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    paired = a.join(b, ["choice", "at"]).where(close).select("a", "b")

    # Two fingerprints at most two bits apart have one in common that is at most one bit from each.
    flips = [F.lit(0), *(F.lit((1 << i) - ((1 << 64) if i == 63 else 0)) for i in range(64))]
    near = F.explode(F.array(*(F.col("fp").bitwiseXOR(flip) for flip in flips)))
    many = members.where(F.col("members") > paired_members).select("fp").distinct()
    around = many.select("fp", near.alias("near"))
    if max_bits < 2:
        around = around.where(F.lit(False)) if max_bits == 0 else around.select(F.col("fp"), "near").join(
            many.select(F.col("fp").alias("near")), "near", "left_semi")
    centres = around.groupBy("near").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = around.join(centres, "near").where("fp != b").select(F.col("fp").alias("a"), "b")
    return paired.unionByName(linked).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id: the smallest doc_id that chains of
    links reach, the document's own included.

    Null and empty texts have fingerprint zero and are linked like any other. Repeated rows get
    the same component. Rows without doc_id are left out, as nothing could refer to them.
    """
    prints = stage(fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle_words), "fingerprints")
    points = stage(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    links = fingerprint_links(points.select("fp"), max_bits)
    first = lambda side: points.select(F.col("fp").alias(side), F.col("first_doc").alias(f"{side}_doc"))
    by_doc = links.join(first("a"), "a").join(first("b"), "b").select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b"))
    found = connected_components(by_doc)
    groups = points.join(found, F.col("first_doc") == F.col("node"), "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("component", "first_doc").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
