"""Removal of passages that earlier documents already hold.

Every run of ``width`` consecutive words is a window. To find the windows that occur in more
than one document without shuffling them all, a count-min sketch comes first: each task hashes
its windows to the cells of a sketch, the tasks' sketches are merged by segments of cells, and
the cells counted twice or more are kept as one bit each. A window whose cells do not all have
their bit occurs once for certain. A second pass sends only the others, estimated as repeated,
to an exact grouping by 96 bits of hash. The sketch can only overestimate, so no repeat is lost.

Within a task, a window held by several documents is sent for the smallest of them only; the
others are settled at once. So a passage that very many documents share costs one row per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.llm.words import look_up, text_groups, window_places, windows, word_hashes

_BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
ROWS = 2  # of the sketch
SEGMENT_BITS = 22
#: Cells per row of the sketch: about four for each window, within these bounds. Its bits are
#: broadcast, 2**29 cells in two rows being 128 MB. A fuller sketch lets more single windows
#: through to the exact grouping and loses nothing.
LEAST_BITS, MOST_BITS = SEGMENT_BITS, 29
#: Windows that one task of the exact grouping is meant to hold.
WINDOWS_PER_BUCKET = 1_500_000


def _hashed(texts: list[bytes], memo, width: int):
    values, counts = look_up(texts, memo)
    at, text, place = window_places(counts, width)
    return values, at, text, place, windows(values, width, _BASES[0])[at]


def _cells(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The windows' cells, one array for each row of the sketch."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return [(h >> np.uint64(64 - bits)).astype(np.int64) for h in (mixed, mixed * np.uint64(0x94D049BB133111EB))]


def _pack(values: np.ndarray) -> bytes:
    """Numbers as differences, byte plane by byte plane: Spark's compression then leaves little
    of sorted numbers. Differences wrap round, so any order can be read back."""
    gaps = np.diff(values, prepend=values.dtype.type(0))
    return np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, gaps.itemsize).T).tobytes()


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


@lru_cache(maxsize=1)
def _bitmap(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(ROWS, -1)


def repeated_cells(docs: DataFrame, width: int, bits: int) -> np.ndarray:
    """The merged sketch: a bit for every cell, set if at least two windows fell into it."""
    size = 1 << SEGMENT_BITS

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_hashes()
        for _, texts in text_groups(batches):
            hashes = _hashed(texts, memo, width)[-1]
            for row, cells in enumerate(_cells(hashes, bits)):
                cells.sort()
                cells = cells[np.r_[True, True, cells[2:] != cells[:-2]][: len(cells)]]  # two of a kind tell enough
                cuts = np.searchsorted(cells, np.arange(0, (1 << bits) + 1, size))
                parts = [(row << (bits - SEGMENT_BITS) | i, _pack((cells[a:b] - i * size).astype(np.uint32)))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), pa.binary()))], ["segment", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments come one after another; two bit-sized counters per cell are all that is held."""
        segment, once, twice = None, np.zeros(size, bool), np.zeros(size, bool)
        done = lambda: pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())], ["segment", "cells"])
        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != segment:
                    if segment is not None:
                        yield done()
                    segment = key
                    once[:], twice[:] = False, False
                cells = _unpack(data, np.uint32)
                twice[cells[once[cells]]] = True
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
        if segment is not None:
            yield done()

    merged = (docs.mapInArrow(sketch, "segment int, cells binary").repartition("segment")
              .sortWithinPartitions("segment").mapInArrow(merge, "segment int, cells binary"))
    out = np.zeros((ROWS << (bits - SEGMENT_BITS), size // 8), np.uint8)
    for segment, cells in merged.toLocalIterator():
        out[segment] = np.frombuffer(cells, np.uint8)
    return out.reshape(ROWS, -1)


def _leaders(h1: np.ndarray, h2: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal windows. Returns an order of the entries, and for each entry in that order
    the smallest document of its group."""
    order = np.lexsort((docs, h2, h1))
    h1, h2, docs = h1[order], h2[order], docs[order]
    new = np.ones(len(order), bool)
    new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
    return order, docs[new][np.cumsum(new) - 1] if len(order) else docs


def _cuts(keys: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal keys."""
    edges = [0, *(np.nonzero(np.diff(keys))[0] + 1).tolist(), len(keys)]
    return [(a, b) for a, b in zip(edges, edges[1:]) if b > a]


def _batch(rows: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of a whole number and packed arrays."""
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(zip(*rows))], names)


def repeated_windows(docs: DataFrame, width: int, buckets: int, cells: np.ndarray) -> DataFrame:
    """``doc_id`` and ``places`` (packed numbers): where windows start that also start in a
    document with a smaller doc_id. One row per document that has any."""
    sketch = docs.sparkSession.sparkContext.broadcast(zlib.compress(cells.tobytes(), 1))
    bits = (cells.shape[1] * 8).bit_length() - 1

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, known = word_hashes(), _bitmap(sketch.value)
        for ids, texts in text_groups(batches):
            values, at, text, place, h1 = _hashed(texts, memo, width)
            twice = np.ones(len(h1), bool)
            for row, cell in zip(known, _cells(h1, bits)):
                twice &= (row[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
            h2 = (windows(values, width, _BASES[1])[at[twice]] >> np.uint64(32)).astype(np.uint32)
            h1, doc, place = h1[twice], np.array(ids, np.int64)[text[twice]], place[twice].astype(np.uint32)
            order, least = _leaders(h1, h2, doc)
            h1, h2, doc, place = h1[order], h2[order], doc[order], place[order]
            settled = doc > least
            # What is settled goes along without hashes, in the bucket of its document.
            bucket = np.where(settled, doc % buckets, (h1 % np.uint64(buckets)).astype(np.int64))
            by = np.lexsort((place, doc, settled, bucket))
            h1, h2, doc, place, settled, bucket = (x[by] for x in (h1, h2, doc, place, settled, bucket))
            rows = [(int(bucket[a]), _pack(doc[a:b]), b"" if settled[a] else h1[a:b].tobytes(), b"" if settled[a] else h2[a:b].tobytes(),
                     _pack(place[a:b])) for a, b in _cuts(2 * bucket + settled)]
            yield from _batch(rows, ["bucket", "docs", "h1", "h2", "places"])

    def in_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
        """The rows of each bucket; buckets come one after another."""
        rows = ((key, row) for batch in batches for key, *row in zip(*(c.to_pylist() for c in batch.columns)))
        for key, run in groupby(rows, key=lambda r: r[0]):
            yield key, [row for _, row in run]

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settle each bucket's windows, and sort what is to go by the bucket of its document."""
        for key, run in in_runs(batches):
            rows = [(key, docs_, places) for docs_, h1, _, places in run if not h1]
            if open_ := [r for r in run if r[1]]:
                doc, place = (np.concatenate([_unpack(r[i], t) for r in open_]) for i, t in ((0, np.int64), (3, np.uint32)))
                h1, h2 = (np.frombuffer(b"".join(r[i] for r in open_), t) for i, t in ((1, np.uint64), (2, np.uint32)))
                order, least = _leaders(h1, h2, doc)
                later = order[doc[order] > least]
                doc, place = doc[later], place[later]
                by = np.lexsort((place, doc, doc % buckets))
                doc, place = doc[by], place[by]
                rows += [(int(doc[a] % buckets), _pack(doc[a:b]), _pack(place[a:b])) for a, b in _cuts(doc % buckets)]
            yield from _batch(rows, ["bucket", "docs", "places"])

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, run in in_runs(batches):
            doc, place = (np.concatenate([_unpack(r[i], t) for r in run]) for i, t in enumerate((np.int64, np.uint32)))
            by = np.lexsort((place, doc))
            doc, place = doc[by], place[by]
            yield from _batch([(int(doc[a]), _pack(place[a:b])) for a, b in _cuts(doc)], ["doc_id", "places"])

    gathered = lambda df: df.repartition("bucket").sortWithinPartitions("bucket")
    sent = gathered(docs.mapInArrow(suspects, "bucket long, docs binary, h1 binary, h2 binary, places binary"))
    return (gathered(sent.mapInArrow(group, "bucket long, docs binary, places binary"))
            .mapInArrow(by_document, "doc_id long, places binary"))


def drop_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts in a document
    with a smaller doc_id. Windows are judged on the input, not on what is left.

    Returns doc_id, n_words, n_removed and kept_text (the kept words, joined by one space), one
    row per input row. Null and empty texts have no words. Texts shorter than a window stay.
    Rows without doc_id stay whole and count against no one. Rows that share a doc_id are taken
    as copies of one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where(F.col("doc_id").isNotNull())
    # About six bytes a word, as in prose. The estimate sets sizes only, not results.
    n_windows = (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    bits = min(max(int(4 * n_windows).bit_length(), LEAST_BITS), MOST_BITS)
    cells = repeated_cells(known, width, bits)
    marks = repeated_windows(known, width, n_windows // WINDOWS_PER_BUCKET + 12, cells).withColumnRenamed("doc_id", "marked")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text").cast(pa.large_binary()), batch.column("places")):
                words = (text.as_py() or b"").split()
                gone = np.zeros(len(words) + width + 1, np.int32)
                if places.is_valid:
                    start = np.unique(_unpack(places.as_py(), np.uint32))
                    start = start[start < len(words)]
                    gone[start] += 1
                    gone[start + width] -= 1
                covered = np.cumsum(gone)[: len(words)] > 0
                kept = [w for w, c in zip(words, covered.tolist()) if not c] if places.is_valid else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])

    return (docs.join(marks, F.col("doc_id") == F.col("marked"), "left").select("doc_id", "text", "places")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string"))
