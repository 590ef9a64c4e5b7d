"""Removal of byte strings that earlier documents already hold, found in suffix order.

In an array of all suffixes in alphabetical order, the suffixes next to each other have most in
common. So the longest match that a position has in an earlier document is with the nearest
suffix before it, or after it, that belongs to one: the previous and next smaller values of the
documents in suffix order. Where that match is long enough, the later copy goes.

One array over a whole corpus fits no task, so it is built in parts. The smallest hash among the
short strings inside a window is the window's anchor. Equal windows have equal anchors, and
windows next to each other mostly share one, so texts fall into short segments by anchor. First
the anchors alone are exchanged. Segments whose anchor occurs in one document only are settled by
that. The others go where their anchor belongs, and meet all their copies in that part's array.

Within a group of texts, equal segments are sent once, for the first document; so a passage that
very many documents share costs no task more than a segment for each group of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.llm.words import text_groups, window_places, windows

_BASE = 0x9E3779B97F4A7C15
#: Anchors keep so many bits. Two that are equal by chance only cost a comparison more.
ANCHOR_BITS = 48
#: Bytes of text for each part of the anchors, and of the suffixes.
ANCHOR_PART, SUFFIX_PART = 20 << 20, 4 << 20
_GROUP_BYTES = 2 << 20


def _segments(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``length`` bytes with one anchor: anchor, text, first window, windows."""
    gram = max(length * 2 // 5, 1)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = windows(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64), gram, _BASE)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    span, width = length - gram + 1, 1
    while 2 * width <= span:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    if span > width:
        hashes = np.minimum(hashes[: width - span], hashes[span - width :])
    at, text, place = window_places(sizes, length)
    anchors = hashes[at] & np.uint64((1 << ANCHOR_BITS) - 1)
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])][: len(at)])
    return anchors[first], text[first], place[first], np.diff(first, append=len(at))


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers byte plane by byte plane: Spark's compression then leaves little of the
    planes that small numbers don't use."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(dtype).ravel()


def _packed(values: np.ndarray) -> bytes:
    """Ascending numbers as differences."""
    return _planes(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64)


def _part_of(anchors: np.ndarray, parts: int) -> np.ndarray:
    """Parts are ranges of anchors, so a part's anchors lie close together."""
    return (anchors // np.uint64((1 << ANCHOR_BITS) // parts + 1)).astype(np.int64)


def _parted(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The columns' values for each part."""
    order = np.argsort(part, kind="stable")
    part, columns = part[order], [c[order] for c in columns]
    edges = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b > a:
            yield int(part[a]), *(c[a:b] for c in columns)


def _batch(rows: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of a number and byte strings."""
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(zip(*rows))], names)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """The rows of each part; a part's rows follow each other."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for part, run in groupby(rows, key=lambda row: row[0]):
        yield part, [row[1:] for row in run]


def _gathered(df: DataFrame) -> DataFrame:
    return df.repartition("part").sortWithinPartitions("part")


def _to_documents(docs: np.ndarray, values: np.ndarray, parts: int) -> list[tuple]:
    """What documents are to be told, in the parts that the documents belong to."""
    order = np.lexsort((values, docs))
    return [(part, _planes(d), _packed(v)) for part, d, v in _parted(docs[order] % parts, docs[order], values[order])]


def _by_document(told: DataFrame) -> DataFrame:
    """One row for each document that was told anything: ``told``, and all the values."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _runs(batches):
            docs = np.concatenate([_from_planes(r[0]) for r in rows])
            values = np.concatenate([_unpacked(r[1]) for r in rows])
            order = np.lexsort((values, docs))
            docs, values = docs[order], values[order]
            edges = np.r_[0, np.flatnonzero(np.diff(docs)) + 1, len(docs)].tolist()
            yield from _batch([(int(docs[a]), _packed(values[a:b])) for a, b in zip(edges, edges[1:])], ["told", "values"])

    return _gathered(told).mapInArrow(collect, "told long, values binary")


def shared_anchors(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """The anchors of each document (``told``) that other documents have as well."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches, group_bytes=_GROUP_BYTES):
            anchors, text, _, _ = _segments(texts, length)
            docs = np.array(ids, np.int64)[text]
            order = np.lexsort((docs, anchors))
            anchors, docs = anchors[order], docs[order]
            new = np.r_[True, anchors[1:] != anchors[:-1]][: len(anchors)]
            once = new | np.r_[True, docs[1:] != docs[:-1]][: len(anchors)]
            anchors, docs, new = anchors[once], docs[once], new[once]
            # An anchor of several texts here is known to be shared; one of them asks for the others elsewhere.
            group = np.cumsum(new) - 1
            known = np.bincount(group)[group] > 1 if len(group) else new
            yield from _batch([(p, d, v, b"") for p, d, v in _to_documents(docs[known], anchors[known], parts)]
                              + [(p, _planes(d), _packed(a), b"?") for p, d, a in _parted(_part_of(anchors[new], parts), docs[new], anchors[new])],
                              ["part", "docs", "anchors", "open"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _runs(batches):
            out = [(part, d, a) for d, a, open_ in rows if not open_]
            if asked := [r for r in rows if r[2]]:
                docs = np.concatenate([_from_planes(r[0]) for r in asked])
                anchors = np.concatenate([_unpacked(r[1]) for r in asked])
                order = np.argsort(anchors)
                docs, anchors = docs[order], anchors[order]
                same = anchors[1:] == anchors[:-1]
                shared = np.r_[False, same] | np.r_[same, False]
                out += _to_documents(docs[shared], anchors[shared], parts)
            yield from _batch(out, ["part", "docs", "values"])

    asked = docs.mapInArrow(send, "part long, docs binary, anchors binary, open binary")
    return _by_document(_gathered(asked).mapInArrow(settle, "part long, docs binary, values binary"))


def has_earlier_match(data: bytes, starts: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes of ``data`` from each start also start in a smaller document.

    The starts are put in the order of their suffixes, as far as ``length`` bytes tell them apart.
    An earlier document then stands before or after a start within the run of equal strings, or nowhere."""
    words = np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,))
    places = [*range(0, length - 8, 8), length - 8]
    keys = [words[starts + p].astype(np.uint64) for p in places]
    order = np.lexsort(keys[::-1])
    differs = np.zeros(len(order), bool)
    for key in keys:
        key = key[order]
        differs[1:] |= key[1:] != key[:-1]
    ranks = np.unique(docs, return_inverse=True)[1][order]
    run = np.cumsum(differs) * (len(docs) + 1)
    # Each run lies below those before it, so the least so far is the run's own; likewise from behind.
    down, up = ranks - run, (ranks + run)[::-1]
    found = np.empty(len(order), bool)
    found[order] = (np.minimum.accumulate(down) < down) | (np.minimum.accumulate(up) < up)[::-1]
    return found


def _edges(docs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans as numbers of their edges: twice the place, and one more where a span ends."""
    return np.r_[docs, docs], np.r_[2 * begin, 2 * end + 1].astype(np.uint64)


def repeated_spans(docs: DataFrame, anchors: DataFrame, length: int, parts: int) -> DataFrame:
    """The edges of the strings that each document (``told``) has from earlier ones."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("values").is_valid())
            shared = dict(zip(batch.column("doc_id").to_pylist(), batch.column("values").to_pylist()))
            for ids, texts in text_groups(iter([batch]), group_bytes=_GROUP_BYTES):
                anchor, text, first, n = _segments(texts, length)
                wanted = np.isin(anchor, np.concatenate([_unpacked(shared[i]) for i in set(ids)]))
                doc = np.array(ids, np.int64)[text]
                order = np.flatnonzero(wanted)[np.argsort(doc[wanted], kind="stable")]
                anchor, text, doc, first, n = (x[order] for x in (anchor, text, doc, first, n))
                cut = [texts[t][a:b] for t, a, b in zip(text.tolist(), first.tolist(), (first + n + length - 1).tolist())]
                earliest: dict[bytes, int] = {}
                later = np.fromiter((earliest.setdefault(s, d) < d for s, d in zip(cut, doc.tolist())), bool, len(cut))
                out = [(p, d, v, b"", b"") for p, d, v in _to_documents(*_edges(doc[later], first[later], (first + n + length - 1)[later]), parts)]
                rest = np.flatnonzero(~later)
                for part, i in _parted(_part_of(anchor[rest], parts), rest):
                    strings = b"".join([cut[k] for k in i.tolist()])
                    out.append((part, _planes(doc[i]), _planes(first[i]), _planes(n[i]), pa.compress(strings, "zstd", asbytes=True)))
                yield from _batch(out, ["part", "docs", "first", "n", "data"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _runs(batches):
            out = [(part, d, v) for d, v, n, _ in rows if not n]
            if sent := [r for r in rows if r[2]]:
                doc, first, n = (np.concatenate([_from_planes(r[i]) for r in sent]) for i in range(3))
                sizes = n + length - 1
                strings = b"".join(pa.decompress(r[3], int((_from_planes(r[2]) + length - 1).sum()), "zstd", asbytes=True) for r in sent)
                segment = np.repeat(np.arange(len(n)), n)
                inside = np.arange(len(segment)) - (np.cumsum(n) - n)[segment]
                found = has_earlier_match(strings, (np.cumsum(sizes) - sizes)[segment] + inside, doc[segment], length)
                doc, place = doc[segment[found]], (first[segment] + inside)[found]
                # Windows that follow each other make one span.
                breaks = np.flatnonzero((np.diff(doc) != 0) | (np.diff(place) != 1))
                begin, end = np.r_[0, breaks + 1][: len(doc)], np.r_[breaks, len(doc) - 1][: len(doc)]
                out += _to_documents(*_edges(doc[begin], place[begin], place[end] + length), parts)
            yield from _batch(out, ["part", "docs", "values"])

    sent = (docs.join(anchors, F.col("doc_id") == F.col("told"), "left").select("doc_id", "text", "values")
            .mapInArrow(send, "part long, docs binary, first binary, n binary, data binary"))
    return _by_document(_gathered(sent).mapInArrow(settle, "part long, docs binary, values binary"))


def drop_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes (8 at least) that also starts in a
    document with a smaller doc_id. Strings are judged on the input, not on what is left.

    Returns doc_id, n_bytes, ``spans`` (start and end of each removed run) and ``kept`` (the other
    bytes, which may cut characters in two), one row per input row. A null text is empty. Texts
    shorter than ``length`` stay. Rows without doc_id stay whole and count against no one. Rows
    that share a doc_id are taken as copies of one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0  # sets sizes only, not results
    known = docs.where(F.col("doc_id").isNotNull())
    anchors = shared_anchors(known, length, total // ANCHOR_PART + 12)
    spans = repeated_spans(docs, anchors, length, total // SUFFIX_PART + 12)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, gone, kept = [], [], []
            for text, edges in zip(batch.column("text").cast(pa.large_binary()), batch.column("values")):
                text, spans, done, parts = text.as_py() or b"", [], 0, []
                if edges.is_valid:
                    edges = _unpacked(edges.as_py()).astype(np.int64)
                    depth = np.cumsum(1 - 2 * (edges & 1))
                    ends = np.flatnonzero(depth == 0)
                    places = np.minimum(edges >> 1, len(text))
                    spans = [(a, b) for a, b in zip(places[np.r_[0, ends[:-1] + 1]].tolist(), places[ends].tolist()) if b > a]
                for a, b in spans:
                    parts.append(text[done:a])
                    done = b
                sizes.append(len(text))
                gone.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join([*parts, text[done:]]) if spans else text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, kind), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "spans", "kept"])

    return (docs.join(spans, F.col("doc_id") == F.col("told"), "left").select("doc_id", "text", "values")
            .mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))
