"""Alignment of two tokenizers' readings of the same texts, byte by byte.

Where a token of one tokenizer ends at the same byte as one of the other, both readings can be
cut. To find these cuts, each text is divided and conquered: from the token in the middle, two
bisects in turn lead to the next end that both readings share. The text is split there and its
halves are searched alike, until an interval without a shared end is left, which is a group.
All intervals of many texts are searched at once.

The last tokens of a group are linked. How often the whole corpus links two tokens tells which
token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.llm.staging import stage
from reeltrack.llm.words import text_groups

#: How a byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Linked pairs that are looked up in one pass. More pairs take more passes, not more memory.
PAIRS_PER_PASS = 4_000_000


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Tokens as bytes. A byte-level vocabulary writes printable bytes as themselves and the
    others as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


class ByteLevel:
    """A byte-level BPE tokenizer read from its JSON description. A token's number is its rank
    in the order of merges, and special tokens' strings are plain text."""

    def __init__(self, description: bytes):
        described = json.loads(description)
        special = {t["content"] for t in described["added_tokens"]}
        ranks = _byte_ranks({t: i for t, i in described["model"]["vocab"].items() if t not in special})
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size = max(ranks.values()) + 1
        self.bytes = [b""] * self.size
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(" " + t) for t in texts]


class Pieces:
    """A sentence-piece tokenizer, which puts a space before each text by itself."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self._model.get_piece_size()
        self.bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(map(self._model.id_to_piece, range(self.size)))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self._model.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def _load(a: bytes, b: bytes) -> tuple[ByteLevel, Pieces, np.ndarray]:
    """Both tokenizers, and every token number as text with each mark that can follow it."""
    a, b = ByteLevel(a), Pieces(b)
    top = max(a.size, b.size)
    return a, b, np.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(top)], "S")


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which tokens of A end where one of B does. Both arrays ascend; ``last`` holds the places in A of
    the texts' last tokens, which end together with one of B."""
    cut = np.zeros(len(a_ends), bool)
    cut[last] = True
    low, high = np.r_[0, last[:-1] + 1], last
    middle = (low + high) // 2
    while len(low):
        found, searched = middle.copy(), np.arange(len(low))
        while len(searched):  # to the next end of B, from there to the next end of A, until they meet
            end = a_ends[found[searched]]
            next_b = b_ends[np.searchsorted(b_ends, end)]
            searched, next_b = searched[next_b != end], next_b[next_b != end]
            found[searched] = np.searchsorted(a_ends, next_b)
        split = found < high
        cut[found[split]] = True
        # Without a cut from the middle on, the first half may still have one.
        again = ~split & (middle > low)
        low, high, middle = (np.concatenate(x) for x in (
            (low[split], found[split] + 1, low[again]), (found[split], high[split], high[again]),
            ((low[split] + found[split]) // 2, (found[split] + 1 + high[split]) // 2, (low[again] + middle[again]) // 2)))
        longer = low < high
        low, high, middle = low[longer], high[longer], middle[longer]
    return cut


def _joined(tokenizer: ByteLevel | Pieces, ids: np.ndarray) -> bytes:
    return b"".join(map(tokenizer.bytes.__getitem__, ids.tolist()))


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Tokenize every text twice and group the tokens by the byte offsets where both readings cut.

    ``byte_level_file`` is a JSON description of a byte-level BPE (A), ``pieces_file`` a
    sentence-piece model (B); only the caller needs to reach them. A reads a space before the
    text, as B puts one there. Returns one row per row of ``docs``: doc_id, n_a, n_b, n_groups,
    ``groups`` (token numbers, as in ``a1,a2|b1;a3|b2,b3``), and ``links`` (each group's last
    tokens as 32-bit numbers a * size of B + b). A null or empty text has no tokens, nor has one
    that a tokenizer doesn't give back byte for byte.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast(tuple(open(f, "rb").read() for f in (byte_level_file, pieces_file)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, written = _load(*files.value)
        size, lengths = len(written) // 4, np.char.str_len(written)
        a_bytes, b_bytes = (np.array(list(map(len, t.bytes))) for t in (a, b))
        for ids, texts in text_groups(batches, group_bytes=1 << 20):
            kept, a_ids, b_ids = [], [], []
            some = [i for i, t in enumerate(texts) if t]
            plain = [texts[i].decode() for i in some]
            for i, x, y in zip(some, a.encode(plain), b.encode(plain)):
                if _joined(a, x) == _joined(b, y) == b" " + texts[i]:
                    kept.append(i)
                    a_ids.append(x)
                    b_ids.append(y)
            n_a, n_b, n_groups, n_written = np.zeros((4, len(texts)), np.int64)
            text, links = b"", np.empty(0, np.uint32)
            if kept:
                n_a[kept], n_b[kept] = list(map(len, a_ids)), list(map(len, b_ids))
                last_a, last_b = np.cumsum(n_a[kept]) - 1, np.cumsum(n_b[kept]) - 1
                x, y = np.concatenate(a_ids).astype(np.int64), np.concatenate(b_ids).astype(np.int64)
                a_ends, b_ends = np.cumsum(a_bytes[x]), np.cumsum(b_bytes[y])
                cut = np.flatnonzero(shared_cuts(a_ends, b_ends, last_a))
                cut_b = np.searchsorted(b_ends, a_ends[cut])
                links = (x[cut] * b.size + y[cut_b]).astype(np.uint32)
                n_groups[kept] = np.diff(np.searchsorted(cut, last_a), prepend=-1)
                # Each group's tokens of A, then those of B; the marks stand in the upper part.
                x[cut] += size
                y[cut_b] += 2 * size
                y[last_b] += size
                before_a = np.diff(cut_b, prepend=-1)[:-1]  # tokens of B in each group but the last
                after_a = np.diff(cut, prepend=-1)
                tokens = np.empty(len(x) + len(y), np.int64)
                shift_a, shift_b = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
                shift_a[cut[:-1] + 1] = before_a
                shift_b[np.r_[0, cut_b[:-1] + 1]] = after_a
                tokens[np.arange(len(x)) + np.cumsum(shift_a)] = x
                tokens[np.arange(len(y)) + np.cumsum(shift_b)] = y
                wide = written[tokens].view(np.uint8)
                text = wide[wide != 0]
                n_written[kept] = np.diff(np.cumsum(lengths[tokens])[last_a + last_b + 1], prepend=0)
            parts = np.split(links, np.cumsum(n_groups)[:-1])
            offsets = np.r_[0, np.cumsum(n_written)].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(n_groups),
                 pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(text)),
                 pa.array([p.tobytes() for p in parts], pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"))


def link_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """How often the corpus links each two tokens: ``pair``, ``count``, and ``best``, whether no other
    token of A is linked to that token of B more often. ``pieces`` is the size of B."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.frombuffer(b"".join(v.as_py() or b"" for v in batch.column(0)), np.uint32)
            pairs, n = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], ["pair", "count"])

    counted = (aligned.select("links").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")))
    counted = stage(counted, "token-links").withColumn("piece", F.col("pair") % pieces)
    most = counted.groupBy("piece").agg(F.max("count").alias("most"))
    return counted.join(most, "piece").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, pieces_file: str) -> DataFrame:
    """Add to each row of ``aligned`` how its links fare in the whole corpus: ``n_best``, the links
    that are the most frequent of their token of B (ties included), and ``count_sum``, the
    corpus-wide counts of all its links together.

    ``aligned`` is written out first. The counts are looked up in passes of bounded size."""
    spark = aligned.sparkSession
    rows = stage(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = stage(link_counts(rows, sentencepiece.SentencePieceProcessor(model_file=pieces_file).get_piece_size()), "token-link-counts")
    passes = -(-counts.count() // PAIRS_PER_PASS) or 1

    def one_pass(i: int) -> DataFrame:
        known = counts.where(F.col("pair") % passes == i).toArrow().sort_by("pair")
        table = spark.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "count", "best")))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, count, best = table.value
            for batch in batches:
                held = [np.frombuffer(v.as_py() or b"", np.uint32) for v in batch.column("links")]
                n_best, count_sum = np.zeros((2, len(held)), np.int64)
                for k, links in enumerate(held):
                    links = links[links % passes == i].astype(np.int64)
                    at = np.searchsorted(pairs, links)
                    n_best[k], count_sum[k] = best[at].sum(), count[at].sum()
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n_best), pa.array(count_sum)], ["row", "n_best", "count_sum"])

        return rows.select("row", "links").mapInArrow(look_up, "row long, n_best long, count_sum long")

    weighed = one_pass(0)
    for i in range(1, passes):
        weighed = weighed.unionByName(one_pass(i))
    weighed = weighed.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("links").join(weighed, "row").drop("row")
