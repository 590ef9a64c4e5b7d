"""A text-quality classifier: a linear support vector machine on naive Bayes features.

A text is described by which n-grams occur in it, up to three words long, in two readings. One
takes the words themselves, without case and outer punctuation, and speaks of content. The other
takes their shape (runs of small letters, capitals, digits and each other sign) and whether they
repeat the word before, and speaks of form in any language. Each n-gram's indicator
is scaled by its log-count ratio between good and bad training texts, and a hinge-loss model is
fitted to the scaled indicators by dual coordinate descent. A logistic curve, fitted on
training rows that the model has not seen, turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.llm.words import Memo, look_up, text_groups, window_places, windows

#: N-grams are numbered by a hash of so many bits.
BITS = 22
LONGEST = 3
# Each word is part of six n-grams, so the groups of texts are small.
_GROUP_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_CLASSES = bytes(ord("a") if 97 <= c < 123 or c > 127 else ord("A") if 65 <= c < 91 else ord("0") if 48 <= c < 58 else c
                 for c in range(256))


def _form(word: bytes) -> int:
    """The word's shape in the upper half of the number, its letters in the lower."""
    kinds = word.translate(_CLASSES)
    shape = bytes(c for c, before in zip(kinds, b"\n" + kinds) if c != before)
    text = word.decode().lower()
    bare = text.strip(".,;:!?\"'`()[]{}<>|*#&%$") or text
    return (xxhash.xxh3_64_intdigest(shape) >> 32 << 32) | (xxhash.xxh3_64_intdigest(bare) & 0xFFFFFFFF)


def ngrams(texts: list[bytes], memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: two arrays, the text's place and the n-gram's number."""
    forms, counts = look_up(texts, memo)
    repeats = np.zeros(len(forms), np.uint64)
    repeats[1:] = forms[1:] == forms[:-1]
    repeats[(np.cumsum(counts) - counts)[counts > 0]] = 0
    shapes = (forms >> np.uint64(32)) * np.uint64(2) + repeats + np.uint64(1)
    words = (forms & np.uint64(0xFFFFFFFF)) + np.uint64(1 << 34)  # larger than any shape's number
    found = []
    for n in range(1, LONGEST + 1):
        at, text, _ = window_places(counts, n)
        for values in (shapes, words):
            mixed = (windows(values, n, _BASE)[at] + np.uint64(n)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            found.append(text.astype(np.int64) << BITS | (mixed >> np.uint64(64 - BITS)).astype(np.int64))
    both = np.unique(np.concatenate(found))
    return both >> BITS, both & ((1 << BITS) - 1)


def _packed(grams: np.ndarray) -> bytes:
    """Ascending numbers as compressed differences, with their count in front."""
    gaps = np.diff(grams, prepend=0).astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(gaps).to_bytes(4, "little") + pa.compress(gaps, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True), np.uint8)
    return np.cumsum(gaps.reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: list[bytes], memo: Memo) -> np.ndarray:
        """The probability that each text is good."""
        text, gram = ngrams(texts, memo)
        margin = np.bincount(text, self.weights[gram], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _hinge_fit(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent: each step sets one row's multiplier to its best value between 0
    and ``cost``, and keeps the weights in step. The bias is a feature that all rows have."""
    rng, weights, bias = np.random.default_rng(0), np.zeros(len(scale)), 0.0
    alpha = np.zeros(len(rows))
    norms = [float(scale[r] @ scale[r]) + 1 for r in rows]
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            own = scale[rows[i]]
            slack = signs[i] * (weights[rows[i]] @ own + bias) - 1
            new = min(max(alpha[i] - slack / norms[i], 0), cost)
            if step := (new - alpha[i]) * signs[i]:
                weights[rows[i]] += step * own
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-4:
            break
    return weights, bias


def _logistic_fit(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability curve, by Newton's method on smoothed targets."""
    goal = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, fit = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (goal - p) - 1e-3 * fit)
        fit += step
        if abs(step).max() < 1e-6:
            break
    return float(max(fit[0], 1e-3)), float(fit[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, cost: float = 0.1, passes: int = 30) -> QualityModel:
    """Fit the model on ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    At most ``sample_rows`` labelled rows are used, chosen by a hash of doc_id; their n-gram
    numbers come to the driver. Without rows of both kinds every text scores the share of good
    rows, or one half if there are none.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(_form)
        for quality, texts in text_groups(batches, "quality", group_bytes=_GROUP_BYTES):
            text, gram = ngrams(texts, memo)
            cuts = np.searchsorted(text, np.arange(1, len(texts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(quality, pa.int32()), pa.array([_packed(g) for g in np.split(gram, cuts)], pa.binary())],
                ["quality", "grams"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", F.col("quality").cast("int"), "text").mapInArrow(each, "quality int, grams binary").collect())
    sample.sort(key=lambda r: (xxhash.xxh3_64_intdigest(bytes(r.grams)), r.quality))
    good = np.array([r.quality == 1 for r in sample], bool)
    rows = [_unpacked(r.grams) for r in sample]
    del sample
    size = 1 << BITS
    if good.all() or not good.any():
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(size), 0.0, 1.0, float(np.log(share / (1 - share))))
    with_, without = np.ones(size), np.ones(size)
    for row, kind in zip(rows, good):
        (with_ if kind else without)[row] += 1  # a row holds each number once
    unseen = (with_ == 1) & (without == 1)
    for counts in (with_, without):  # in place, as each array is tens of megabytes
        counts /= counts.sum()
        np.log(counts, out=counts)
    ratio = np.subtract(with_, without, out=with_)
    ratio[unseen] = 0
    del without, unseen
    held = np.arange(len(rows)) % 5 == 0
    fit = [i for i in range(len(rows)) if not held[i]]
    weights, bias = _hinge_fit([rows[i] for i in fit], ratio, np.where(good[fit], 1.0, -1.0), cost, passes)
    weights = weights * ratio
    margins = np.array([weights[r].sum() + bias for r, h in zip(rows, held) if h])
    return QualityModel(weights.astype(np.float32), bias, *_logistic_fit(margins, good[held]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``score``: the probability that the text is good. Null and empty
    texts are scored like any other. An input column named ``score`` is replaced."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = Memo(_form)
        for column in texts:
            batch = pa.RecordBatch.from_arrays([pa.nulls(len(column)), column], ["doc_id", "text"])
            yield pa.array(np.concatenate([model.scores(group, memo) for _, group in text_groups([batch], group_bytes=_GROUP_BYTES)] or [np.empty(0)]))

    return docs.withColumn("score", score(F.col("text")))
