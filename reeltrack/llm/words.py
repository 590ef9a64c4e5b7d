"""Words and word windows of many texts at once, as numpy arrays inside Spark tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return, which is how ``bytes.split`` divides a text. Windows of consecutive words are hashed
for all positions together, from the hashes of their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are handled in groups of about this many bytes, so arrays stay small.
GROUP_BYTES = 3 << 20
#: Distinct words that one task remembers.
REMEMBERED = 120_000


class Memo(dict):
    """What a function returns for each word, remembered for a bounded number of words."""

    def __init__(self, function: Callable[[bytes], int]):
        super().__init__()
        self.function = function

    def __missing__(self, word: bytes) -> int:
        value = self.function(word)
        if len(self) < REMEMBERED:
            self[word] = value
        return value


def word_hashes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest)


def text_groups(batches: Iterator[pa.RecordBatch], ids: str = "doc_id",
                text: str = "text", group_bytes: int = GROUP_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """The ids and UTF-8 texts of the rows, in groups of bounded size. A null text is empty."""
    for batch in batches:
        keys, texts, size = [], [], 0
        column = batch.column(text).cast(pa.large_binary())
        for key, value in zip(batch.column(ids), column):
            value = value.as_py() or b""
            keys.append(key.as_py())
            texts.append(value)
            size += len(value)
            if size >= group_bytes:
                yield keys, texts
                keys, texts, size = [], [], 0
        if keys:
            yield keys, texts


def look_up(texts: list[bytes], memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """The memo's value for each word of all texts in order, and the number of words of each."""
    parts = [t.split() for t in texts]
    counts = np.fromiter(map(len, parts), np.int64, len(parts))
    get = memo.__getitem__
    return np.fromiter((get(w) for words in parts for w in words), np.uint64, int(counts.sum())), counts


def windows(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """For each position, the hash of the ``width`` values from there on: the sum of
    value * base**place modulo 2**64. Sums over 1, 2, 4, ... values are built by doubling."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power = lambda k: np.uint64(pow(base, k, 1 << 64))
    total, done, size, part = np.zeros(n, np.uint64), 0, 1, values
    while True:
        if width & size:
            total += part[done : done + n] * power(done)
            done += size
        if 2 * size > width:
            return total
        part = part[:-size] + part[size:] * power(size)
        size *= 2


def window_places(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie within one text: their places among all words, the text of each, and
    the place within that text."""
    n = np.maximum(counts - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    place = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    return (np.cumsum(counts) - counts)[text] + place, text, place
