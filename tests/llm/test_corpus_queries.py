"""The corpus queries against plain Python versions of what they promise, on tables that hold nulls,
repeated rows and repeated keys."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from reeltrack.llm import queries

SPACE = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def rows(spark, odd):
    return [(r.doc_id, r.text or "") for r in queries.table(spark, odd, "documents").select("doc_id", "text").collect()]


def _words(text):
    return [w.decode() for w in text.encode().split()]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _first_holders(rows, keys):
    """For each key, the smallest id of a document that holds it."""
    first = {}
    for doc, text in rows:
        if doc is not None:
            for key in keys(text):
                first[key] = min(doc, first.get(key, doc))
    return first


def test_repeated_lines(spark, odd, rows):
    lower = lambda text: re.sub("[A-Z]+", lambda m: m.group().lower(), text)
    key = lambda line: lower(line.strip(SPACE))
    first = _first_holders(rows, lambda text: map(key, text.split("\n")))
    want = Counter()
    for doc, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < 10 or first[key(x)] == doc]
        want[doc, len(lines), len(lines) - len(kept), _sha("\n".join(kept))] += 1
    assert Counter(tuple(r) for r in queries.repeated_lines(spark, odd).collect()) == want


def test_repeated_passages(spark, odd, rows):
    starts = lambda words: [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
    first = _first_holders(rows, lambda text: starts(_words(text)))
    want = Counter()
    for doc, text in rows:
        words = _words(text)
        gone = {j for i, w in enumerate(starts(words)) if doc is not None and first[w] < doc for j in range(i, i + 13)}
        want[doc, len(words), len(gone), _sha(" ".join(w for j, w in enumerate(words) if j not in gone))] += 1
    assert Counter(tuple(r) for r in queries.repeated_passages(spark, odd).collect()) == want


def test_shards(spark, odd, rows):
    got, slots = queries.shards(spark, odd).collect(), defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter((d, len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t in rows)


def test_rule_verdicts(spark, odd, rows):
    want = Counter()
    for doc, text in rows:
        words, lines = _words(text), [x for x in text.split("\n") if x.strip(SPACE)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeated = len({j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 3)})
        want[doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
             len(words) < 50 or 100 * repeated > 50 * len(words)] += 1
    got = queries.rule_verdicts(spark, odd).collect()
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r.base_failed and r.kept for r in got)
