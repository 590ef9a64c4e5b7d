"""The dataset manifest, tokenizer alignment and repeated-string removal against plain versions, on
small tables with nulls, empty and long texts, copies, and columns that the operators use themselves.
All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from reeltrack.llm import merkle, suffix_dedup, token_alignment

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, lang string, hash string, part int"


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "stone", "walks", "über", "light", "and"]) + str(rng.randrange(900)) for _ in range(n))


SHARED = _prose("shared", 12)
TEXTS = [None, "", " ", "ab", _prose(1, 4000), _prose(2, 40), _prose(2, 40), _prose(2, 40) + "!", f"{SHARED} {_prose(3, 9)} {SHARED}",
         f"x{SHARED[:50]}y{SHARED[1:51]}z", SHARED[:49], SHARED[:50], "a" * 400, "b" + "a" * 70, "日本語 \U0001f600 é<|endoftext|></s>▁",
         "日本語 \U0001f600 é<|endoftext|></s>", "\tone\n\n  two  ", SHARED]
ROWS = [(i * 3, t, None if i % 5 == 0 else f"l{i % 2}", "own", 7) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("length", [50, 9])
def test_repeated_strings(docs, nothing, length):
    seen, want = set(), {}
    for d, t, *_ in ROWS:
        data = (t or "").encode()
        own = [data[i : i + length] for i in range(len(data) - length + 1)]
        gone = {i + j for i, s in enumerate(own) if s in seen for j in range(length)}
        starts = sorted(i for i in gone if i - 1 not in gone)
        ends = sorted(i + 1 for i in gone if i + 1 not in gone)
        want[d] = (len(data), list(zip(starts, ends)), bytes(b for i, b in enumerate(data) if i not in gone))
        seen.update(own)
    got = suffix_dedup.drop_repeated_strings(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got} == want
    assert suffix_dedup.drop_repeated_strings(nothing, length).count() == 0


def test_rows_without_id_and_repeated_rows_keep_their_strings(spark):
    rows = spark.createDataFrame([(None, SHARED), (1, SHARED), (1, SHARED), (2, SHARED)], "doc_id long, text string")
    got = Counter((r.doc_id, len(r.kept)) for r in suffix_dedup.drop_repeated_strings(rows).collect())
    assert got == {(None, len(SHARED.encode())): 1, (1, len(SHARED.encode())): 2, (2, 0): 1}


def _aligned(text):
    """Token numbers of both tokenizers by group, from the sets of offsets where tokens end."""
    if not text:
        return None
    a = tokenizers.Tokenizer.from_file(A_FILE)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    sides = [[(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids],
             [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
              for i in b.encode(text) for p in [b.id_to_piece(i)]]]
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
        return None
    ends = [[sum(len(t) for _, t in side[: i + 1]) for i in range(len(side))] for side in sides]
    groups, done = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(end) + 1 for e in ends]
        groups.append([[i for i, _ in side[x:y]] for side, x, y in zip(sides, done, to)])
        done = to
    return groups


def test_aligned_tokens(docs, nothing):
    short = docs.where("length(text) < 3000 or text is null")
    groups = {d: _aligned(t) for d, t, *_ in ROWS if len(t or "") < 3000}
    links = {d: [(a[-1], b[-1]) for a, b in g or []] for d, g in groups.items()}
    count = Counter(x for found in links.values() for x in found)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    want = {d: (sum(len(a) for a, _ in g or []), sum(len(b) for _, b in g or []),
                ";".join("|".join(",".join(map(str, side)) for side in x) for x in g or []),
                sum(count[x] == best[x[1]] for x in links[d]), sum(count[x] for x in links[d])) for d, g in groups.items()}
    aligned = token_alignment.align_tokens(short, A_FILE, B_FILE)
    for pairs_per_pass in (4_000_000, 100):  # one pass, and several
        token_alignment.PAIRS_PER_PASS, before = pairs_per_pass, token_alignment.PAIRS_PER_PASS
        got = token_alignment.weigh_links(aligned, B_FILE).collect()
        token_alignment.PAIRS_PER_PASS = before
        assert {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_best, r.count_sum) for r in got} == want
    assert groups[42] is None and groups[45]  # a text with the mark for spaces can't be given back
    assert token_alignment.weigh_links(token_alignment.align_tokens(nothing, A_FILE, B_FILE), B_FILE).count() == 0


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _top(nodes):
    while len(nodes) > 1:
        nodes = [_sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_proves_every_row(spark, docs, nothing):
    many = docs.unionByName(spark.range(1000, 1600).selectExpr(
        "id AS doc_id", "string(id) AS text", "'big' AS lang", "'own' AS hash", "7 AS part"))
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    got = merkle.manifest(many.withColumn("leaf", leaf), "lang", ["doc_id"]).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in sorted(many.collect(), key=lambda r: r.doc_id):
        groups.setdefault(r.lang, []).append(_sha(*map(written, (r.doc_id, r.lang, r.text))))
    tops = {g: _top(leaves) for g, leaves in groups.items()}
    root = _top([tops[g] for g in sorted(tops, key=lambda g: (g is not None, g or ""))])
    assert len(got) == many.count() and {(r.hash, r.part) for r in got} == {("own", 7)}
    assert all(r.leaf in groups[r.lang] and r.subroot == tops[r.lang] and r.root == r.folded == root for r in got)
    empty = merkle.manifest(nothing.withColumn("leaf", F.lit("")), "lang", ["doc_id"])
    assert empty.count() == 0


def test_a_lone_row_is_its_own_root(spark):
    row = merkle.manifest(spark.createDataFrame([(None, None, "leaf")], "doc_id long, lang string, leaf string"), "lang", ["doc_id"]).first()
    assert (row.subroot, row.root, row.proof) == ("leaf", "leaf", [])


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], "doc_id long, lang string, leaf string")
    assert [r.root for r in merkle.manifest(rows, "lang", ["doc_id"]).collect()] == [_sha("x", "x")] * 2
