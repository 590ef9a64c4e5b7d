"""Personal data in texts, found by patterns and by labelers that vote.

Four kinds have patterns exact enough to trust: e-mail addresses, IP addresses, payment cards and
international phone numbers. Looser patterns propose more spans: secrets, national phone
numbers, identity and account numbers and written-out addresses. A gazetteer of given names
and surnames proposes persons, as does a title before a name. On each
proposal three groups of labelers vote or abstain: patterns (the span's own form), gazetteers
(common names and domains) and context (the words before it, and how its
digits are set). Expectation-maximisation over the counts of vote combinations estimates how
reliable each labeler is, with the trusted spans and full names as examples known to be right. A logistic
classifier is then trained on the resulting probabilities, and decides which other proposals are added.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.llm.names import GIVEN, PLACES, SURNAMES
from reeltrack.llm.staging import stage
from reeltrack.llm.words import text_groups

# The first part of an e-mail or IP address matches alone too, and is then no find: so a long run
# of such characters is passed over once, and not tried again from each of its characters.
BASE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++((\.[0-9]+)(\.[0-9]+)(\.[0-9]+))?"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
PROPOSED = {
    # One sign over and over, however long, is no secret.
    "secret": re.compile(r"(?<![A-Za-z0-9+/_-])(?!(.)\1*+(?![A-Za-z0-9+/_-]))(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+"),
    "national_phone": re.compile(r"(?<![\w+.-])\(?0?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "identity": re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "spelled_email": re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]+(?: ?(?:[(\[] ?dot ?[)\]]|\.) ?[A-Za-z]+)+"),
}
KINDS = [*BASE, *PROPOSED, "person"]
TITLES = frozenset(["Mr.", "Mrs.", "Ms.", "Dr.", "Prof."])
_CAPITAL = r"[A-ZÀ-ÖØ-Þ](?:\w|['’-](?=[A-ZÀ-ÖØ-Þ]))*+"
#: Words with a capital in a row, also with initials and particles between them.
_CAPITALS = re.compile(rf"(?<!\w)(?:(?:Mr|Mrs|Ms|Dr|Prof)\. )?{_CAPITAL}(?:(?:(?<= [A-Z])\.)? (?:(?:de|del|der|la|da|van|von) )*+{_CAPITAL})*+")
#: Words that announce personal data, in the four languages of the corpus.
CUES = re.compile(r"(?i)\b(?:token|password|passwort|contraseña|secret|api[_ -]?key|key|mail|phone|tel|telefon|teléfono|téléphone|call|"
                  r"ssn|social security|iban|account|konto|cuenta|compte|contact|name)\W{0,6}$")
DOMAINS = re.compile(r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$")
ORDINARY = re.compile(r"(?i)(?:version|isbn|doi|sha|commit|page|section|no)\W{0,3}$")
NO, ABSTAIN, YES = 0, 1, 2
N_LABELERS = 5


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _holds(kind: str, span: str) -> bool:
    """Whether a match of a trusted pattern is of its kind."""
    if kind == "email":
        return "@" in span
    if kind == "ip":
        return "." in span and all(int(part) <= 255 if len(part) < 9 else int(part.lstrip("0")[:9] or 0) <= 255 for part in span.split("."))
    digits = re.sub("[^0-9]", "", span)
    return 10 <= len(digits) <= 15 if kind == "phone" else 14 <= len(digits) <= 19 and _luhn(digits)


def _opens_sentence(text: str, at: int) -> bool:
    before = text[max(0, at - 3) : at]
    return not before.strip() or "\n" in before or before.rstrip()[-1] in ".!?"


def _persons(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of names: from a title or a listed given name to the surname, which need not be
    listed, or a listed surname with the word before it."""
    for m in _CAPITALS.finditer(text):
        words = m.group().split(" ")
        if len(words) == 1:
            if words[0] in GIVEN or words[0] in SURNAMES:
                yield m.span()
            continue
        starts = [m.start()]
        for word in words:
            starts.append(starts[-1] + len(word) + 1)
        i = free = 0
        while i < len(words):
            if words[i] not in TITLES and words[i] not in GIVEN and words[i] not in SURNAMES:
                i += 1
                continue
            first = last = i
            if words[i] in TITLES or words[i] in GIVEN:
                last = min(i + 1 + (words[i] in TITLES and i + 2 < len(words) and words[i + 1] not in SURNAMES), len(words) - 1)
                last = next((j for j in range(i + 1, min(i + 5, len(words))) if words[j] in SURNAMES), last)
                while last + 1 < len(words) and (words[last][0].islower() or len(words[last].rstrip(".")) == 1):
                    last += 1
            elif words[i + 1 : i + 2] and (words[i + 1] in PLACES or i == free and words[i + 1] not in GIVEN and words[i + 1] not in SURNAMES):
                i += 1  # as in White House or Young People
                continue
            elif i > free and words[i - 1][0].isupper() and not (i == 1 and _opens_sentence(text, m.start())):
                first = i - 1
            while last + 1 < len(words) and words[last + 1] in SURNAMES and words[last + 1] not in GIVEN:
                last += 1
            yield starts[first], starts[last + 1] - 1
            i = free = last + 1


def _person_votes(text: str, start: int, end: int) -> tuple[int, int]:
    """What a name's form and the gazetteer say. A capital that opens a sentence tells nothing."""
    words = text[start:end].split(" ")
    form = YES if len(set(words)) > 1 else NO if _opens_sentence(text, start) else ABSTAIN
    return form, YES if len(words) == 1 or words[0] in TITLES or words[0] in GIVEN else ABSTAIN


def _votes(kind: str, text: str, start: int, end: int) -> list[int]:
    span, before = text[start:end], text[max(0, start - 24) : start]
    context = [YES if CUES.search(before) else ABSTAIN, NO if ORDINARY.search(before) else ABSTAIN,
               YES if before[-1:] in "\"'=:" and before else ABSTAIN]
    if kind == "person":
        if not PLACES.isdisjoint([span.split(" ")[-1], *re.findall(r"^ (\w+)", text[end : end + 24])]):
            context[1] = NO
        return [*_person_votes(text, start, end), *context]
    counts = Counter(span)
    entropy = -sum(n / len(span) * log2(n / len(span)) for n in counts.values())
    digits = sum(c.isdigit() for c in span)
    form = (entropy >= 3.2 and digits >= 3 and (digits < len(span) or kind != "secret") if kind == "secret"
            else "mail" in kind or not digits or len(set(re.sub("[^0-9]", "", span))) >= 3)
    return [YES if form else NO, YES if "mail" in kind and DOMAINS.search(span) else ABSTAIN, *context]


def _code(votes: list[int]) -> int:
    """1 plus the votes as a number in base three."""
    return 1 + sum(vote * 3**j for j, vote in enumerate(reversed(votes)))


def find_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, end, kind, pattern) of trusted and proposed spans, in code points. The pattern is
    the code of the votes, below zero for trusted spans. A proposal
    that overlaps a trusted span, or an earlier proposal, is left out."""
    found = []
    for k, (kind, pattern) in enumerate(BASE.items()):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        found += [(m.start(), m.end(), k, -_code(_votes(kind, text, *m.span()))) for m in pattern.finditer(text) if _holds(kind, m.group())]
    taken = bytearray(len(text))
    for start, end, *_ in found:
        taken[start:end] = b"\1" * (end - start)
    proposed = ((kind, m.span()) for kind, pattern in PROPOSED.items() for m in pattern.finditer(text))
    for kind, (start, end) in chain(proposed, (("person", span) for span in _persons(text))):
        if 1 not in taken[start:end]:
            taken[start:end] = b"\1" * (end - start)
            found.append((start, end, KINDS.index(kind), _code(_votes(kind, text, start, end))))
    return sorted(found, key=lambda f: (f[0], f[2]))


def _decode(pattern: int) -> list[int]:
    return [(abs(pattern) - 1) // 3**j % 3 for j in reversed(range(N_LABELERS))]


def _full_name(kind: int, votes: list[int]) -> bool:
    """Whether the votes are those on a given name or title with a name after it, nothing against it."""
    return KINDS[kind] == "person" and votes[0] == votes[1] == YES and NO not in votes


def accepted_patterns(counts: dict[tuple[int, int], int], rounds: int = 50) -> set[tuple[int, int]]:
    """Which (kind, pattern) of proposals to accept, from how often each occurs.

    Labelers start out somewhat reliable, and small counts from before keep them from turning
    round. Trusted spans are examples known to be right: they show how often a labeler that votes
    on such a span says yes. They don't show how often it abstains on a proposal, and together
    weigh no more than all proposals. Full names are accepted whatever else the corpus holds. The classifier sees the votes and the kind, so it can set apart what the
    labelers, taken as independent, can't.
    """
    keys = [k for k in counts if k[1] > 0]
    if not keys:
        return set()
    votes, n = np.array([_decode(p) for _, p in keys]), np.array([counts[k] for k in keys], float)
    full = np.array([_full_name(k, _decode(p)) for k, p in keys])
    known = np.zeros((N_LABELERS, 3))
    for (_, pattern), count in counts.items():
        if pattern < 0:
            known[range(N_LABELERS), _decode(pattern)] += count
    known *= min(1, n.sum() / max(known[0].sum(), 1))
    right = 1 / (1 + np.exp(-((votes == YES).sum(1) - 2.0 * (votes == NO).sum(1) - 1.5) * 2))
    right[full] = 1
    for _ in range(rounds):
        odds = np.log((n @ right + 1) / (n @ (1 - right) + 1)) * np.ones(len(n))
        for j in range(N_LABELERS):
            on_right = np.array([n @ (right * (votes[:, j] == v)) for v in range(3)]) + [1, 5, 10]
            voted = on_right[[NO, YES]] + known[j, [NO, YES]]
            on_right[[NO, YES]] = voted / voted.sum() * on_right[[NO, YES]].sum()
            on_wrong = np.array([n @ ((1 - right) * (votes[:, j] == v)) for v in range(3)]) + [10, 5, 1]
            odds += (np.log(on_right / on_right.sum()) - np.log(on_wrong / on_wrong.sum()))[votes[:, j]]
        right = np.where(full, 1, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    x = np.column_stack([votes == YES, votes == NO, [[k == i for i in range(len(KINDS))] for k, _ in keys], np.ones(len(keys))]).astype(float)
    fit, weight = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(fit)), x.T @ (weight * (right - p)) - 1e-3 * fit)
        fit += step
        if abs(step).max() < 1e-8:
            break
    return {k for k, s, f in zip(keys, x @ fit, full) if s > 0 or f}


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` of every document (``doc_id``, ``text``): an array of start, end (code
    points, end excluded), kind and trusted, sorted by start. One row per input row; null and
    empty texts have none. Counts of kinds and vote combinations are all that reaches the driver.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("pattern", pa.int32())]))
        for ids, texts in text_groups(batches):
            spans = [[dict(zip(("start", "end", "kind", "pattern"), f)) for f in find_spans(t.decode())] for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans, kind)], ["doc_id", "found"])

    found = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        each, "doc_id long, found array<struct<start long, end long, kind int, pattern int>>"), "personal-data")
    counts = found.select(F.explode("found").alias("f")).groupBy("f.kind", "f.pattern").count().collect()
    accepted = accepted_patterns({(r.kind, r.pattern): r["count"] for r in counts})
    codes = F.array(*(F.lit(k * 1000 + p) for k, p in sorted(accepted))).cast("array<int>")
    kept = F.filter("found", lambda f: (f["pattern"] < 0) | F.array_contains(codes, f["kind"] * 1000 + f["pattern"]))
    names = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(kept, lambda f: F.struct(
        f["start"].alias("start"), f["end"].alias("end"), F.get(names, f["kind"]).alias("kind"), (f["pattern"] < 0).alias("trusted"))).alias("spans"))
