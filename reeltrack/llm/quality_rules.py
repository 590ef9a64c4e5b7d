"""Quality rules that vote, weighed by how reliable they prove.

Each rule calls a document bad, good, or abstains. No labels are needed: expectation-maximisation
over the counts of vote combinations estimates each rule's accuracy from where it agrees with
the others and where it is alone against them, and the votes then give each document a
probability of being good. So a rule that keeps contradicting the others loses its say, where
all-must-pass filtering would lose the documents.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrack.llm.staging import stage
from reeltrack.llm.text_columns import WORD, text_of

BAD, ABSTAIN, GOOD = 0, 1, 2

#: name -> (bad if, good if), over the measures of ``measure_texts``. Most rules know one fault
#: and say nothing about documents without it.
RULES = {
    # Only varied words speak for a text: otherwise this vote would outweigh the one against few words.
    "plain_words": ("n_plain_words < 0.7 * n_words", "n_plain_words >= 0.8 * n_words and n_varied_words >= 0.2 * n_words"),
    "symbols": ("n_symbols > 0.1 * n_words", "false"),
    "repeated_windows": ("n_repeat_words > 0.3 * n_words", "false"),
    "repeated_lines": ("n_dup_lines > 0.5 * n_lines", "false"),
    "word_length": ("word_chars not between 2.5 * n_words and 12 * n_words", "false"),
    "capitals": ("n_capitals > 0.3 * word_chars", "false"),
    "variety": ("n_varied_words < 0.2 * n_words", "false"),
}
#: Words are told apart within stretches of this many, as any long text repeats its words.
STRETCH = 500
#: Letters with at most one mark at the end.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?+(?![^\x20\x09-\x0D])"


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) reduced to doc_id and the counts that the rules look at.

    n_repeat_words counts the words in three-word windows that the text holds more than once,
    n_varied_words the distinct words of each stretch of 500 words, added up.
    The windows' hashes are sorted inside each row, so nothing is shuffled. Null is an empty text.
    """
    text = text_of(F.col("text"))
    d = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    stretches = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(STRETCH))
    varied = F.aggregate(stretches, F.lit(0), lambda n, start: n + F.size(F.array_distinct(F.slice("words", start, STRETCH))))
    d = d.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
        varied.cast("long").alias("n_varied_words"), lines.alias("lines"),
        F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    d = d.withColumns({
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "placed": F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)}).drop("lines", "windows")
    again = F.filter("placed", lambda x, k: F.coalesce(x["h"] == F.get("placed", k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("placed", k + 1)["h"], F.lit(False)))
    d = d.withColumn("starts", F.sort_array(F.transform(again, lambda x: x["i"]))).drop("placed")
    reach = F.transform("starts", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - i, F.lit(3))))
    return d.withColumn("n_repeat_words", F.coalesce(F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")).drop("starts")


def estimate(counts: dict[tuple[int, ...], int], start: float = 0.9, rounds: int = 100) -> list[float]:
    """Each rule's weight, the log-odds of its accuracy, from the counts of vote combinations.

    Rules start out right in ``start`` of their votes, and 20 votes at that rate are added to
    what is counted, so a rule that hardly votes keeps its start. Before any vote, good and bad
    are equally likely. No rule's accuracy falls below one half: it would be read backwards.
    """
    n_rules = len(next(iter(counts), ()))
    accuracy = [start] * n_rules
    for _ in range(rounds):
        weights = [log(a / (1 - a)) for a in accuracy]
        right, cast = [20 * start] * n_rules, [20.0] * n_rules
        for votes, n in counts.items():
            good = 1 / (1 + exp(-sum(w * (v - ABSTAIN) for w, v in zip(weights, votes))))
            for j, v in enumerate(votes):
                if v != ABSTAIN:
                    cast[j] += n
                    right[j] += n * (good if v == GOOD else 1 - good)
        new = [min(max(r / c, 0.5), 0.999) for r, c in zip(right, cast)]
        if max(map(abs, (a - b for a, b in zip(new, accuracy))), default=0) < 1e-6:
            break
        accuracy = new
    return [log(a / (1 - a)) for a in accuracy]


def judge_quality(docs: DataFrame, rules: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """The measures of every document (``doc_id``, ``text``) and ``p_good``, the probability that
    it is good by the votes of ``rules``. One row per input row; null and empty texts are judged
    like any other. At most 3 ** len(rules) counts come to the driver.
    """
    rules = rules or RULES
    vote = lambda bad, good: F.when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(ABSTAIN)
    judged = stage(measure_texts(docs).select("*", F.array(*(vote(*r) for r in rules.values())).alias("votes")), "quality-votes")
    counts = {tuple(r.votes): r["count"] for r in judged.groupBy("votes").count().collect()}
    odds: Column = F.lit(0.0)
    for j, weight in enumerate(estimate(counts)):
        odds = odds + weight * (F.get("votes", F.lit(j)) - ABSTAIN)
    return judged.withColumn("p_good", 1 / (1 + F.exp(-odds))).drop("votes")
