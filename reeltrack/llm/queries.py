"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.llm import (decontamination, line_dedup, merkle, mixing, pii, quality_classifier, quality_rules, sharding,
                           simhash, substring_dedup, suffix_dedup, token_alignment)
from reeltrack.llm.text_columns import ascii_lower, text_of, word_count

#: A document scoring at least this much is taken as good.
GOOD_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """One document in five is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality_classifier.QualityModel:
    return quality_classifier.fit_quality(docs, table(spark, folder, "labels").where(~held_out()))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it has and loses to earlier documents, and what stays."""
    out = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a uniform shuffle into 16 shards with equal numbers of rows."""
    text = text_of(F.col("text"))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it was kept out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_classifier.score_quality(docs, quality_model(spark, folder, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes of each document, with its source's size and target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    mixture = mixing.mix_sources(docs, size=F.col("n_words"))
    return mixing.words_taken(mixture).select("row.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint over 3-word shingles and its near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words it has and loses to passages of earlier documents."""
    out = substring_dedup.drop_repeated_passages(table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds part of a benchmark item, with the item."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, whether it fails the two fixed limits, and whether it is kept."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the personal data of the four trusted kinds, and all spans found."""
    found = pii.personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, pii.BASE), F.sha2(listed(F.filter("spans", lambda s: s["trusted"])), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes it has and loses to strings of earlier documents, and what stays."""
    out = suffix_dedup.drop_repeated_strings(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle tree over all documents, and what its proof gives once
    the letter case of a third of the texts has been tampered with."""
    row = lambda text: merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = table(spark, folder, "documents").select(
        "doc_id", "lang", row(F.col("text")).alias("leaf"), F.when(tampered, row(ascii_lower(F.col("text")))).alias("now"))
    proven = merkle.manifest(leaves, "lang", ["doc_id"])
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         merkle.folded(F.coalesce("now", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how a byte-level and a sentence-piece tokenizer cut it alike, and how usual
    its links between their tokens are. ``tokenizers`` holds both vocabularies (default: the
    folder that TOKENIZER_DIR names)."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = f"{tokenizers}/piece_bpe_32k.model"
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    weighed = token_alignment.weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), pieces)
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
