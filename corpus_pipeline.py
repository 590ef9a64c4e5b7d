"""From raw documents to shuffled training shards.

The stages drop low-quality documents, keep one document of each near-duplicate group, drop
documents that leak benchmark items, mix the sources to their target weights, and deal the
result into shards. Each stage works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.llm import decontamination, mixing, quality_classifier, queries, sharding, simhash
from reeltrack.llm.staging import stage


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality_classifier.score_quality(docs, queries.quality_model(spark, sf_dir, docs))
    return scored.where(F.col("score") >= queries.GOOD_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    return _without(docs, groups.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold part of a benchmark item."""
    return _without(docs, decontamination.benchmark_matches(docs, queries.table(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources' documents until they meet the target weights."""
    mixed = mixing.mixed_documents(mixing.mix_sources(docs))
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all documents uniformly into 16 shards of equal size."""
    return sharding.shuffle_into_shards(docs, 16)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. What each stage returns is written
    before the next one reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
