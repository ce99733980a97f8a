"""Prepares a table of documents for training a language model, stage by stage.

Each stage takes the documents that the one before has kept; its result is
written to the session's shared folder and read again, so a stage that fails can
be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import bpe, contamination, quality, secrets, similarity
from linkrank.llm.tables import packed, stored, unpacked
from linkrank.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier takes for bad."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score(packed(docs, "text"), model, "quality_score")
    return unpacked(scored.where(F.col("quality_score") >= quality.GOOD), docs.columns, "text")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates, that with the smallest id; empty documents have no class and stay."""
    return similarity.one_of_each_class(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of benchmark items from texts, and leaves out documents that are mostly such passages."""
    return contamination.remove_items(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in texts by a mark."""
    return secrets.redact(docs, secrets.fit())


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their tokens and how many there are."""
    encoded = bpe.encode(docs, bpe.default_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scans", redact_secrets),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
