"""Turns raw documents into a training corpus.

Each stage takes (spark, docs, sf_dir), docs being what the stage before it kept,
and returns a DataFrame; sf_dir is the folder with the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import decontamination, line_templates, quality_classifier, queries, simhash_dedup
from shoplens.session import new_work_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs, queries.quality_model(spark, sf_dir))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the lines that other documents have too."""
    return line_templates.drop_recurring_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_leaking(docs, queries.table(spark, sf_dir, "benchmark"))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target shares of domains, languages and sources."""
    return queries.mix(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_recurring_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents in ``sf_dir``, each to what the one before
    it wrote to the session's shared folder."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
