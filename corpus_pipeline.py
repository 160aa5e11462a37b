"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecare.llm import jobs, mixing, packing, quality, simhash, surrogates
from tablecare.session import work_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first_of_group(docs, simhash.near_duplicate_groups(docs))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return surrogates.replace_entities(docs, jobs.surrogate_key(), entities=None)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use each document as often as the target weights of the domains ask."""
    return mixing.mix_documents(docs, jobs.read(spark, data_dir, "labels"), jobs.TARGETS,
                                tokenizer_path=jobs.tokenizer())


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.packed_documents(docs, jobs.tokenizer())


#: Every stage takes what its predecessor kept; all but the last return documents.
STAGES = [("quality_rules", quality_rules), ("near_duplicates", near_duplicates),
          ("personal_data", personal_data), ("source_mix", source_mix), ("sequences", sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each stage's table is written below the shared checkpoint folder and read back, so
    a failure later on repeats none of it.
    """
    folder = work_path(spark, "corpus", unique=True)
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
