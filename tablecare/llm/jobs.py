"""Entry points ``(spark, data_dir)`` over the text tables of a data folder.

Token jobs read a tokenizer file from the folder that ``TOKENIZER_DIR`` names,
which every executor must have.
"""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.llm import chat, graph_index, main_text, mixing, packing, quality, repeats, simhash, surrogates, tokens, vector_codes
from tablecare.sources.catalog import table_path

#: Share of words that each domain should have in a training mix.
TARGETS = {"good": 0.97, "poor": 0.03, "toxic": 0.0}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@functools.cache
def surrogate_key() -> str:
    """The secret of the surrogates: ``SURROGATE_KEY``, or a random one for this session.

    Set it where runs must give the same surrogates; who knows it can undo them.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.with_token_counts(docs, tokenizer()).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 100-byte strings that occurred earlier leaves of every document."""
    cut = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation in canonical form, with recovered roles."""
    return chat.format_chats(read(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the language reference and verdict of every document."""
    return quality.quality_verdicts(read(spark, data_dir, "documents"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use every document so that domains meet their target weights."""
    return mixing.mixing_rates(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), TARGETS,
                               tokenizer_path=tokenizer())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, from a graph index of all."""
    vectors = read(spark, data_dir, "embeddings")
    return graph_index.search(graph_index.build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as 16 codebook indexes, with the error that this leaves."""
    return vector_codes.vector_codes(read(spark, data_dir, "embeddings"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced, and the types found."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key())


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return (read(spark, data_dir, "pages")
            .select("page_id", "url", main_text.extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.packed_documents(read(spark, data_dir, "documents"), tokenizer())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
