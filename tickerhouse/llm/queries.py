"""The corpus operators over the tables of an input folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerhouse.llm import bpe, decontamination, mixing, neighbours, personal_data, quality, simhash, toxicity, vector_codes
from tickerhouse.llm.common import read_table

# Weights of the sources, in code-point order, repeating.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from ``labels``."""
    return quality.quality_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weight takes of every document."""
    return mixing.mixing_report(read_table(spark, root, "documents"), SOURCE_WEIGHTS)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, root, "documents"))


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of its decoding."""
    return bpe.encoding_digests(read_table(spark, root, "documents"), word_vocabulary())


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.fingerprint_groups(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from ``labels``."""
    return toxicity.toxicity_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every vector, with codebooks learned from all of them."""
    return vector_codes.compression_report(read_table(spark, root, "embeddings"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, ten or more in a row."""
    return decontamination.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
