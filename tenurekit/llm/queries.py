"""The operators applied to whole tables in a folder.

Each takes a session and the folder with ``documents``, ``embeddings``, ``pages``,
``benchmark`` and ``labels``.  The folder with the public tokenizers comes from TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tenurekit.llm import byte_bpe, id_files, importance, lattice_lm, mixing, near_text, near_vectors, nearest, prefix_bpe, source_audit, toxicity, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lattice_document_scores(spark: SparkSession, folder: str) -> DataFrame:
    return lattice_lm.document_scores(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.taken_words(_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return byte_bpe.token_digests(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return nearest.nearest_of_twentieth(_table(spark, folder, "embeddings"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    return warc.archived_pages(_table(spark, folder, "pages"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    found = near_text.near_duplicates(_table(spark, folder, "documents"), size=3, similarity=(9, 10))
    return found.select("doc_id", "n_shingles", "component_id")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    return id_files.id_file_digests(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    return importance.drawn(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def prefix_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return prefix_bpe.text_digests(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], prefix_bpe.TOKENIZER_FILE))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    return source_audit.divergence(_table(spark, folder, "documents"))
