"""The training-data jobs over a folder of tables, each with its production settings.

Every function takes (spark, folder) and reads ``<folder>/<table>.parquet``.  Model files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from posy.llm import centroids, leaks, line_rules, lm, near_copies, personal, pieces, secrets, sharding, token_files, warc
from posy.llm.shared import new_folder

SHARDS = 24
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def model_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a network trained on all of them."""
    docs = _table(spark, folder, "documents")
    return lm.score_documents(docs, lm.fit_language_model(docs))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.round_trip(_table(spark, folder, "documents"), pieces.read_model(model_file("piece_bpe_32k.model")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the line rules keep it."""
    return line_rules.line_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_words_left")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in shards of equal byte size.  Shards are cut anew if their number changes."""
    shards = sharding.byte_shards(_table(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, and how many of them only few owners have."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the documents that hold them."""
    return leaks.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written to ORC files, and where each document stands in them."""
    files = new_folder(spark, "token_files") + "/ids"
    token_files.write_token_files(_table(spark, folder, "documents"), files,
                                  token_files.read_definition(model_file("byte_bpe_50k.json")), END_OF_DOCUMENT)
    return token_files.token_index(spark, files)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Record headers of the WARC archives written from all pages."""
    archive = new_folder(spark, "page_archive")
    warc.write_archive(_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding with 64 finite components, after five rounds from 40 of them."""
    vectors = centroids.integer_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", size=64, scale=256)
    return centroids.cluster_report(vectors, k=40, rounds=5, seed=2).withColumnRenamed("id", "vec_id")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, found by patterns and by a network that learnt from them."""
    docs = _table(spark, folder, "documents")
    return personal.personal_report(docs, personal.fit_tagger(*personal.labelled_windows(docs)))
