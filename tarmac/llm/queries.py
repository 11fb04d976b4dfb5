"""The corpus operators applied to whole tables: each query takes (spark, data_dir).

Operators return texts, spans and token ids; where those would be bulky, a query returns
their counts and SHA-256 digests, which is enough to compare two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    byte_pairs, decontamination, embedding_duplicates, filter_audit, fingerprints, near_duplicates, personal_data, quality,
    repeated_passages, sharding, token_counts, toxicity, whitening)

SHARDS = 24


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the spans."""
    found = personal_data.with_personal_data(texts(spark, data_dir))
    return found.select(
        "doc_id", *(personal_data.count_of(kind).alias(f"n_{kind}") for kind in personal_data.CLEAR),
        F.sha2(personal_data.listed(personal_data.CLEAR).cast("binary"), 256).alias("base_sha256"),
        personal_data.listed(personal_data.KINDS).alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return token_counts.with_token_counts(texts(spark, data_dir), tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates.near_duplicates(texts(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark questions, one row for each of their items."""
    found = decontamination.with_benchmark_items(texts(spark, data_dir), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("items").alias("item_id"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    left = repeated_passages.without_repeated_passages(texts(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place among 24 equal shards, and its shard among 25."""
    placed = sharding.sharded(texts(spark, data_dir), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair token ids of every document and the text they decode to, as digests."""
    encoded = byte_pairs.encoded(texts(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def fold(parts: int):
    """A document's part of the data, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from three of four parts of the labels."""
    labels = table(spark, data_dir, "labels").where(fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    documents = texts(spark, data_dir)
    scores = toxicity.scored(documents, toxicity.trained(documents, labels))
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its links and its group of near duplicates."""
    return embedding_duplicates.vector_duplicates(table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from two of three parts of the labels."""
    labels = table(spark, data_dir, "labels").where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    documents = texts(spark, data_dir)
    scores = quality.scored(documents, quality.trained(documents, labels))
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, at each step of each order of the filters."""
    return filter_audit.audited(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the leading components of all vectors, one row per component."""
    embeddings = table(spark, data_dir, "embeddings")
    found = whitening.fitted(embeddings)
    rows = whitening.whitened(embeddings, found).select(
        "vec_id", F.col("deviation").cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, found.explained.tolist())).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to the next document's and to its own with another second half.

    The second half of the edited text is as much of the beginning of the next document.
    """
    found = fingerprints.fingerprinted(texts(spark, data_dir))
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = found.withColumn("edited", F.concat(F.left("text", length - half), F.left("next_text", half)))
    edited = edited.withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited")))
    own, other = F.col("fingerprint"), F.col("edited_fingerprint")
    near = edited.withColumn("near_edited", fingerprints.likeness(fingerprints.hashes(own), fingerprints.hashes(other)))
    return near.select(
        "doc_id", length.cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.written(own).alias("fingerprint"), fingerprints.written(other).alias("edited_fingerprint"), "near_edited", "near_next")
