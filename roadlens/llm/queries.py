"""Ready-made jobs over a folder of ``documents`` and its companion tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.contamination import find_test_items
from roadlens.llm.divergence import source_divergence
from roadlens.llm.language_model import score_texts
from roadlens.llm.licenses import find_licenses
from roadlens.llm.packing import pack_documents
from roadlens.llm.pieces import encode_texts
from roadlens.llm.sharding import assign_shards
from roadlens.llm.simhash import near_duplicates
from roadlens.llm.substring import remove_repeated_passages
from roadlens.llm.suffix import remove_repeated_bytes
from roadlens.llm.topk import nearest_vectors
from roadlens.llm.toxicity import ToxicityModel, fit_toxicity, labelled_sample, score_toxicity
from roadlens.sources.landed import read_table

#: One document in five is held out of what a model learns.
FOLDS = 5


def texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document without the 20-word passages that an earlier place holds too."""
    spaced = F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\x0c\r", "     "), " +", " ")
    return remove_repeated_passages(texts(spark, folder)).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed",
        F.sha2(F.trim(spaced).cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document without the 100-byte strings that an earlier place holds too."""
    return remove_repeated_bytes(texts(spark, folder)).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"))


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each document holds of the benchmark's items."""
    return find_test_items(texts(spark, folder), read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def license_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document, exact and misspelt."""
    return find_licenses(texts(spark, folder)).select(
        "doc_id", "n_words", F.col("n_exact").alias("n_base"), "first_word", "last_word",
        F.array_join("exact_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Learned from the labelled documents outside the held-out fold."""
    known = texts(spark, folder).where(fold() != 0)
    return fit_toxicity(labelled_sample(known, read_table(spark, folder, "labels")), "toxic")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, by a lexicon learned outside the held-out fold."""
    scored = score_toxicity(texts(spark, folder), toxicity_model(spark, folder))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, copies together."""
    return assign_shards(texts(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(texts(spark, folder), with_ids=False).drop("ids")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates(texts(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document, by a model learned outside the held-out fold."""
    held_out = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 1"
    return score_texts(texts(spark, folder), f"NOT ({held_out})").select(
        "doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each one apart."""
    return source_divergence(read_table(spark, folder, "documents"))


def piece_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's vocabulary ids, and of the text that they decode to."""
    return encode_texts(texts(spark, folder)).select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
