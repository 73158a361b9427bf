"""The operators applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.llm import bpe
from pledgescope.llm.language_model import score_texts
from pledgescope.llm.mixing import mix_sources
from pledgescope.llm.quality import learn_quality, quality
from pledgescope.llm.repeated_passages import remove_repeated_passages
from pledgescope.llm.sharding import place_in_shards, rendezvous_shard
from pledgescope.llm.simhash import near_duplicates
from pledgescope.llm.toxicity import learn_toxicity, toxicity
from pledgescope.llm.url_filter import Rule, judge_pages
from pledgescope.llm.vector_dedup import near_duplicate_vectors
from pledgescope.llm.vector_search import nearest_rows
from pledgescope.llm.words import sha256, word_count
from pledgescope.sources.tables import read_table

URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
SHARDS = 40
TOXIC_FROM = 0.5
GOOD_FROM = 0.7


def fold(key: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def vocabulary_path(folder: str | None = None) -> str:
    """The word-end vocabulary in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    return judge_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def vector_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings; one vector of each component is kept."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(False)).alias("kept"))


def text_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents by SimHash."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_rows(rows, rows.where("vec_id % 100 = 0"))


def language_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out of training."""
    return score_texts(read_table(spark, data_dir, "documents"), fold("doc_id", 7) != 2)


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 40 equal shards, and say where each would go with one more."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
                       rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return place_in_shards(rows, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return (docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.score",
                    F.when(F.col("found.score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"), "found.passages"))


def encode_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    path = vocabulary_path(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return token_digests(docs.select("doc_id", bpe.encode(F.col("text"), path).alias("ids")), path)


def token_digests(encoded: DataFrame, path: str) -> DataFrame:
    return (encoded.withColumn("decoded", bpe.decode(F.col("ids"), path))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of them is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn_quality(docs, labels.where(fold("doc_id", 4) != 2))
    return (docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0)))


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with target source weights takes, in training order.

    Documents that are never taken come last.
    """
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, "doc_id", "source", word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        F.col("moments")).orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 and more words that occur elsewhere too."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))
