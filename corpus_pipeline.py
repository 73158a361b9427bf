"""From crawled documents to training tokens, in stages that each leave a stored table.

Run ``run(spark, data_dir)`` over a folder with ``documents`` and ``labels``. A stage
takes what the one before kept; its output is written and read again, so that a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.llm import bpe
from pledgescope.llm.mixing import mix_sources, training_order
from pledgescope.llm.quality import learn_quality, quality
from pledgescope.llm.queries import GOOD_FROM, TOXIC_FROM, vocabulary_path
from pledgescope.llm.simhash import near_duplicates
from pledgescope.llm.toxicity import learn_toxicity, toxicity
from pledgescope.llm.words import word_count
from pledgescope.plans.common import publish
from pledgescope.sources.tables import read_table


def row_key() -> Column:
    """Tells apart rows that share an id or have none; only equal texts of one id share a key."""
    return F.xxhash64("doc_id", "text")


def keyed_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with their key, and the name of its column, which no other column has."""
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, row_key()), name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without toxic passages, as far as the labels teach to tell."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model)["score"] < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality."""
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality(F.col("text"), model) >= GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id are kept only if no other row of their group has one.
    """
    keyed, key = keyed_rows(docs)
    groups = near_duplicates(keyed, key).select(key, "component").dropDuplicates([key])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first")
    kept = keyed.select(key, "doc_id").join(groups, key).groupBy("component").agg(first).select(f"first.{key}")
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out to meet the source weights."""
    keyed, key = keyed_rows(docs)
    mixed = mix_sources(keyed, key, "source", word_count(F.col("text")))
    return training_order(keyed, publish(spark, mixed, "mix", None), key).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token numbers of every document in the mix, and a digest of the text decoded from them."""
    path = vocabulary_path()
    ids = docs.select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return (ids.withColumn("decoded", bpe.decode(F.col("ids"), path))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = publish(spark, stage(spark, docs, data_dir), name.replace(" ", "-"), None)
    return docs
