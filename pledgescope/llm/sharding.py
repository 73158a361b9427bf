"""Sharding by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgescope.llm.running import running_total


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard (0 to ``len(weights) - 1``) in which ``key`` scores highest.

    The score is ``-weight / ln(u)``, with ``u`` a hash of key and shard between 0
    and 1. Shards get shares of the keys in proportion to their weights. A new
    last shard takes keys only into itself, and a removed one gives up only its
    own. A NULL key is a key like any other.
    """
    scores = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            continue
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
        u = (bits.cast("double") + 0.5) / float(2 ** 53)
        scores.append(F.struct((-F.lit(float(weight)) / F.ln(u)).alias("score"), F.lit(-shard).alias("shard")))
    if not scores:
        raise ValueError("at least one shard needs a positive weight")
    best = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return (-best["shard"]).cast("int")


def place_in_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot`` to every record; extra columns stay as they are.

    ``slot`` counts the records of a shard from 0 without gaps, in an order that
    depends on their keys alone (records that share a key take any of its slots).
    Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = records.select(F.struct("*").alias("record"), F.col(key).alias("record_key"),
                          rendezvous_shard(F.col(key), weights).alias("to_shard"), F.lit(1).alias("one"))
    placed = running_total(rows, "to_shard", ["record_key"], "one", "place")
    kept = [F.col("record")[c].alias(c) for c in records.columns if c not in ("shard", "slot")]
    return placed.select(*kept, F.col("to_shard").alias("shard"), F.col("place").cast("long").alias("slot"))
