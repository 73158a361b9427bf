"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgescope.llm.running import running_total
from pledgescope.plans.common import publish


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words that each source owes the mix.

    ``sizes`` has one row per source: ``source_key``, ``source_size`` and a positive
    ``weight``. All sources together owe ``share`` of all words, split by weight; a
    source stops at ``most`` times its own size, and the others share what it leaves
    by weight. So every source owes the smaller of ``most * source_size`` and
    ``level * weight``, where the one ``level`` follows from the sources in the
    order in which they fill up. Adds ``target``.
    """
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    ceiling = F.col("source_size") * F.lit(float(most))
    owed = F.sum("source_size").over(everything) * F.lit(float(min(share, most)))
    levels = sizes.withColumn(
        "level", (owed - F.coalesce(F.sum(ceiling).over(earlier), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    # The first source that does not fill up at its level sets the level of all after it.
    open_level = F.when(F.col("level") * F.col("weight") <= ceiling, F.col("level"))
    return (levels.withColumn("final_level", F.first(open_level, ignorenulls=True).over(
                filling.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("target", F.coalesce(F.least(ceiling, F.col("final_level") * F.col("weight")), ceiling))
            .drop("level", "final_level"))


def moment(progress: Column, tilt: Column) -> Column:
    """Training time (0 to 1) at which a source has delivered ``progress`` of its target.

    A source's weight runs in a straight line from ``1 + tilt`` to ``1 - tilt``
    times its mean. Its integral up to time t is ``(1 + tilt) t - tilt t^2``; this is
    the inverse, in a form that holds for ``tilt`` 0 as well.
    """
    start = F.lit(1.0) + tilt
    root = F.sqrt(F.greatest(start * start - F.lit(4.0) * tilt * progress, F.lit(0.0)))
    return F.least(F.lit(1.0), F.lit(2.0) * progress / F.greatest(start + root, F.lit(1e-300)))


def mix_sources(docs: DataFrame, key: str, source: str, size: Column, weight_cycle=(5.0, 2.0, 1.0),
                share: float = 1.5, most: float = 2.0, steepness: float = 0.5) -> DataFrame:
    """Decide how often each document is taken, and when.

    Sources in order of their names (NULL last) weigh ``weight_cycle``, repeating.
    Every document of a source is taken ``floor(target / source_size)`` times, and
    the first ones in a fixed shuffled order once more, until the source's target is
    reached to within one document. Heavier sources than the mean start above their
    mean weight and fade, lighter ones grow, by up to ``steepness``.

    Returns one row per input row: ``key``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``moments`` (training times of the copies, 0 to 1). Empty documents
    have size 0: they take no room and come along as their place in the order says.
    Reruns give the same result.
    """
    rows = docs.select(F.col(key).alias("record_key"), size.alias("size"),
                       F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))
                       .alias("source_key"))
    # Three passes follow; only this one reads the texts.
    rows = publish(docs.sparkSession, rows, "document-sizes", None)
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weight_cycle])
    ranked = sizes.withColumn("weight", F.element_at(
        cycle, (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("source_key")) - 1)
        % len(weight_cycle) + 1))
    mean, top = sum(weight_cycle) / len(weight_cycle), max(weight_cycle)
    targets = source_targets(ranked, share, most).withColumn(
        "tilt", (F.col("weight") - F.lit(mean)) / F.lit(top) * F.lit(float(steepness)))
    placed = running_total(rows, "source_key", ["record_key"], "size", "start").join(targets, "source_key")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(ratio)
    # A document belongs to the part taken once more if its middle does.
    middle = F.col("start") + F.col("size") / 2.0
    copies = (whole + F.when(middle < (ratio - whole) * F.col("source_size"), 1).otherwise(0)).cast("int")
    return (placed.withColumn("copies", copies)
            .withColumn("moments", F.transform(
                F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
                .otherwise(F.array().cast("array<int>")),
                lambda n: moment(F.least(F.lit(1.0), (n * F.col("source_size") + F.col("start"))
                                         / F.greatest(F.col("target"), F.lit(1.0))), F.col("tilt"))))
            .select(F.col("record_key").alias(key), "size", "source_size", "target", "copies", "moments"))


def training_order(docs: DataFrame, mixed: DataFrame, key: str) -> DataFrame:
    """The taken documents, one row for each copy, range-sorted by training time.

    ``mixed`` comes from ``mix_sources`` over the same documents. Rows that share a
    key share one decision; rows without a key are never taken. Returns the columns of ``docs``.
    """
    times = mixed.groupBy(F.col(key).alias("mixed_key")).agg(F.max("moments").alias("moments")).where("size(moments) > 0")
    rows = docs.select(F.struct("*").alias("record"), F.col(key).alias("record_key"))
    return (rows.join(times, F.col("record_key") == F.col("mixed_key"))
            .select("record", "record_key", F.explode("moments").alias("moment"))
            .orderBy("moment", "record_key").select("record.*"))
