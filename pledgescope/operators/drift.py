"""How far the values of columns have moved between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_SHARE = 0.0001


def _with_bins(counts: DataFrame) -> DataFrame:
    """Add the ``bin`` of each distinct number: how many tenths of the old values are lower.

    The old values below a number are counted in two steps, over bands of similar numbers and
    inside each band, so that no column has to fit into one task."""
    banded = counts.withColumn("band", F.floor(F.signum("number") * F.log1p(F.abs("number")) * 20))
    lower = Window.partitionBy("feature").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("feature", "band").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    bands = (banded.groupBy("feature", "band").agg(F.sum("old").alias("n"))
             .select("feature", "band", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("offset"),
                     F.sum("n").over(Window.partitionBy("feature")).alias("total")))
    return (banded.withColumn("inside", F.coalesce(F.sum("old").over(inside), F.lit(0))).join(bands, ["feature", "band"])
            .withColumn("bin", F.least(F.lit(9), F.expr("try_divide(10 * (offset + inside), total)").cast("int")).cast("string"))
            .select("feature", "bin", "old", "new"))


def feature_drift(old: DataFrame, new: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """Population stability index of each column of ``new`` against ``old``; 0 means equal distributions.

    Each text is a bin of its own, NULL counting as an empty one. Numbers fall into the tenths
    of the old values; NULL and NaN are left out. A share below ``LEAST_SHARE`` is raised to it.
    Returns ``feature``, ``old_values``, ``new_values`` and ``drift``, which is NULL if either
    side has no values; a row for every column.
    """
    def values(rows: DataFrame, is_new: int) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("feature"), F.coalesce(c, F.lit("")).alias("text"), F.lit(None).cast("double").alias("number"))
                 for c in texts]
        cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number"))
                  for c in numbers]
        return (rows.select(F.explode(F.array(*cells)).alias("v")).select("v.*")
                .filter(F.col("text").isNotNull() | (F.col("number").isNotNull() & ~F.isnan("number")))
                .withColumn("is_new", F.lit(is_new)))

    counts = (values(old, 0).union(values(new, 1)).groupBy("feature", "text", "number")
              .agg(F.count_if(F.col("is_new") == 0).alias("old"), F.count_if(F.col("is_new") == 1).alias("new")))
    bins = (counts.filter("text IS NOT NULL").select("feature", F.col("text").alias("bin"), "old", "new")
            .union(_with_bins(counts.filter("text IS NULL"))).groupBy("feature", "bin").agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    totals = bins.groupBy("feature").agg(F.sum("old").alias("old_values"), F.sum("new").alias("new_values"))
    share = {side: F.greatest(F.expr(f"try_divide({side}, {side}_values)"), F.lit(LEAST_SHARE)) for side in ("old", "new")}
    moved = (bins.join(F.broadcast(totals), "feature").groupBy("feature", "old_values", "new_values")
             .agg(F.sum((share["new"] - share["old"]) * F.log(share["new"] / share["old"])).alias("drift")))
    features = old.sparkSession.createDataFrame([(c,) for c in [*texts, *numbers]], "feature string")
    counted = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("old_values", "new_values")]
    return features.join(moved, "feature", "left").select(
        "feature", *counted, F.when((F.col("old_values") > 0) & (F.col("new_values") > 0), F.col("drift")).alias("drift"))
