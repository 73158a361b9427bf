"""Drafts set against the campaigns of their own market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgescope.functions.joins import broadcast_if_small
from pledgescope.functions.metrics import failed, successful
from pledgescope.operators.catalog import reconcile_subcategories
from pledgescope.sources.catalog import catalog_categories, not_sentinel


def listed_choices(features: DataFrame, facet_values: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``submission_id``, ``funding_goal`` and each draft's category and subcategory, NULL if not in the catalog.

    A subcategory must belong to the category; without a listed category any known one counts."""
    categories = catalog_categories(facet_values).withColumnRenamed("category", "listed")
    pairs = taxonomy.select("category", "subcategory").union(
        reconcile_subcategories(facet_values, taxonomy).filter(not_sentinel("subcategory"))
        .select(F.lit(None).cast("string"), "subcategory")).distinct().toDF("within", "child")
    known = features.join(broadcast_if_small(categories), F.col("raw_category") == F.col("listed"), "left")
    return (known.join(broadcast_if_small(pairs), F.col("listed").eqNullSafe(F.col("within"))
                       & (F.col("raw_subcategory") == F.col("child")), "left")
            .select("submission_id", "funding_goal", F.col("listed").alias("category"), F.col("child").alias("subcategory")))


def market_name(category: str = "category", subcategory: str = "subcategory") -> Column:
    """Name of a market; a NULL part stands for any value."""
    return F.to_json(F.struct(F.col(category).alias("category"), F.col(subcategory).alias("subcategory")))


def _goals_below(goals: DataFrame, asked: DataFrame) -> DataFrame:
    """For each asked ``(market, goal)``, how many of the market's goals are strictly lower.

    A running count in two steps, over bands of similar goals and inside each band, so
    that no market has to fit into one task."""
    band = F.floor(F.log10("goal") * 20).alias("band")
    events = (goals.select("market", "goal", "n", F.lit(1).alias("kind"))
              .union(asked.select("market", "goal", F.lit(0), F.lit(0))).select("*", band))
    bands = events.groupBy("market", "band").agg(F.sum("n").alias("n"))
    lower = Window.partitionBy("market").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("market", "band").orderBy("goal", "kind").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bands.select("market", "band", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("offset"))
    return (events.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0))).filter("kind = 0")
            .join(offsets, ["market", "band"])
            .select("market", F.col("goal").alias("funding_goal"), (F.col("offset") + F.col("before")).alias("below")))


def market_benchmark(choices: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each draft of ``choices`` beside the ``campaigns`` of its category and subcategory.

    ``success_rate`` is successful of decided campaigns in percent, ``goal_percentile`` the
    percentage of the market's goals above 0 that are lower than the draft's. Measures
    are NULL when nothing counts."""
    goal = F.when((F.col("goal") > 0) & ~F.isnan("goal"), F.col("goal"))
    backed = F.col("pledged").isNotNull() & (F.col("backer_count") > 0)
    # One row per distinct goal of a subcategory, before rows are repeated for the wider markets.
    parts = campaigns.groupBy("category", "subcategory", goal.alias("goal")).agg(
        F.count("*").alias("n"), F.count_if(successful()).alias("s"), F.count_if(failed()).alias("f"),
        F.sum(F.when(backed, F.col("pledged"))).alias("p"), F.sum(F.when(backed, F.col("backer_count"))).alias("b"))
    for column in ("category", "subcategory"):
        parts = parts.withColumn(column, F.explode(F.array_distinct(F.array(F.lit(None), column))))
    drafts = choices.withColumn("market", market_name())
    parts = (parts.withColumn("market", market_name()).groupBy("market", "goal")
             .agg(*[F.sum(c).alias(c) for c in "nsfpb"])
             .join(drafts.select("market").distinct(), "market", "left_semi"))
    totals = parts.groupBy("market").agg(*[F.sum(c).alias(c) for c in "nsfpb"],
                                         F.sum(F.when(F.col("goal").isNotNull(), F.col("n"))).alias("goals"))
    asked = drafts.select("market", F.col("funding_goal").alias("goal")).filter("goal > 0").distinct()
    below = _goals_below(parts.filter("goal IS NOT NULL"), asked)
    return (drafts.join(totals, "market", "left").join(below, ["market", "funding_goal"], "left")
            .select("submission_id", "category", "subcategory",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("campaigns"),
                    F.expr("try_divide(s, s + f) * 100D").alias("success_rate"),
                    F.expr("try_divide(p, b)").alias("pledged_per_backer"),
                    F.expr("try_divide(coalesce(below, 0), goals) * 100D").alias("goal_percentile")))
