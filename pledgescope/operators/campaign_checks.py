"""Campaign records that the dashboards can't use, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgescope.functions.joins import broadcast_if_small
from pledgescope.sources.catalog import catalog_categories, catalog_values

# Checked columns in reporting order.
CHECKED = ["category", "country", "state", "pledged", "goal", "raised_pct", "launched_at", "deadline_at", "link"]


def _below(column: str, least: float) -> Column:
    return F.isnan(column) | (F.col(column) < least)


def validate_campaigns(records: DataFrame, facet_values: DataFrame) -> DataFrame:
    """``records`` with ``problems``, the columns that fail, in the order of ``CHECKED``.

    Categories and states must be in the catalog's lists (states in any case), amounts must be
    numbers from 0, or from 1 for goals, and a campaign must not end before its launch.
    Texts are compared as they are, so surrounding spaces fail. NULL always fails.
    """
    categories = catalog_categories(facet_values).toDF("_category")
    states = catalog_values(facet_values, "states").select(F.lower("value").alias("_state")).distinct()
    known = (records.join(broadcast_if_small(categories), F.col("category") == F.col("_category"), "left")
             .join(broadcast_if_small(states), F.lower("state") == F.col("_state"), "left"))
    fails = {
        "category": F.col("_category").isNull(),
        "country": F.col("country") == "",
        "state": F.col("_state").isNull(),
        "pledged": _below("pledged", 0),
        "goal": _below("goal", 1),
        "raised_pct": _below("raised_pct", 0),
        "launched_at": F.lit(False),
        "deadline_at": F.col("deadline_at") < F.col("launched_at"),
        "link": ~(F.startswith("link", F.lit("http://")) | F.startswith("link", F.lit("https://"))),
    }
    problems = F.array_compact(F.array(*[F.when(F.col(c).isNull() | fails[c], F.lit(c)) for c in CHECKED]))
    return known.withColumn("problems", problems).drop("_category", "_state")


def problem_counts(failed: DataFrame) -> DataFrame:
    """How many records fail each check; a row for every check, in one pass."""
    row = failed.agg(*[F.count_if(F.array_contains("problems", c)).alias(c) for c in CHECKED])
    return row.select(F.explode(F.array(*[F.struct(F.lit(c).alias("problem"), F.col(c).alias("records"))
                                          for c in CHECKED])).alias("r")).select("r.*")
