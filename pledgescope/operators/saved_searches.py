"""Many saved Explore searches answered together.

The distinct goals are numbered in order, and the numbers form a tree in which every node
has ``FANOUT`` children. Counts and best campaigns are kept for each node that some search
needs. A search's goal range is a few whole nodes, so its work doesn't grow with its matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgescope.functions.joins import broadcast_if_small
from pledgescope.operators.catalog import reconcile_subcategories
from pledgescope.operators.drafts import parse_number
from pledgescope.operators.explore import PAGE_SIZE, SortKey, with_positions
from pledgescope.operators.market import market_name
from pledgescope.sources.catalog import SENTINEL_PREFIX

FANOUT = 16


def _chosen(column: str) -> Column:
    """A chosen filter option; NULL stands for any."""
    return F.when((F.col(column) != "") & ~F.startswith(column, F.lit(SENTINEL_PREFIX)), F.col(column))


def searches_of_drafts(drafts: DataFrame, taxonomy: DataFrame, facet_values: DataFrame,
                       goal_bounds: tuple[float, float]) -> DataFrame:
    """A search for campaigns like each draft: ``submission_id``, ``category``, ``subcategory``, ``lo``, ``hi``.

    Goals go from half to twice the draft's, within the bounds. NULL stands for any category or
    subcategory; a subcategory that Explore doesn't offer under the category becomes any."""
    offered = taxonomy.select("category", "subcategory").union(
        reconcile_subcategories(facet_values, taxonomy).select(F.lit(None).cast("string"), "subcategory")).distinct().toDF("within", "child")
    goal = parse_number(F.col("funding_goal"), "decimal")
    low, high = (F.lit(float(b)) for b in goal_bounds)
    lo, hi = (F.least(F.greatest(g, low), high) for g in (F.coalesce(goal / 2, low), F.coalesce(goal * 2, high)))
    asked = drafts.select("submission_id", _chosen("category").alias("category"), _chosen("subcategory").alias("wanted"),
                          F.least(lo, hi).alias("lo"), hi.alias("hi"))
    return (asked.join(broadcast_if_small(offered), F.col("category").eqNullSafe(F.col("within")) & (F.col("wanted") == F.col("child")), "left")
            .select("submission_id", "category", F.col("child").alias("subcategory"), "lo", "hi"))


def _nodes(first: Column, last: Column, levels: int) -> Column:
    """The fewest whole nodes ``(level, node)`` that make up the numbers ``first`` to ``last``."""
    def whole(level: int) -> tuple[Column, Column]:
        width = FANOUT ** level
        return F.ceil(first / width), F.floor((last + 1) / width) - 1

    def run(start: Column, end: Column) -> Column:
        return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<bigint>"))

    def at_level(nodes: Column, level: Column) -> Column:
        return F.transform(nodes, lambda n: F.struct(level.alias("level"), n.alias("node")))

    parts = []
    for level in range(levels):
        start, end = whole(level)
        above, below = whole(level + 1)
        covered = (above <= below) if level + 1 < levels else F.lit(False)
        nodes = F.when(covered, F.concat(run(start, above * FANOUT - 1), run((below + 1) * FANOUT, end))).otherwise(run(start, end))
        parts.append(at_level(nodes, F.lit(level)))
    return F.concat(*parts)


def _best(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The first ``size`` rows of each group by pledged, then id and sighting; each task sends no more than these."""
    order = Window.partitionBy(*keys).orderBy(F.desc("pledged"), "campaign_id", "scraped_at")
    return rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)


def answer_searches(searches: DataFrame, campaigns: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """For each search, its number of ``matches`` among ``campaigns`` and the ids of the ``size`` best funded.

    A search matches campaigns of its ``category`` and ``subcategory`` (NULL: any) with a goal from
    ``lo`` to ``hi``; filters that all searches share belong on ``campaigns``. Repeated records count
    and are listed each time. Returns ``submission_id``, ``matches`` and ``campaign_ids``."""
    group = ["category", "subcategory", "goal"]
    counts = campaigns.groupBy(*group).agg(F.count("*").alias("n"))
    leaders = _best(campaigns.select(*group, "pledged", "campaign_id", "scraped_at"), group, size).drop("place")
    asked = searches.withColumn("market", market_name())
    distinct = asked.select("market", "lo", "hi").distinct()
    goals = counts.select("goal").union(distinct.select("lo")).union(distinct.select("hi")).distinct()
    numbered = with_positions(goals, [SortKey("goal", False)]).select("goal", (F.col("position") - 1).alias("number"))
    total, levels = numbered.count(), 1
    while FANOUT ** levels < total:
        levels += 1
    first, last = numbered.toDF("lo", "first"), numbered.toDF("hi", "last")
    needed = (distinct.join(first, "lo").join(last, "hi")
              .select("market", "lo", "hi", F.explode(_nodes(F.col("first"), F.col("last"), levels)).alias("at"))
              .select("market", "lo", "hi", "at.*").checkpoint(eager=True))
    node = ["market", "level", "node"]

    def in_nodes(rows: DataFrame) -> DataFrame:
        """Each row in every needed node above its goal, in all markets it belongs to."""
        rows = rows.join(numbered, "goal")
        for column in ("category", "subcategory"):
            rows = rows.withColumn(column, F.explode(F.array_distinct(F.array(F.lit(None), column))))
        above = F.array(*[F.struct(F.lit(i).alias("level"), F.floor(F.col("number") / FANOUT ** i).alias("node")) for i in range(levels)])
        return (rows.withColumn("market", market_name()).withColumn("at", F.explode(above)).select("*", "at.*")
                .drop("at", "number", *group).join(needed.select(*node).distinct(), node, "left_semi"))

    search = ["market", "lo", "hi"]
    matches = (needed.join(in_nodes(counts).groupBy(*node).agg(F.sum("n").alias("n")), node)
               .groupBy(*search).agg(F.sum("n").alias("matches")))
    pages = (_best(needed.join(_best(in_nodes(leaders), node, size).drop("place"), node), search, size)
             .groupBy(*search).agg(F.sort_array(F.collect_list(F.struct("place", "campaign_id"))).alias("page")))
    return (asked.join(matches, search, "left").join(pages, search, "left")
            .select("submission_id", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.coalesce("page.campaign_id", F.array().cast("array<bigint>")).alias("campaign_ids")))
