"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgescope.plans.common import publish


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link to another node.

    ``links`` holds long columns ``a`` and ``b``; direction, repeats, loops and
    links with a NULL end do not matter. Returns ``node`` and ``component``,
    the smallest node that can be reached.

    Every pass first hangs the larger neighbours of a node below its smallest
    neighbour, then links all smaller neighbours of a node to the smallest, until
    each component is a star. The passes needed grow with the logarithm of the
    longest path. Each pass is written to the shared folder, so that a lost
    executor costs no earlier pass, and hubs are split by adaptive skew joins.
    """
    spark = links.sparkSession
    edges = (links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .where("a IS NOT NULL AND b IS NOT NULL AND hi != lo").distinct())
    edges = publish(spark, edges, "links", None)
    state = _state(edges)
    while state[0]:
        parents = edges.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("up"))
        hung = (edges.join(parents, "lo", "left")
                .select("hi", F.coalesce("up", "lo").alias("lo")).distinct())
        hung = publish(spark, hung, "links", None)
        roots = hung.groupBy("hi").agg(F.min("lo").alias("root"))
        sideways = (hung.join(roots, "hi").where("lo != root")
                    .select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
        edges = publish(spark, roots.select("hi", F.col("root").alias("lo")).union(sideways).distinct(),
                        "links", None)
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("lo").alias("hi"), "lo").distinct()
    return edges.union(roots).select(F.col("hi").alias("node"), F.col("lo").alias("component"))
