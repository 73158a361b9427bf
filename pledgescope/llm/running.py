"""Running totals over groups that may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, by: str, order: list[str], value: str, into: str,
                  slices: int = 1024) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same ``by`` that come before.

    Rows of a group run in order of the hash of ``order``, then of ``order``
    itself. The hash cuts every group into ``slices`` ranges that are summed
    apart; their totals (at most ``slices`` a group) give each range its start, so
    that no task sorts a whole group. ``by`` must not be NULL.
    """
    spread = F.xxhash64(*order)
    cut = rows.withColumn("order_hash", spread).withColumn(
        "slice", F.shiftrightunsigned("order_hash", 32) % slices)
    starts = (cut.groupBy(by, "slice").agg(F.sum(value).alias("slice_total"))
              .withColumn("slice_start", F.coalesce(
                  F.sum("slice_total").over(Window.partitionBy(by).orderBy("slice")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("slice_total"))
    inside = (Window.partitionBy(by, "slice").orderBy("order_hash", *order, value)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.withColumn("earlier", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, [by, "slice"])
            .withColumn(into, F.col("slice_start") + F.col("earlier"))
            .drop("slice", "order_hash", "earlier", "slice_start"))
