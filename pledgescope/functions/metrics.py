"""The four campaign metrics and the change rules used by Insights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("total_campaigns", "total_pledged", "successful_campaigns", "success_rate")


def state_is(value: str, col: str = "state") -> Column:
    """Lower-cased state equals ``value``; no trimming. NULL state is never equal."""
    return F.lower(F.col(col)) == F.lit(value)


def successful() -> Column:
    return state_is("successful")


def failed() -> Column:
    return state_is("failed")


def metric_aggs(where: Column | str | None = None, prefix: str = "") -> list[Column]:
    """Campaigns, pledged (0 when there is none), successful and failed counts.

    With ``where`` the aggregates are conditional, so several periods can be
    computed in one pass with one partial aggregation per task. A SQL-text
    condition builds each aggregate in one call.
    """
    if where is None or isinstance(where, str):
        c = where or "TRUE"
        return [
            F.expr(f"count_if({c})").alias(f"{prefix}total_campaigns"),
            F.expr(f"coalesce(sum(CASE WHEN {c} THEN pledged END), 0D)").alias(f"{prefix}total_pledged"),
            F.expr(f"count_if(({c}) AND lower(state) = 'successful')").alias(f"{prefix}successful_campaigns"),
            F.expr(f"count_if(({c}) AND lower(state) = 'failed')").alias(f"{prefix}failed_campaigns"),
        ]
    cond = where
    return [
        F.count_if(cond).alias(f"{prefix}total_campaigns"),
        F.coalesce(F.sum(F.when(cond, F.col("pledged"))), F.lit(0.0)).alias(f"{prefix}total_pledged"),
        F.count_if(cond & successful()).alias(f"{prefix}successful_campaigns"),
        F.count_if(cond & failed()).alias(f"{prefix}failed_campaigns"),
    ]


def kpi_change_sql(c: str, p: str) -> str:
    """Percent change for KPI cards: 0 when both are 0, NULL for a ~0 baseline."""
    return (f"CAST(CASE WHEN {c} IS NULL OR {p} IS NULL THEN NULL WHEN {c} = 0 AND {p} = 0 THEN 0D "
            f"WHEN abs({p}) < 1e-9 THEN NULL ELSE ({c} - {p}) / {p} * 100D END AS DOUBLE)")


def trend_change_sql(c: str, p: str) -> str:
    """Percent change for trend bars: 0 when both are 0, NULL when previous is 0."""
    return (f"CAST(CASE WHEN {c} IS NULL OR {p} IS NULL THEN NULL WHEN {c} = 0 AND {p} = 0 THEN 0D "
            f"WHEN {p} = 0 THEN NULL ELSE ({c} - {p}) / {p} * 100D END AS DOUBLE)")


def decided_rate_sql(s: str, f: str) -> str:
    """successful / (successful + failed) * 100; NULL when nothing is decided."""
    return f"try_divide({s}, {s} + {f}) * 100D"


def headline_rate_sql(s: str, n: str) -> str:
    """successful / all campaigns * 100; NULL for an empty period."""
    return f"try_divide({s}, {n}) * 100D"
