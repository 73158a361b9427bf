"""Insights jobs: the dashboard panels over the campaign snapshot.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
(registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.functions.periods import Periods
from pledgescope.operators import insights as ops
from pledgescope.plans.common import as_of_date, campaigns, catalog, publish

# ---------------------------------------------------------------------------
# SQL building blocks (literal periods for as_of 2025-04-10)
# ---------------------------------------------------------------------------
_SUCC = "lower(state) = 'successful'"
_FAIL = "lower(state) = 'failed'"
_CUR12 = "deadline_at >= TIMESTAMP '2024-04-10' AND deadline_at < TIMESTAMP '2025-04-10'"
_PREV12 = "deadline_at >= TIMESTAMP '2023-04-10' AND deadline_at < TIMESTAMP '2024-04-10'"
_CUR6 = "deadline_at >= TIMESTAMP '2024-10-10' AND deadline_at < TIMESTAMP '2025-04-10'"
_PREV6 = "deadline_at >= TIMESTAMP '2024-04-10' AND deadline_at < TIMESTAMP '2024-10-10'"
_CATALOG = ("SELECT DISTINCT value AS category FROM facet_values "
            "WHERE facet = 'categories' AND NOT starts_with(value, 'All ')")


def _kpi_change(c: str, p: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {p} IS NULL THEN NULL WHEN {c} = 0 AND {p} = 0 THEN 0.0 "
            f"WHEN abs({p}) < 1e-9 THEN NULL ELSE ({c} - {p}) / {p} * 100 END")


def _trend_change(c: str, p: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {p} IS NULL THEN NULL WHEN {c} = 0 AND {p} = 0 THEN 0.0 "
            f"WHEN {p} = 0 THEN NULL ELSE ({c} - {p}) / {p} * 100 END")


def _rate(s: str, f: str) -> str:
    return f"CASE WHEN {s} + {f} = 0 THEN NULL ELSE {s} / ({s} + {f}) * 100 END"


def _metric_cols(cond: str = "TRUE", prefix: str = "") -> str:
    return (f"count(*) FILTER (WHERE {cond}) AS {prefix}n, "
            f"coalesce(sum(pledged) FILTER (WHERE {cond}), 0)::DOUBLE AS {prefix}p, "
            f"count(*) FILTER (WHERE ({cond}) AND {_SUCC}) AS {prefix}s, "
            f"count(*) FILTER (WHERE ({cond}) AND {_FAIL}) AS {prefix}f")


OVERALL_METRICS_SQL = f"""
SELECT n::BIGINT AS total_campaigns, p AS total_pledged,
       s::BIGINT AS successful_campaigns, f::BIGINT AS failed_campaigns
FROM (SELECT {_metric_cols()} FROM projects)
"""

GROUPED_METRICS_SQL = f"""
SELECT category, n::BIGINT AS total_campaigns, p AS total_pledged,
       s::BIGINT AS successful_campaigns, f::BIGINT AS failed_campaigns,
       {_rate('s', 'f')} AS success_rate
FROM (SELECT category, {_metric_cols()} FROM projects WHERE category IS NOT NULL GROUP BY category)
"""


def _kpi_sql(cur: str, prev: str) -> str:
    return f"""
WITH a AS (SELECT {_metric_cols(cur, 'c')}, {_metric_cols(prev, 'p')} FROM projects),
r AS (SELECT *, CASE WHEN cn = 0 THEN NULL ELSE cs / cn * 100 END AS cr,
                CASE WHEN pn = 0 THEN NULL ELSE ps / pn * 100 END AS pr FROM a)
SELECT 'total_campaigns' AS metric, cn::DOUBLE AS current, pn::DOUBLE AS previous,
       {_kpi_change('cn', 'pn')}::DOUBLE AS change FROM r
UNION ALL SELECT 'total_pledged', cp, pp, {_kpi_change('cp', 'pp')} FROM r
UNION ALL SELECT 'successful_campaigns', cs::DOUBLE, ps::DOUBLE, {_kpi_change('cs', 'ps')} FROM r
UNION ALL SELECT 'success_rate', cr, pr, cr - pr FROM r
"""


KPI_SUMMARY_SQL = _kpi_sql(_CUR12, _PREV12)

KPI_SUMMARY_ALL_TIME_SQL = f"""
WITH r AS (SELECT {_metric_cols('TRUE', 'c')} FROM projects)
SELECT 'total_campaigns' AS metric, cn::DOUBLE AS current, 0.0::DOUBLE AS previous, NULL::DOUBLE AS change FROM r
UNION ALL SELECT 'total_pledged', cp, NULL, NULL FROM r
UNION ALL SELECT 'successful_campaigns', cs::DOUBLE, 0.0, NULL FROM r
UNION ALL SELECT 'success_rate', CASE WHEN cn = 0 THEN NULL ELSE cs / cn * 100 END, NULL, NULL FROM r
"""

GOAL_DISTRIBUTION_SQL = f"""
WITH b(bin, bin_order) AS (VALUES ('<$1k', 1), ('$1k-$10k', 2), ('$10k-$100k', 3),
                                  ('$100k-$1m', 4), ('>$1m', 5)),
r AS (SELECT CASE WHEN goal < 1000 THEN 1 WHEN goal < 10000 THEN 2 WHEN goal < 100000 THEN 3
                  WHEN goal < 1000000 THEN 4 ELSE 5 END AS k
      FROM projects WHERE {_CUR12} AND goal > 0)
SELECT b.bin, b.bin_order::INT AS bin_order, count(r.k)::BIGINT AS campaigns
FROM b LEFT JOIN r ON r.k = b.bin_order GROUP BY b.bin, b.bin_order
"""


def _values_sql(rows: str) -> str:
    return f"""
WITH g AS ({rows})
SELECT * FROM (
  SELECT 'total_campaigns' AS metric, name, n::DOUBLE AS value FROM g
  UNION ALL SELECT 'total_pledged', name, p FROM g
  UNION ALL SELECT 'successful_campaigns', name, s::DOUBLE FROM g
  UNION ALL SELECT 'success_rate', name, {_rate('s', 'f')} FROM g) WHERE value IS NOT NULL
"""


TREND_VALUES_SQL = _values_sql(
    f"SELECT category AS name, {_metric_cols()} FROM projects "
    f"WHERE category IN ({_CATALOG}) GROUP BY category")

TREND_VALUES_IN_CATEGORY_SQL = _values_sql(
    f"SELECT subcategory AS name, {_metric_cols()} FROM projects WHERE category = 'Gadgets' "
    f"AND subcategory IS NOT NULL AND subcategory <> 'Gadgets' GROUP BY subcategory")


def _align_sql(keyed: str, cur: str, prev: str) -> str:
    return f"""
WITH g AS (SELECT name, {_metric_cols(cur, 'c')}, {_metric_cols(prev, 'p')}
           FROM ({keyed}) WHERE ({cur}) OR ({prev}) GROUP BY name)
SELECT name,
  CASE WHEN cn > 0 THEN cn::BIGINT END AS cur_campaigns, CASE WHEN cn > 0 THEN cp END AS cur_pledged,
  CASE WHEN cn > 0 THEN cs::BIGINT END AS cur_successful,
  CASE WHEN cn > 0 THEN {_rate('cs', 'cf')} END AS cur_success_rate,
  CASE WHEN pn > 0 THEN pn::BIGINT END AS prev_campaigns, CASE WHEN pn > 0 THEN pp END AS prev_pledged,
  CASE WHEN pn > 0 THEN ps::BIGINT END AS prev_successful,
  CASE WHEN pn > 0 THEN {_rate('ps', 'pf')} END AS prev_success_rate
FROM g
"""


def _changes_sql(align: str) -> str:
    return f"""
WITH a AS ({align}), j AS (SELECT * FROM a WHERE cur_campaigns IS NOT NULL AND prev_campaigns IS NOT NULL)
SELECT * FROM (
  SELECT 'total_campaigns' AS metric, name, {_trend_change('cur_campaigns', 'prev_campaigns')}::DOUBLE AS change FROM j
  UNION ALL SELECT 'total_pledged', name, {_trend_change('cur_pledged', 'prev_pledged')} FROM j
  UNION ALL SELECT 'successful_campaigns', name, {_trend_change('cur_successful', 'prev_successful')} FROM j
  UNION ALL SELECT 'success_rate', name, cur_success_rate - prev_success_rate FROM j
) WHERE change IS NOT NULL
"""


_BY_CATEGORY = "SELECT category AS name, * FROM projects WHERE category IS NOT NULL"
_TABLETOP_SUBS = ("SELECT subcategory AS name, * FROM projects WHERE category = 'Tabletop' "
                  "AND subcategory IS NOT NULL AND subcategory <> 'Tabletop'")

ALIGN_PERIODS_SQL = _align_sql(_BY_CATEGORY, _CUR6, _PREV6)
TREND_CHANGES_SQL = _changes_sql(_align_sql(_BY_CATEGORY, _CUR12, _PREV12))
SUBCATEGORY_TREND_CHANGES_SQL = _changes_sql(_align_sql(_TABLETOP_SUBS, _CUR6, _PREV6))

FUNDING_PER_BACKER_SQL = f"""
SELECT category AS name, sum(pledged) / sum(backer_count) AS pledged_per_backer
FROM projects
WHERE {_CUR12} AND backer_count > 0 AND pledged IS NOT NULL AND category <> ''
  AND category IN ({_CATALOG})
GROUP BY category
"""

FUNDING_PER_BACKER_IN_CATEGORY_SQL = f"""
SELECT subcategory AS name, sum(pledged) / sum(backer_count) AS pledged_per_backer
FROM projects
WHERE {_CUR12} AND backer_count > 0 AND pledged IS NOT NULL AND category = 'Tabletop'
  AND subcategory IS NOT NULL AND subcategory <> '' AND subcategory <> 'Tabletop'
GROUP BY subcategory
"""

TOP_LOCATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY campaigns DESC, location)::INT AS rank, location, campaigns
FROM (SELECT country AS location, count(*)::BIGINT AS campaigns FROM projects
      WHERE {_CUR12} AND country IS NOT NULL AND country <> '' GROUP BY country)
QUALIFY rank <= 5
"""


def _top_funded_sql(where: str, group: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY pledged DESC, campaign_id, scraped_at)::INT AS rank,
       campaign_id, project_name, creator, pledged, {group} AS group_name, country, link
FROM projects WHERE pledged IS NOT NULL AND {where}
QUALIFY rank <= 5
"""


_LAST_MONTH = ("((launched_at >= TIMESTAMP '2025-03-10' AND launched_at < TIMESTAMP '2025-04-10') OR "
               "(deadline_at >= TIMESTAMP '2025-03-10' AND deadline_at < TIMESTAMP '2025-04-10'))")
_LAST_6_MONTHS = ("((launched_at >= TIMESTAMP '2024-10-10' AND launched_at < TIMESTAMP '2025-04-10') OR "
                  "(deadline_at >= TIMESTAMP '2024-10-10' AND deadline_at < TIMESTAMP '2025-04-10'))")
TOP_FUNDED_SQL = _top_funded_sql(_LAST_MONTH, "category")
TOP_FUNDED_IN_CATEGORY_SQL = _top_funded_sql(f"category = 'Stagecraft' AND {_LAST_6_MONTHS}", "subcategory")

RANK_TREND_VALUES_SQL = f"""
WITH v AS ({TREND_VALUES_SQL})
SELECT * FROM (
  SELECT 'top' AS direction, metric,
         row_number() OVER (PARTITION BY metric ORDER BY value DESC, name)::INT AS rank, name, value FROM v
  UNION ALL
  SELECT 'bottom', metric, row_number() OVER (PARTITION BY metric ORDER BY value ASC, name)::INT, name, value
  FROM v) WHERE rank <= 5
"""

RANK_TREND_CHANGES_SQL = f"""
WITH v AS ({TREND_CHANGES_SQL})
SELECT * FROM (
  SELECT 'growth' AS direction, metric,
         row_number() OVER (PARTITION BY metric ORDER BY change DESC, name)::INT AS rank, name, change
  FROM v WHERE change > 0
  UNION ALL
  SELECT 'decline', metric, row_number() OVER (PARTITION BY metric ORDER BY change ASC, name)::INT, name, change
  FROM v WHERE change < 0) WHERE rank <= 5
"""

TAG_PERIODS_SQL = f"""
SELECT campaign_id, deadline_at, CASE WHEN {_CUR12} THEN 'current' ELSE 'previous' END AS period
FROM projects WHERE ({_CUR12}) OR ({_PREV12})
"""

STARTED_OR_ENDED_WITHIN_SQL = f"SELECT campaign_id, launched_at, deadline_at FROM projects WHERE {_LAST_MONTH}"

KNOWN_CATEGORIES_SQL = f"SELECT campaign_id, category FROM projects WHERE category IN ({_CATALOG})"


def _kpi_grid_sql() -> str:
    periods = {1: ("2025-03-10", "2025-02-10"), 6: ("2024-10-10", "2024-04-10"),
               12: ("2024-04-10", "2023-04-10")}
    blocks = []
    for m, (cs, ps) in periods.items():
        cur = f"deadline_at >= TIMESTAMP '{cs}' AND deadline_at < TIMESTAMP '2025-04-10'"
        prev = f"deadline_at >= TIMESTAMP '{ps}' AND deadline_at < TIMESTAMP '{cs}'"
        blocks.append(f"""
SELECT selection, {m} AS months, {_metric_cols(cur, 'c')}, {_metric_cols(prev, 'p')}
FROM sel LEFT JOIN projects ON sel.category IS NULL OR projects.category = sel.category
GROUP BY selection""")
    periodic = " UNION ALL ".join(blocks)
    return f"""
WITH sel AS (SELECT 'ALL' AS selection, NULL::VARCHAR AS category
             UNION ALL SELECT category AS selection, category FROM ({_CATALOG})),
a AS ({periodic}),
r AS (SELECT *, CASE WHEN cn = 0 THEN NULL ELSE cs / cn * 100 END AS cr,
                CASE WHEN pn = 0 THEN NULL ELSE ps / pn * 100 END AS pr FROM a),
t AS (SELECT selection, {_metric_cols('projects.campaign_id IS NOT NULL', 'c')}
      FROM sel LEFT JOIN projects ON sel.category IS NULL OR projects.category = sel.category
      GROUP BY selection)
SELECT selection, months::INT AS months, 'total_campaigns' AS metric, cn::DOUBLE AS current,
       pn::DOUBLE AS previous, {_kpi_change('cn', 'pn')}::DOUBLE AS change FROM r
UNION ALL SELECT selection, months, 'total_pledged', cp, pp, {_kpi_change('cp', 'pp')} FROM r
UNION ALL SELECT selection, months, 'successful_campaigns', cs, ps, {_kpi_change('cs', 'ps')} FROM r
UNION ALL SELECT selection, months, 'success_rate', cr, pr, cr - pr FROM r
UNION ALL SELECT selection, 0, 'total_campaigns', cn, 0.0, NULL FROM t
UNION ALL SELECT selection, 0, 'total_pledged', cp, NULL, NULL FROM t
UNION ALL SELECT selection, 0, 'successful_campaigns', cs, 0.0, NULL FROM t
UNION ALL SELECT selection, 0, 'success_rate', CASE WHEN cn = 0 THEN NULL ELSE cs / cn * 100 END, NULL, NULL FROM t
"""


KPI_GRID_SQL = _kpi_grid_sql()


# ---------------------------------------------------------------------------
# Jobs. Without ``as_of`` their periods end at the date in the snapshot's file name.
# ---------------------------------------------------------------------------
def _periods(spark: SparkSession, data_dir: str, as_of: str | None, months: int | None) -> Periods:
    return Periods.of(as_of_date(spark, data_dir, as_of), months)


def overall_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals over the whole snapshot."""
    return ops.overall_metrics(campaigns(spark, data_dir))


def grouped_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metrics per category over all time."""
    return ops.grouped_metrics(campaigns(spark, data_dir), "category")


def kpi_summary_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int = 12) -> DataFrame:
    """KPI cards: the last ``months`` against the ``months`` before."""
    return ops.kpi_summary(campaigns(spark, data_dir), _periods(spark, data_dir, as_of, months))


def kpi_summary_all_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI cards in all-time mode (no comparison period)."""
    return ops.kpi_summary(campaigns(spark, data_dir), _periods(spark, data_dir, None, None))


def goal_distribution_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int = 12) -> DataFrame:
    """Goal histogram of campaigns ending in the current period."""
    return ops.goal_distribution(campaigns(spark, data_dir), _periods(spark, data_dir, as_of, months))


def trend_values_job(spark: SparkSession, data_dir: str, categories=None) -> DataFrame:
    """All-time trend panel over catalog categories (or a chosen category's subcategories)."""
    return ops.trend_values(campaigns(spark, data_dir), categories, catalog(spark, data_dir))


def trend_values_in_category_job(spark: SparkSession, data_dir: str, category: str = "Gadgets") -> DataFrame:
    """All-time trend panel drilled into one category."""
    return ops.trend_values(campaigns(spark, data_dir), [category], catalog(spark, data_dir))


def trend_changes_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int = 12,
                      categories=None) -> DataFrame:
    """Period trend panel: change per category and metric."""
    return ops.trend_changes(campaigns(spark, data_dir), _periods(spark, data_dir, as_of, months), categories)


def subcategory_trend_changes_job(spark: SparkSession, data_dir: str, category: str = "Tabletop",
                                  as_of: str | None = None, months: int = 6) -> DataFrame:
    """Period trend panel drilled into one category."""
    return ops.trend_changes(campaigns(spark, data_dir), _periods(spark, data_dir, as_of, months), [category])


def align_periods_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int = 6) -> DataFrame:
    """Current and previous metrics per category side by side."""
    return ops.align_periods(campaigns(spark, data_dir), _periods(spark, data_dir, as_of, months))


def funding_per_backer_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int = 12) -> DataFrame:
    """Pledged per backer for catalog categories, current period."""
    return ops.funding_per_backer(campaigns(spark, data_dir), _periods(spark, data_dir, as_of, months), None,
                                  catalog(spark, data_dir))


def funding_per_backer_in_category_job(spark: SparkSession, data_dir: str, category: str = "Tabletop",
                                       as_of: str | None = None, months: int = 12) -> DataFrame:
    """Pledged per backer for the subcategories of one chosen category."""
    return ops.funding_per_backer(campaigns(spark, data_dir), _periods(spark, data_dir, as_of, months), [category])


def top_locations_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int = 12) -> DataFrame:
    """Five countries with most campaigns ending in the current period."""
    return ops.top_locations(campaigns(spark, data_dir), _periods(spark, data_dir, as_of, months))


def top_funded_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int = 1) -> DataFrame:
    """Five best-funded campaigns that started or ended in the period."""
    return ops.top_funded(campaigns(spark, data_dir), as_of_date(spark, data_dir, as_of), months)


def top_funded_in_category_job(spark: SparkSession, data_dir: str, category: str = "Stagecraft",
                               as_of: str | None = None, months: int = 6) -> DataFrame:
    """Five best-funded campaigns of one category, grouped by subcategory."""
    return ops.top_funded(campaigns(spark, data_dir), as_of_date(spark, data_dir, as_of), months, [category])


def rank_trend_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom five categories per metric of the all-time trends."""
    return ops.rank_trend_values(trend_values_job(spark, data_dir))


def rank_trend_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth and decline leaders per metric of the twelve-month trends."""
    return ops.rank_trend_changes(trend_changes_job(spark, data_dir))


def tag_periods_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int = 12) -> DataFrame:
    """Campaigns ending in the current or previous period, tagged."""
    return ops.tag_periods(campaigns(spark, data_dir), _periods(spark, data_dir, as_of, months)).select(
        "campaign_id", "deadline_at", "period")


def started_or_ended_within_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int = 1) -> DataFrame:
    """Row set of the top-funded panel: started or ended in the period."""
    from pledgescope.functions.periods import started_or_ended_window
    return (campaigns(spark, data_dir).filter(started_or_ended_window(as_of_date(spark, data_dir, as_of), months))
            .select("campaign_id", "launched_at", "deadline_at"))


def known_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns whose category is in the catalog."""
    return ops.known_categories(campaigns(spark, data_dir), catalog(spark, data_dir)).select(
        "campaign_id", "category")


def kpi_grid_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months=(1, 6, 12),
                 out_dir: str | None = None) -> DataFrame:
    """KPI cards for every selection (all, or one catalog category) and period, written as a table."""
    grid = ops.kpi_grid(campaigns(spark, data_dir), catalog(spark, data_dir), as_of_date(spark, data_dir, as_of), months)
    return publish(spark, grid, "kpi_grid", out_dir)


def insights_bundle_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int | None = 12,
                        categories=None) -> DataFrame:
    """One Insights request: all six panels in one long table (see ``operators.insights.insights_bundle``)."""
    return ops.insights_bundle(campaigns(spark, data_dir), catalog(spark, data_dir), as_of_date(spark, data_dir, as_of), months, categories)
