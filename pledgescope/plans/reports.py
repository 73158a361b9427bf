"""Report jobs: display labels of the Insights panels and cleaned explanation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgescope.operators import reports as ops
from pledgescope.plans import insights
from pledgescope.sources.tables import read_table

_WS = ops.WHITESPACE_CLASS


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


CLEAN_EXPLANATIONS_SQL = f"""
WITH a AS (SELECT *, {_strip('raw_text')} AS s FROM report_texts),
b AS (SELECT *, CASE WHEN starts_with(s, '```html') THEN {_strip('substr(s, 8)')}
                     WHEN starts_with(s, '```') THEN {_strip('substr(s, 4)')} ELSE s END AS s2 FROM a),
c AS (SELECT *, CASE WHEN ends_with(s2, '```') THEN {_strip('substr(s2, 1, length(s2) - 3)')} ELSE s2 END
             AS cleaned FROM b)
SELECT report_id, submission_id, cleaned, coalesce(starts_with(cleaned, '<'), FALSE) AS looks_html, raw_text
FROM c
"""


def kpi_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the four KPI cards (twelve months against the twelve before)."""
    return ops.kpi_report(insights.kpi_summary_job(spark, data_dir))


def trend_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the period trend bars."""
    return ops.trend_report(insights.trend_changes_job(spark, data_dir))


def top_funded_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the top-funded table."""
    return ops.top_funded_report(insights.top_funded_job(spark, data_dir))


def clean_explanations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated reports with code fences stripped and an HTML flag."""
    return ops.clean_explanations(read_table(spark, data_dir, "report_texts"))
