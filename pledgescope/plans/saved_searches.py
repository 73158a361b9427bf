"""Saved Explore searches, answered in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgescope.operators.explore import ExploreRequest, apply_filters
from pledgescope.operators.saved_searches import answer_searches, searches_of_drafts
from pledgescope.plans.catalog import publish_facet_catalog, published_bounds
from pledgescope.plans.common import as_of_date, campaigns
from pledgescope.session import output_path
from pledgescope.sources.tables import read_table

SAVED_SEARCH_RESULTS_SQL = """
WITH b AS (SELECT coalesce(floor(min(pledged) FILTER (WHERE NOT isnan(pledged))), 0) AS plo,
                  coalesce(ceil(max(pledged) FILTER (WHERE NOT isnan(pledged))), 1000) AS phi,
                  coalesce(floor(min(goal) FILTER (WHERE NOT isnan(goal))), 0) AS glo,
                  coalesce(ceil(max(goal) FILTER (WHERE NOT isnan(goal))), 10000) AS ghi,
                  coalesce(floor(min(raised_pct) FILTER (WHERE NOT isnan(raised_pct))), 0) AS rlo,
                  coalesce(ceil(max(raised_pct) FILTER (WHERE NOT isnan(raised_pct))), 500) AS rhi FROM projects),
o AS (SELECT DISTINCT category, subcategory FROM taxonomy UNION
      SELECT NULL, subcategory FROM taxonomy WHERE category = 'All Categories' UNION
      SELECT NULL, value FROM facet_values WHERE facet = 'subcategories' AND NOT starts_with(value, 'All ')),
t AS (SELECT submission_id, CASE WHEN category <> '' AND NOT starts_with(category, 'All ') THEN category END AS category,
             CASE WHEN subcategory <> '' AND NOT starts_with(subcategory, 'All ') THEN subcategory END AS wanted,
             regexp_replace(funding_goal, '^\\s+|\\s+$', '', 'g') AS g FROM drafts),
d AS (SELECT t.*, o.subcategory,
             CASE WHEN regexp_full_match(g, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(g AS DOUBLE) END AS goal
      FROM t LEFT JOIN o ON o.category IS NOT DISTINCT FROM t.category AND o.subcategory = t.wanted),
q AS (SELECT submission_id, category, subcategory, least(greatest(coalesce(goal / 2, glo), glo), ghi) AS lo,
             least(greatest(coalesce(goal * 2, ghi), glo), ghi) AS hi FROM d, b),
p AS (SELECT projects.* FROM projects, b WHERE lower(state) = 'successful' AND pledged BETWEEN plo AND phi
        AND raised_pct BETWEEN rlo AND rhi AND launched_at >= TIMESTAMP '2024-04-10' AND launched_at < TIMESTAMP '2025-04-11')
SELECT submission_id, count(p.campaign_id)::BIGINT AS matches,
       coalesce(list(p.campaign_id ORDER BY p.pledged DESC, p.campaign_id, p.scraped_at)
                FILTER (WHERE p.campaign_id IS NOT NULL), [])[1:10] AS campaign_ids
FROM q LEFT JOIN p ON (q.category IS NULL OR p.category = q.category) AND (q.subcategory IS NULL OR p.subcategory = q.subcategory)
  AND p.goal BETWEEN least(lo, hi) AND hi
GROUP BY submission_id
"""


def saved_search_results_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                             catalog_root: str | None = None) -> DataFrame:
    """Matches and first page of every saved search for successful campaigns of the last twelve months.

    Each draft stands for a search of its creator: campaigns of its category and subcategory with
    a similar goal. Slider bounds come from the catalog published at ``catalog_root`` (default:
    one published now)."""
    df = campaigns(spark, data_dir)
    if catalog_root is None:
        catalog_root = output_path(spark, "catalog")
        publish_facet_catalog(spark, df, catalog_root)
    bounds = published_bounds(spark, catalog_root)
    shared = ExploreRequest(states=["Successful"], launched_months=12, as_of=as_of_date(spark, data_dir, as_of))
    searches = searches_of_drafts(read_table(spark, data_dir, "drafts"), read_table(spark, data_dir, "taxonomy"),
                                  read_table(spark, data_dir, "facet_values"), bounds["goal"])
    return answer_searches(searches, apply_filters(df, shared, bounds))
