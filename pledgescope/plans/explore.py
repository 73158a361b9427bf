"""Explore jobs: the campaign table's search, filters, sorting and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.operators import explore as ops
from pledgescope.plans.catalog import publish_facet_catalog, published_bounds
from pledgescope.plans.common import as_of_date, campaigns, write_table
from pledgescope.session import output_path
from pledgescope.sources.snapshot import CAMPAIGN_COLUMNS, conform_campaigns
from pledgescope.sources.tables import read_table

# Slider bounds of the published catalog: (lo, hi) per measure.
CATALOG_BOUNDS = {"pledged": (0.0, 41754153.0), "goal": (1.0, 150289382.0), "raised": (0.0, 15531966.0)}

_SEARCH = ("(regexp_matches(project_name, '{p}', 'i') OR regexp_matches(creator, '{p}', 'i') "
           "OR regexp_matches(category, '{p}', 'i') OR regexp_matches(subcategory, '{p}', 'i'))")

LOAD_SNAPSHOT_SQL = f"SELECT {', '.join(CAMPAIGN_COLUMNS)} FROM projects"

SEARCH_CAMPAIGNS_SQL = f"""
SELECT campaign_id, project_name FROM projects WHERE coalesce({_SEARCH.format(p='café|DRAGON')}, FALSE)
"""

FILTER_CAMPAIGNS_SQL = """
SELECT campaign_id, category, subcategory, country, state, pledged, goal, raised_pct FROM projects
WHERE category IN ('Tabletop', 'Gadgets') AND subcategory IN ('Dice', 'Drones', 'Miniatures', 'Tabletop')
  AND country IN ('Arvenia', 'Côte Sarelle') AND lower(state) IN ('successful', 'live')
  AND pledged BETWEEN 1000 AND 50000 AND goal BETWEEN 500 AND 20000 AND raised_pct BETWEEN 100 AND 400
"""

LAUNCHED_WITHIN_SQL = """
SELECT campaign_id, launched_at FROM projects
WHERE launched_at >= TIMESTAMP '2024-10-10' AND launched_at < TIMESTAMP '2025-04-11'
"""

COUNT_MATCHES_SQL = f"""
SELECT count(*)::BIGINT AS rows, greatest(1, ceil(count(*) / 10.0))::BIGINT AS pages FROM projects
WHERE coalesce({_SEARCH.format(p='lantern')}, FALSE) AND lower(state) = 'successful'
  AND launched_at >= TIMESTAMP '2024-04-10' AND launched_at < TIMESTAMP '2025-04-11'
"""

EXPLORE_PAGE_SQL = """
WITH r AS (SELECT * FROM projects WHERE category = 'Tabletop' AND lower(state) = 'successful'
           AND pledged BETWEEN 0 AND 41754153 AND goal BETWEEN 2000 AND 2000000
           AND raised_pct BETWEEN 0 AND 15531966),
n AS (SELECT least(3, greatest(1, ceil(count(*) / 10.0)))::BIGINT AS page FROM r),
o AS (SELECT row_number() OVER (ORDER BY pledged DESC NULLS LAST, campaign_id, scraped_at) AS position, *
      FROM r)
SELECT position::BIGINT AS position, campaign_id, project_name, pledged FROM o, n
WHERE position > (page - 1) * 10 AND position <= page * 10
"""

PAGINATE_LAST_PAGE_SQL = """
WITH r AS (SELECT * FROM projects WHERE lower(state) = 'failed'),
n AS (SELECT least(999999, greatest(1, ceil(count(*) / 10.0)))::BIGINT AS page FROM r),
o AS (SELECT row_number() OVER (ORDER BY launched_at ASC NULLS LAST, campaign_id, scraped_at) AS position, *
      FROM r)
SELECT position::BIGINT AS position, campaign_id, launched_at FROM o, n
WHERE position > (page - 1) * 10 AND position <= page * 10
"""


def _first_page(name: str, column: str, direction: str) -> str:
    return (f"SELECT '{name}' AS sort_order, row_number() OVER (ORDER BY {column} {direction} NULLS LAST, "
            f"campaign_id, scraped_at)::INT AS position, campaign_id FROM projects QUALIFY position <= 10")


EXPLORE_ALL_SORTS_SQL = " UNION ALL ".join(
    f"({_first_page(n, c, 'DESC' if d else 'ASC')})" for n, (c, d) in ops.SORT_ORDERS.items())

SORT_CAMPAIGNS_SQL = """
SELECT row_number() OVER (ORDER BY launched_at DESC NULLS LAST, campaign_id, scraped_at)::BIGINT AS position,
       campaign_id, launched_at, scraped_at FROM projects
"""

LISTING_REPORT_SQL = """
SELECT campaign_id, coalesce(project_name, 'N/A') AS name_text,
  CASE WHEN pledged IS NULL THEN 'N/A' ELSE '$' || format('{:,}', trunc(pledged)::BIGINT) END AS pledged_text,
  coalesce(strftime(launched_at, '%Y-%m-%d'), 'N/A') AS launched_text,
  coalesce(strftime(deadline_at, '%Y-%m-%d'), 'N/A') AS deadline_text,
  CASE WHEN popularity IS NULL THEN 'N/A' ELSE printf('%.6f', popularity) END AS popularity_text,
  CASE WHEN link IS NULL OR link = '' THEN '#' WHEN length(link) >= 60 THEN substr(link, 1, 57) || '...'
       ELSE link END AS link_text,
  coalesce(replace(lower(state), ' ', '-'), 'unknown') AS state_slug
FROM projects
"""


_IN_BOUNDS = " AND ".join(
    f"{c} BETWEEN {lo} AND {hi}" for c, lo, hi in (
        ("goal", "least(greatest(2000, glo), ghi)", "ghi"), ("pledged", "plo", "phi"), ("raised_pct", "rlo", "rhi")))

EXPLORE_FACET_COUNTS_SQL = f"""
WITH v AS (SELECT *, NOT isnan(pledged) AS okp, NOT isnan(goal) AS okg, NOT isnan(raised_pct) AS okr FROM projects),
b AS (SELECT coalesce(floor(min(pledged) FILTER (WHERE okp)), 0) AS plo, coalesce(ceil(max(pledged) FILTER (WHERE okp)), 1000) AS phi,
             coalesce(floor(min(goal) FILTER (WHERE okg)), 0) AS glo, coalesce(ceil(max(goal) FILTER (WHERE okg)), 10000) AS ghi,
             coalesce(floor(min(raised_pct) FILTER (WHERE okr)), 0) AS rlo, coalesce(ceil(max(raised_pct) FILTER (WHERE okr)), 500) AS rhi
      FROM v),
r AS (SELECT category, subcategory, country, lower(state) AS state, coalesce(category IN ('Tabletop', 'Gadgets'), FALSE) AS incat,
             coalesce(lower(state) = 'successful', FALSE) AS instate FROM v, b WHERE {_IN_BOUNDS}),
c AS (SELECT 'categories' AS facet, category AS option FROM r WHERE instate
      UNION ALL SELECT 'subcategories', subcategory FROM r WHERE incat AND instate
      UNION ALL SELECT 'countries', country FROM r WHERE incat AND instate
      UNION ALL SELECT 'states', state FROM r WHERE incat)
SELECT f.facet, f.value, count(c.option)::BIGINT AS campaigns
FROM facet_values f LEFT JOIN c ON c.facet = f.facet
  AND c.option = CASE WHEN f.facet = 'states' THEN lower(f.value) ELSE f.value END
WHERE f.facet IN ('categories', 'subcategories', 'countries', 'states') AND NOT starts_with(f.value, 'All ')
GROUP BY f.facet, f.value
"""

EXPORT_PAGES_SQL = f"""
SELECT ((position - 1) // 10 + 1)::BIGINT AS page, min(position) AS first_position, max(position) AS last_position,
       list(campaign_id ORDER BY position) AS campaign_ids
FROM ({SORT_CAMPAIGNS_SQL}) GROUP BY page
"""


def load_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot checked and projected to the campaign columns."""
    return conform_campaigns(read_table(spark, data_dir, "projects"))


def search_campaigns_job(spark: SparkSession, data_dir: str, pattern: str = "  café|DRAGON  ") -> DataFrame:
    """Explore's search box: regex over name, creator, category and subcategory."""
    return ops.search(campaigns(spark, data_dir), pattern).select("campaign_id", "project_name")


def filter_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facet and range filters applied together (a typical Explore selection)."""
    req = ops.ExploreRequest(categories=["Tabletop", "Gadgets"],
                             subcategories=["Dice", "Drones", "Miniatures", "Tabletop"],
                             countries=["Arvenia", "Côte Sarelle"], states=["Successful", "Live"],
                             pledged=(1000, 50000), goal=(500, 20000), raised=(100, 400))
    req = ops.within_categories(req, read_table(spark, data_dir, "taxonomy"))
    return ops.apply_filters(campaigns(spark, data_dir), req).select(
        "campaign_id", "category", "subcategory", "country", "state", "pledged", "goal", "raised_pct")


def launched_within_job(spark: SparkSession, data_dir: str, as_of: str | None = None, months: int = 6) -> DataFrame:
    """Explore's period filter by start date, the snapshot day included."""
    req = ops.ExploreRequest(launched_months=months, as_of=as_of_date(spark, data_dir, as_of))
    return ops.apply_filters(campaigns(spark, data_dir), req).select("campaign_id", "launched_at")


def count_matches_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rows and ten-row pages matched by an Explore request."""
    req = ops.ExploreRequest(search="lantern", states=["successful"], launched_months=12, as_of=as_of_date(spark, data_dir, as_of))
    return ops.count_matches(ops.apply_filters(campaigns(spark, data_dir), req))


def explore_page_job(spark: SparkSession, data_dir: str, page: int = 3) -> DataFrame:
    """One Explore request end to end: clamp to catalog bounds, filter, sort by
    funds raised, return one page with positions."""
    req = ops.ExploreRequest(categories=["Tabletop"], states=["successful"],
                             pledged=(-5, 1e12), goal=(2000, 2000000), raised=None,
                             sort="mostfunded", page=page)
    df = ops.apply_filters(campaigns(spark, data_dir), req, bounds=CATALOG_BOUNDS)
    out = ops.paginate(df, ops.sort_keys(df, req.sort), req.page, req.page_size)
    return out.select("position", "campaign_id", "project_name", "pledged")


def paginate_last_page_job(spark: SparkSession, data_dir: str, page: int = 999999) -> DataFrame:
    """Paging past the end returns the last page (failed campaigns, oldest first)."""
    df = ops.filter_in(campaigns(spark, data_dir), "state", ["failed"], lower=True)
    return ops.paginate(df, ops.sort_keys(df, "oldest"), page).select("position", "campaign_id", "launched_at")


def explore_all_sorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page under each of the six sort orders, unfiltered."""
    return ops.first_page_all_sorts(campaigns(spark, data_dir))


def _files_of(listing: str) -> str:
    return listing.rstrip("/") + "_files"


def write_listing(spark: SparkSession, data_dir: str, order: str = "newest", out_dir: str | None = None) -> str:
    """Write the whole snapshot in one Explore order, and beside it the positions that
    each file holds. Returns the listing's path."""
    df = campaigns(spark, data_dir).select("campaign_id", "launched_at", "scraped_at", "popularity",
                                           "pledged", "backer_count", "deadline_at")
    ranked = ops.with_positions(df, ops.sort_keys(df, order))
    path = output_path(spark, f"listing_{order}", out_dir)
    listing = write_table(ranked.select("position", "campaign_id", "launched_at", "scraped_at").sortWithinPartitions("position"), path)
    write_table(ops.file_ranges(listing).coalesce(1), _files_of(path))
    return path


def read_listing(spark: SparkSession, listing: str, first: int = 1, last: int | None = None) -> DataFrame:
    """Rows at positions ``first`` to ``last`` of a written listing, from the files that hold them."""
    ranges = spark.read.parquet(_files_of(listing)).filter(F.col("last") >= first)
    if last is not None:
        ranges = ranges.filter(F.col("first") <= last)
    # One name for each file of the listing at most.
    files = [r.file for r in ranges.select("file").collect()]
    whole = spark.read.parquet(listing)
    rows = (spark.read.schema(whole.schema).parquet(*files) if files else whole.limit(0)).filter(F.col("position") >= first)
    return rows if last is None else rows.filter(F.col("position") <= last)


def sort_campaigns_job(spark: SparkSession, data_dir: str, order: str = "newest",
                       out_dir: str | None = None) -> DataFrame:
    """The whole snapshot in one Explore order with a ``position`` column,
    written as a table for deep paging and export."""
    return spark.read.parquet(write_listing(spark, data_dir, order, out_dir))


def listing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display strings of every snapshot row."""
    return ops.listing_report(campaigns(spark, data_dir))


def facet_counts_job(spark: SparkSession, data_dir: str, catalog_root: str | None = None) -> DataFrame:
    """Matches behind every filter option of an Explore request, with slider bounds
    from the catalog published at ``catalog_root`` (default: one published now)."""
    df = campaigns(spark, data_dir)
    if catalog_root is None:
        catalog_root = output_path(spark, "catalog")
        publish_facet_catalog(spark, df, catalog_root)
    req = ops.ExploreRequest(categories=["Tabletop", "Gadgets"], states=["Successful"], goal=(2000, 1e12))
    return ops.facet_counts(df, read_table(spark, data_dir, "facet_values"), req, published_bounds(spark, catalog_root))


def export_pages_job(spark: SparkSession, data_dir: str, first: int = 1, last: int | None = None,
                     listing: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Pages of the written listing at the path ``listing`` (default: a 'newest' one written now)
    between two positions."""
    return ops.pages_of(read_listing(spark, listing or write_listing(spark, data_dir, out_dir=out_dir), first, last))
