"""Catalog jobs: rebuild the filter catalog from the snapshot, publish it
atomically, and read the stored lists."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.operators import catalog as ops
from pledgescope.plans.common import campaigns, publish, write_table
from pledgescope.session import output_path
from pledgescope.sources.catalog import load_facet_catalog
from pledgescope.sources.facet_file import DEFAULT_BOUNDS, read_facet_file
from pledgescope.sources.tables import exists, file_system, read_table

FACET_VALUES_FROM_DATA_SQL = """
WITH v AS (SELECT DISTINCT 'category' AS facet, category AS value FROM projects WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'subcategory', subcategory FROM projects WHERE subcategory IS NOT NULL
  UNION SELECT DISTINCT 'country', country FROM projects WHERE country IS NOT NULL
  UNION SELECT DISTINCT 'state', state FROM projects WHERE state IS NOT NULL)
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value)::INT AS position FROM v
"""

BUILD_TAXONOMY_SQL = """
SELECT category, coalesce(list_sort(list_distinct(list(subcategory) FILTER (WHERE subcategory IS NOT NULL))),
                          []::VARCHAR[]) AS subcategories,
       coalesce(len(list_distinct(list(subcategory) FILTER (WHERE subcategory IS NOT NULL))), 0)::INT AS pairs
FROM projects WHERE category IS NOT NULL GROUP BY category
"""

_BOUNDS = """
SELECT '{n}' AS measure, floor(min({c}) FILTER (WHERE NOT isnan({c})))::DOUBLE AS lo,
       ceil(max({c}) FILTER (WHERE NOT isnan({c})))::DOUBLE AS hi FROM projects"""
RANGE_BOUNDS_SQL = " UNION ALL ".join(_BOUNDS.format(n=n, c=c) for n, c in ops.BOUND_MEASURES.items())

PUBLISH_FACET_CATALOG_SQL = f"""
SELECT 'value' AS kind, facet, value, NULL::VARCHAR AS parent, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi
FROM ({FACET_VALUES_FROM_DATA_SQL})
UNION ALL
SELECT DISTINCT 'pair', 'taxonomy', subcategory, category, NULL, NULL FROM projects
WHERE category IS NOT NULL AND subcategory IS NOT NULL
UNION ALL
SELECT 'bound', 'bounds', measure, NULL, lo, hi FROM ({RANGE_BOUNDS_SQL})
"""

LOAD_FACET_CATALOG_SQL = """
SELECT 'list' AS kind, facet, value, NULL::VARCHAR AS parent, position::INT AS position FROM facet_values
WHERE facet = 'date_ranges' OR NOT starts_with(value, 'All ')
UNION ALL
SELECT 'pair', 'taxonomy', subcategory, category, position::INT FROM taxonomy WHERE NOT starts_with(category, 'All ')
"""

SUBCATEGORIES_FOR_SQL = """
SELECT subcategory, row_number() OVER (ORDER BY subcategory)::INT AS position
FROM (SELECT DISTINCT subcategory FROM taxonomy
      WHERE NOT starts_with(category, 'All ') AND category IN ('Stagecraft', 'Motion'))
"""

RESOLVE_PARENT_CATEGORY_SQL = """
SELECT subcategory, arg_max(category, position) AS parent, count(DISTINCT category)::INT AS parents
FROM taxonomy WHERE NOT starts_with(category, 'All ') GROUP BY subcategory
"""

RECONCILE_SUBCATEGORIES_SQL = """
WITH listed AS (SELECT DISTINCT value AS subcategory FROM facet_values
                WHERE facet = 'subcategories' AND NOT starts_with(value, 'All ')),
mapped AS (SELECT DISTINCT subcategory FROM taxonomy WHERE category = 'All Categories')
SELECT subcategory, bool_or(l) AND NOT bool_or(m) AS added FROM (
  SELECT subcategory, TRUE AS l, FALSE AS m FROM listed UNION ALL SELECT subcategory, FALSE, TRUE FROM mapped)
GROUP BY subcategory
"""

SELECTABLE_SUBCATEGORIES_SQL = """
SELECT DISTINCT category, subcategory FROM taxonomy
WHERE NOT starts_with(category, 'All ') AND subcategory <> category
"""


def facet_values_from_data_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dropdown lists found in the snapshot, written as a table."""
    return publish(spark, ops.facet_values_from_data(campaigns(spark, data_dir)), "facet_values", out_dir)


def build_taxonomy_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Category to subcategory map found in the snapshot, written as a table."""
    return publish(spark, ops.build_taxonomy(campaigns(spark, data_dir)), "taxonomy", out_dir)


def range_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slider bounds for pledged, goal and percent raised."""
    return ops.range_bounds(campaigns(spark, data_dir))


# ---------------------------------------------------------------------------
# Publishing: three tables that replace the previous catalog together
# ---------------------------------------------------------------------------
_PARTS = ("values", "pairs", "bounds")
_MARKER = "_committed"


def latest_catalog_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed catalog version under ``root``, or None."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return None
    versions = sorted(str(s.getPath().getName()) for s in fs.listStatus(p)
                      if s.isDirectory() and str(s.getPath().getName()).startswith("v-"))
    for name in reversed(versions):
        if exists(spark, f"{root.rstrip('/')}/{name}/{_MARKER}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def read_published_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The committed catalog in long form; readers never see a partial publish."""
    version = latest_catalog_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed catalog below {root}")
    parts = {p: spark.read.parquet(f"{version}/{p}") for p in _PARTS}
    return ops.catalog_long_form(parts["values"], parts["pairs"], parts["bounds"])


def published_bounds(spark: SparkSession, root: str) -> dict[str, tuple[float, float]]:
    """Slider bounds ``(lo, hi)`` per measure from the committed catalog."""
    rows = read_published_catalog(spark, root).filter("kind = 'bound' AND lo IS NOT NULL AND hi IS NOT NULL").collect()
    return {**DEFAULT_BOUNDS, **{r["value"]: (r.lo, r.hi) for r in rows}}


def publish_facet_catalog(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Publish the catalog found in the snapshot ``df``."""
    return publish_catalog(spark, root, ops.facet_values_from_data(df), ops.taxonomy_from_data(df), ops.range_bounds(df))


def publish_catalog(spark: SparkSession, root: str, values: DataFrame, pairs: DataFrame, bounds: DataFrame) -> str:
    """Write facet values, taxonomy pairs and bounds into a new version folder;
    the version becomes current only when a commit marker is written after all
    three parts, so a failed run leaves the previous catalog in force."""
    version = f"{root.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    for name, part in zip(_PARTS, (values, pairs, bounds)):
        write_table(part, f"{version}/{name}")
    spark.createDataFrame([(version, int(time.time()))], "version string, committed_at long") \
        .coalesce(1).write.mode("overwrite").json(f"{version}/{_MARKER}")
    return version


def load_facet_file_job(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Publish the catalog of the JSON filter file at ``path`` and return its rows."""
    rows = read_facet_file(spark, path)
    publish_catalog(spark, output_path(spark, "catalog", out_dir),
                    rows.filter("kind = 'list'").select("facet", "value", "position"),
                    rows.filter("kind = 'pair'").select(F.col("parent").alias("category"), F.col("value").alias("subcategory"), "position"),
                    rows.filter("kind = 'bound'").select(F.col("value").alias("measure"), "lo", "hi"))
    return rows


def publish_facet_catalog_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole catalog from the snapshot, publish it, return it in long form."""
    root = output_path(spark, "catalog", out_dir)
    publish_facet_catalog(spark, campaigns(spark, data_dir), root)
    return read_published_catalog(spark, root)


def load_facet_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored catalog lists and taxonomy pairs, sentinels dropped."""
    return load_facet_catalog(read_table(spark, data_dir, "facet_values"), read_table(spark, data_dir, "taxonomy"))


def subcategories_for_job(spark: SparkSession, data_dir: str, categories=("Stagecraft", "Motion")) -> DataFrame:
    """Subcategory choices offered once categories are chosen."""
    return ops.subcategories_for(read_table(spark, data_dir, "taxonomy"), categories)


def resolve_parent_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parent category per subcategory name."""
    return ops.resolve_parent_category(read_table(spark, data_dir, "taxonomy"))


def reconcile_subcategories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat subcategory list against the taxonomy's all-categories entry."""
    return ops.reconcile_subcategories(read_table(spark, data_dir, "facet_values"),
                                       read_table(spark, data_dir, "taxonomy"))


def selectable_subcategories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and subcategory pairs a draft may choose."""
    return ops.selectable_subcategories(read_table(spark, data_dir, "taxonomy"))


CATALOG_DRIFT_REPORT_SQL = """
WITH seen AS (
  SELECT facet, value, count(*) AS campaigns FROM (
    SELECT 'category' AS facet, category AS value FROM projects UNION ALL
    SELECT 'subcategory', subcategory FROM projects UNION ALL
    SELECT 'country', country FROM projects UNION ALL
    SELECT 'state', state FROM projects) WHERE value IS NOT NULL GROUP BY facet, value),
listed AS (
  SELECT DISTINCT CASE facet WHEN 'categories' THEN 'category' WHEN 'subcategories' THEN 'subcategory'
                             WHEN 'countries' THEN 'country' ELSE 'state' END AS facet, value
  FROM facet_values
  WHERE facet IN ('categories', 'subcategories', 'countries', 'states') AND NOT starts_with(value, 'All '))
SELECT coalesce(s.facet, l.facet) AS facet, coalesce(s.value, l.value) AS value, s.value IS NOT NULL AS in_data,
       l.value IS NOT NULL AS in_catalog, coalesce(s.campaigns, 0)::BIGINT AS campaigns
FROM seen s FULL OUTER JOIN listed l ON s.facet = l.facet AND s.value = l.value
WHERE (s.value IS NOT NULL) <> (l.value IS NOT NULL)
"""


def catalog_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facet values seen in the snapshot but not in the stored catalog, and the reverse."""
    return ops.catalog_drift(campaigns(spark, data_dir), read_table(spark, data_dir, "facet_values"))
