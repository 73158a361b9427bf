"""The stored facet catalog: value lists per facet and the taxonomy pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# List entries whose value starts with this prefix are "All ..." selectors,
# not data values.
SENTINEL_PREFIX = "All "


def not_sentinel(col: str) -> F.Column:
    return ~F.col(col).startswith(SENTINEL_PREFIX)


def catalog_values(facet_values: DataFrame, facet: str) -> DataFrame:
    """Values of one catalog list without its sentinel: one ``value`` column."""
    return (facet_values
            .filter((F.col("facet") == facet) & not_sentinel("value"))
            .select("value"))


def catalog_categories(facet_values: DataFrame) -> DataFrame:
    """Catalog category names as a one-column frame ``category``."""
    return catalog_values(facet_values, "categories").select(F.col("value").alias("category")).distinct()


def taxonomy_pairs(taxonomy: DataFrame) -> DataFrame:
    """Taxonomy rows without the sentinel category."""
    return taxonomy.filter(not_sentinel("category"))


def load_facet_catalog(facet_values: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The catalog in long form, sentinels dropped.

    ``kind='list'`` rows carry each facet list (date ranges kept whole);
    ``kind='pair'`` rows carry taxonomy pairs as ``value``=subcategory,
    ``parent``=category. Values are neither trimmed nor case-folded.
    """
    lists = (facet_values
             .filter((F.col("facet") == "date_ranges") | not_sentinel("value"))
             .select(F.lit("list").alias("kind"), "facet", "value",
                     F.lit(None).cast("string").alias("parent"),
                     F.col("position").cast("int").alias("position")))
    pairs = (taxonomy_pairs(taxonomy)
             .select(F.lit("pair").alias("kind"), F.lit("taxonomy").alias("facet"),
                     F.col("subcategory").alias("value"), F.col("category").alias("parent"),
                     F.col("position").cast("int").alias("position")))
    return lists.unionByName(pairs)
