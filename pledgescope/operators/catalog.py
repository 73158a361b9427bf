"""Facet catalog: value lists, taxonomy and slider bounds, from data or storage.

The facets are low-cardinality columns, so every operator here reduces the
snapshot with a partial aggregation (``distinct``/``collect_set``/``min``/
``max``) before any shuffle; skewed values cost one partial row per task.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgescope.sources.catalog import catalog_values, not_sentinel, taxonomy_pairs

# Facet name -> campaign column.
FACETS = {"category": "category", "subcategory": "subcategory", "country": "country", "state": "state"}
# Bound name -> campaign column.
BOUND_MEASURES = {"pledged": "pledged", "goal": "goal", "raised": "raised_pct"}


def facet_values_from_data(df: DataFrame) -> DataFrame:
    """Distinct non-NULL values per facet, exact and untrimmed, with a 1-based
    ``position`` in code-point order within the facet."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(c).alias("value")) for f, c in FACETS.items()])).alias("r"))
    distinct = long.select("r.facet", "r.value").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("facet").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))


def build_taxonomy(df: DataFrame) -> DataFrame:
    """Per non-NULL category, the sorted distinct subcategories seen with it."""
    return (df.filter(F.col("category").isNotNull())
              .groupBy("category")
              .agg(F.sort_array(F.collect_set("subcategory")).alias("subcategories"))
              .withColumn("pairs", F.size("subcategories").cast("int")))


def taxonomy_from_data(df: DataFrame) -> DataFrame:
    """Distinct ``(category, subcategory)`` pairs with both present."""
    return (df.select("category", "subcategory")
              .filter(F.col("category").isNotNull() & F.col("subcategory").isNotNull()).distinct())


def range_bounds(df: DataFrame) -> DataFrame:
    """Slider bounds per measure: floor of the minimum and ceiling of the maximum
    of non-NULL, non-NaN values (so no row falls outside); NULL if none."""
    aggs = []
    for name, c in BOUND_MEASURES.items():
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.floor(F.min(v)).cast("double").alias(f"{name}_lo"),
                 F.ceil(F.max(v)).cast("double").alias(f"{name}_hi")]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(f"{n}_lo").alias("lo"), F.col(f"{n}_hi").alias("hi"))
        for n in BOUND_MEASURES])).alias("r")).select("r.*")


def catalog_long_form(values: DataFrame, pairs: DataFrame, bounds: DataFrame) -> DataFrame:
    """The three catalog parts as one long table ``(kind, facet, value, parent, lo, hi)``."""
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    v = values.select(F.lit("value").alias("kind"), "facet", "value", null_s.alias("parent"),
                      null_d.alias("lo"), null_d.alias("hi"))
    p = pairs.select(F.lit("pair").alias("kind"), F.lit("taxonomy").alias("facet"),
                     F.col("subcategory").alias("value"), F.col("category").alias("parent"),
                     null_d.alias("lo"), null_d.alias("hi"))
    b = bounds.select(F.lit("bound").alias("kind"), F.lit("bounds").alias("facet"),
                      F.col("measure").alias("value"), null_s.alias("parent"), "lo", "hi")
    return v.unionByName(p).unionByName(b)


def subcategories_for(taxonomy: DataFrame, categories: Iterable[str] | None) -> DataFrame:
    """Subcategory choices for the chosen categories (all if none), distinct,
    with a 1-based ``position`` in code-point order."""
    cats = list(categories or [])
    rows = taxonomy_pairs(taxonomy)
    if cats:
        rows = rows.filter(F.col("category").isin(cats))
    subs = rows.select("subcategory").distinct()
    return subs.withColumn("position", F.row_number().over(Window.orderBy("subcategory")).cast("int"))


def resolve_parent_category(taxonomy: DataFrame) -> DataFrame:
    """One parent per subcategory: the category of its last row in file order;
    ``parents`` counts the distinct categories listing it."""
    return (taxonomy_pairs(taxonomy).groupBy("subcategory")
            .agg(F.max_by("category", "position").alias("parent"),
                 F.count_distinct("category").cast("int").alias("parents")))


def reconcile_subcategories(facet_values: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Union of the flat subcategory list and the all-categories taxonomy entry;
    ``added`` marks names only the flat list has."""
    listed = catalog_values(facet_values, "subcategories").select(
        F.col("value").alias("subcategory"), F.lit(True).alias("listed"), F.lit(False).alias("mapped"))
    mapped = (taxonomy.filter(F.col("category") == "All Categories")
              .select("subcategory", F.lit(False).alias("listed"), F.lit(True).alias("mapped")))
    both = listed.unionByName(mapped).groupBy("subcategory").agg(
        F.max("listed").alias("listed"), F.max("mapped").alias("mapped"))
    return both.select("subcategory", (F.col("listed") & ~F.col("mapped")).alias("added"))


def selectable_subcategories(taxonomy: DataFrame) -> DataFrame:
    """Pairs a draft may choose: no sentinel category, no self-named subcategory."""
    return (taxonomy_pairs(taxonomy).filter(F.col("subcategory") != F.col("category"))
            .select("category", "subcategory").distinct())


def categories_needing_subcategory(taxonomy: DataFrame) -> DataFrame:
    """Catalog categories with at least one child other than themselves."""
    return selectable_subcategories(taxonomy).select("category").distinct()


# Snapshot column -> catalog list holding its values.
CATALOG_LISTS = {"category": "categories", "subcategory": "subcategories", "country": "countries",
                 "state": "states"}


def catalog_drift(df: DataFrame, facet_values: DataFrame) -> DataFrame:
    """Values on one side only: seen in the snapshot but missing from the
    stored catalog list (``in_catalog`` false), or listed but never seen
    (``in_data`` false). ``campaigns`` counts snapshot rows with the value.
    Exact, case-sensitive comparison; sentinels are not values."""
    seen = (df.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in CATALOG_LISTS])).alias("r"))
              .select("r.*").filter(F.col("value").isNotNull())
              .groupBy("facet", "value").agg(F.count(F.lit(1)).alias("campaigns")))
    lists = F.create_map(*[x for c, l in CATALOG_LISTS.items() for x in (F.lit(l), F.lit(c))])
    listed = (facet_values.filter(F.col("facet").isin(list(CATALOG_LISTS.values())) & not_sentinel("value"))
              .select(lists[F.col("facet")].alias("facet"), "value").distinct()
              .withColumn("_listed", F.lit(True)))
    both = seen.join(listed, ["facet", "value"], "full")
    return (both.select("facet", "value", F.col("campaigns").isNotNull().alias("in_data"),
                        F.col("_listed").isNotNull().alias("in_catalog"),
                        F.coalesce(F.col("campaigns"), F.lit(0)).cast("bigint").alias("campaigns"))
                .filter(F.col("in_data") != F.col("in_catalog")))
