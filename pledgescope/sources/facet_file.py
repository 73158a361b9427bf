"""The filter file: one JSON object with all filter lists, the category map and slider bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.sources.catalog import not_sentinel

FILTER_FILE = "filter_metadata.json"
LISTS = ("categories", "subcategories", "countries", "states", "date_ranges")
FACET_FILE = (", ".join(f"{name} array<string>" for name in LISTS)
              + ", category_subcategory_map map<string, array<string>>"
              + ", min_max_values map<string, struct<min: double, max: double>>")
# Slider bounds of a measure for which there are none.
DEFAULT_BOUNDS = {"pledged": (0.0, 1000.0), "goal": (0.0, 10000.0), "raised": (0.0, 500.0)}


def read_facet_file(spark: SparkSession, path: str) -> DataFrame:
    """The filter file as rows ``(kind, facet, value, parent, position, lo, hi)``.

    ``kind='list'`` rows hold the filter options of each list, ``kind='pair'`` rows a
    subcategory (``value``) of a category (``parent``), and three ``kind='bound'`` rows the
    slider bounds, with defaults for those the file lacks. ``position`` counts from 0 within
    an array of the file. "All ..." entries are dropped, except among the date ranges.
    What is missing or unreadable gives no options, so that the sliders still work.
    """
    raw = spark.read.schema(FACET_FILE).option("multiLine", True).json(path)
    # An aggregate gives a row even for a file without any.
    whole = raw.agg(*[F.first(c, ignorenulls=True).alias(c) for c in raw.columns])
    lists = whole.select(F.explode(F.array(*[F.struct(F.lit(name).alias("facet"), F.col(name).alias("entries"))
                                             for name in LISTS])).alias("l")).select("l.facet", F.posexplode("l.entries"))
    lists = lists.filter((F.col("facet") == "date_ranges") | not_sentinel("col")).select(
        F.lit("list").alias("kind"), "facet", F.col("col").alias("value"), F.lit(None).cast("string").alias("parent"),
        F.col("pos").alias("position"))
    pairs = (whole.select(F.explode("category_subcategory_map").alias("parent", "entries")).filter(not_sentinel("parent"))
             .select("parent", F.posexplode("entries"))
             .select(F.lit("pair").alias("kind"), F.lit("taxonomy").alias("facet"), F.col("col").alias("value"), "parent",
                     F.col("pos").alias("position")))
    bounds = whole.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("value"), F.coalesce(F.col("min_max_values")[name]["min"], F.lit(lo)).alias("lo"),
                 F.coalesce(F.col("min_max_values")[name]["max"], F.lit(hi)).alias("hi"))
        for name, (lo, hi) in DEFAULT_BOUNDS.items()])).alias("b")).select(
        F.lit("bound").alias("kind"), F.lit("bounds").alias("facet"), "b.*")
    return lists.unionByName(pairs).unionByName(bounds, allowMissingColumns=True)


def facet_document(values: DataFrame, pairs: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row that holds a whole catalog as the filter file nests it.

    ``values`` has ``facet, value, position``, ``pairs`` ``category, subcategory, position``,
    ``bounds`` ``measure, lo, hi``. Entries keep their order; bounds that are NULL or
    infinite are left out. A catalog is small: its lists are what a drop-down shows.
    """
    def ordered(value: str):
        return F.sort_array(F.collect_list(F.struct("position", value)))[value]

    lists = values.groupBy("facet").agg(ordered("value").alias("entries"))
    named = lists.agg(*[F.first(F.when(F.col("facet") == name, F.col("entries")), ignorenulls=True).alias(name)
                        for name in LISTS])
    parents = pairs.groupBy("category").agg(ordered("subcategory").alias("entries"))
    mapped = parents.agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("category", "entries"))))
                         .alias("category_subcategory_map"))
    known = bounds.filter((F.abs("lo") < float("inf")) & (F.abs("hi") < float("inf")))
    ranges = known.agg(F.map_from_entries(F.sort_array(F.collect_list(
        F.struct("measure", F.struct(F.col("lo").alias("min"), F.col("hi").alias("max")).alias("range"))))).alias("min_max_values"))
    return named.crossJoin(mapped).crossJoin(ranges)


def write_facet_file(document: DataFrame, path: str) -> None:
    """Write the one row of ``document`` as a JSON file in the folder ``path``."""
    document.coalesce(1).write.mode("overwrite").json(path)
