"""From scraped files to what the dashboards read: the campaign snapshot and the filter file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgescope.operators import catalog
from pledgescope.plans.common import write_table
from pledgescope.session import output_path
from pledgescope.sources.facet_file import FILTER_FILE, facet_document, write_facet_file
from pledgescope.sources.scrapes import read_scrapes
from pledgescope.sources.snapshot import CAMPAIGN_COLUMNS

# Filter lists of the file and the campaign columns they come from; each starts with an entry for all.
LISTED = {"categories": ("category", "All Categories"), "subcategories": ("subcategory", "All Subcategories"),
          "countries": ("country", "All Countries"), "states": ("state", "All States")}
PERIODS = ("All Time", "Last Month", "Last 6 Months", "Last Year", "Last 5 Years", "Last 10 Years")


def facets_of(campaigns: DataFrame) -> DataFrame:
    """The filter file's document for a snapshot: its values in order, its category map and its bounds."""
    spark = campaigns.sparkSession
    seen = catalog.facet_values_from_data(campaigns)
    named = F.create_map(*[F.lit(x) for name, (column, _) in LISTED.items() for x in (column, name)])
    values = seen.select(named[F.col("facet")].alias("facet"), "value", "position")
    fixed = [(name, every, 0) for name, (_, every) in LISTED.items()] + [("date_ranges", p, i) for i, p in enumerate(PERIODS)]
    pairs = catalog.taxonomy_from_data(campaigns)
    everything = seen.filter("facet = 'subcategory'").select(F.lit(LISTED["categories"][1]).alias("category"),
                                                             F.col("value").alias("subcategory"), "position")
    ordered = pairs.withColumn("position", F.row_number().over(Window.partitionBy("category").orderBy("subcategory")))
    return facet_document(values.union(spark.createDataFrame(fixed, "facet string, value string, position int")),
                          ordered.union(everything), catalog.range_bounds(campaigns))


def build_dataset_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read all scraped files below ``folder`` and write the dashboards' data set below ``out_dir``.

    Each campaign keeps its latest readable sighting; of equally late ones, that of the
    file whose path comes last. Written are ``campaigns_<date>T00_00.parquet``, named for
    the latest sighting, ``filter_metadata.json`` and ``unreadable_lines`` with their file.
    Returns the snapshot; a folder without a readable line gives an empty one and no snapshot file.
    """
    root = output_path(spark, "dataset", out_dir)
    # The compressed files can't be split, so they are read and parsed once.
    lines = write_table(read_scrapes(spark, folder), f"{root}/lines")
    write_table(lines.filter("unreadable").select("file", "line"), f"{root}/unreadable_lines")
    rest = [c for c in (*CAMPAIGN_COLUMNS, "scraped_at") if c != "campaign_id"]
    seen = lines.filter("NOT unreadable AND campaign_id IS NOT NULL")
    latest = (seen.groupBy("campaign_id")
              .agg(F.max_by(F.struct(*rest), F.struct("scraped_at", "file")).alias("r")).select("campaign_id", "r.*"))
    day = seen.agg(F.date_format(F.max("scraped_at"), "yyyy-MM-dd")).first()[0]
    if day is None:
        return latest
    snapshot = write_table(latest, f"{root}/campaigns_{day}T00_00.parquet")
    write_facet_file(facets_of(snapshot), f"{root}/{FILTER_FILE}")
    return snapshot
