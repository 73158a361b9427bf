"""Raw scrapes: folders of compressed JSON lines, one campaign sighting a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.sources.snapshot import SCRAPE_SCHEMA

# Where a scraped line keeps what the campaign table has as a column of its own.
NESTED = {"creator": "creator.name", "category": "category.parent_name", "subcategory": "category.name",
          "country": "location.country"}
_UNREADABLE = "unreadable"
_LINE = ", ".join([*(f"{name} {'bigint' if kind == 'timestamp_ntz' else kind}" for name, kind in SCRAPE_SCHEMA if name not in NESTED),
                   "creator struct<name: string>", "category struct<parent_name: string, name: string>",
                   "location struct<country: string>", f"{_UNREADABLE} string"])


def read_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """Every line below ``folder`` with the campaign columns it holds.

    ``file`` is the line's file and ``line`` its text. ``unreadable`` is true for a line
    that isn't one whole JSON object; all its columns are NULL. Times are whole
    microseconds since 1970-01-01 UTC.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    parsed = lines.withColumn("r", F.from_json("line", _LINE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _UNREADABLE}))
    broken = F.col("r").isNull() | F.col(f"r.{_UNREADABLE}").isNotNull()
    columns = []
    for name, kind in SCRAPE_SCHEMA:
        value = F.col(f"r.{NESTED.get(name, name)}")
        if kind == "timestamp_ntz":
            value = F.timestamp_micros(value).cast("timestamp_ntz")
        columns.append(F.when(~broken, value).alias(name))
    return parsed.select("file", "line", broken.alias(_UNREADABLE), *columns)
