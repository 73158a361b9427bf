"""Shared inputs and the write-then-read step used by jobs that publish tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from pledgescope.session import output_path
from pledgescope.sources.catalog import catalog_categories
from pledgescope.sources.facet_file import FILTER_FILE, read_facet_file
from pledgescope.sources.snapshot import conform_campaigns
from pledgescope.sources.tables import exists, file_system, read_table, table_path

# Date of a snapshot whose file name has none; relative periods are anchored on it.
SNAPSHOT_DATE = "2025-04-10"
# The date between '_' and 'T', as in 'campaigns_2025-04-10T06_00.parquet'.
NAME_DATE = r"_(\d{4}-\d{2}-\d{2})T"


def snapshot_path(spark: SparkSession, data_dir: str) -> str:
    """The ``projects`` table of a data folder, else its newest snapshot with a date in the name."""
    table = table_path(data_dir, "projects")
    if exists(spark, table):
        return table
    fs, folder = file_system(spark, data_dir)
    names = [str(f.getPath().getName()) for f in fs.listStatus(folder)] if fs.exists(folder) else []
    dated = sorted((found[1], n) for n in names if n.endswith(".parquet") and (found := re.search(NAME_DATE, n)))
    return f"{data_dir.rstrip('/')}/{dated[-1][1]}" if dated else table


def as_of_date(spark: SparkSession, data_dir: str, as_of: str | None = None) -> str:
    """The day that periods end at: ``as_of`` if given, else the date in the snapshot's name."""
    if as_of is not None:
        return as_of
    found = re.search(NAME_DATE, snapshot_path(spark, data_dir).rsplit("/", 1)[-1])
    return found[1] if found else SNAPSHOT_DATE


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraped snapshot as campaign columns plus ``scraped_at`` (tie-breaks)."""
    return conform_campaigns(spark.read.parquet(snapshot_path(spark, data_dir)), keep=("scraped_at",))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog categories from the stored lists, else from the folder's filter file."""
    if exists(spark, table_path(data_dir, "facet_values")):
        return catalog_categories(read_table(spark, data_dir, "facet_values"))
    return catalog_categories(read_facet_file(spark, f"{data_dir.rstrip('/')}/{FILTER_FILE}"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a fresh scan of it.

    Reading back cuts the lineage: later work starts from stored files, and a
    lost executor costs a re-read, not a recomputation of the whole plan.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    return write_table(df, output_path(spark, name, out_dir))
