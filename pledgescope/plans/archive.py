"""An archive of raw snapshot files, each dated by its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.functions.metrics import metric_aggs
from pledgescope.operators.insights import kpi_rows
from pledgescope.plans.common import NAME_DATE, write_table
from pledgescope.session import output_path
from pledgescope.sources.snapshot import conform_campaigns


def read_archive(spark: SparkSession, folder: str, undated: str | None = None) -> DataFrame:
    """Typed campaigns of all snapshots below ``folder`` with their ``snapshot_date``.

    A snapshot is one file or a folder of part files. ``undated`` is the date of files
    whose name has none; without it they are an error."""
    raw = (spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).parquet(folder)
           .withColumn("snapshot_date", F.regexp_extract(F.col("_metadata.file_path"), NAME_DATE, 1)))
    date = F.coalesce(F.col("snapshot_date").try_cast("date"), F.lit(undated).cast("date"),
                      F.raise_error(F.lit("a snapshot file has no date in its name")).cast("date"))
    return conform_campaigns(raw, keep=("snapshot_date",)).withColumn("snapshot_date", date)


def archive_kpis(campaigns: DataFrame, months: int = 12) -> DataFrame:
    """The four headline KPIs of every snapshot, over periods that end at its own date."""
    def day(back: int) -> str:
        return f"CAST(add_months(snapshot_date, {-back}) AS TIMESTAMP_NTZ)"

    current = f"deadline_at >= {day(months)} AND deadline_at < {day(0)}"
    previous = f"deadline_at >= {day(2 * months)} AND deadline_at < {day(months)}"
    totals = campaigns.groupBy("snapshot_date").agg(*metric_aggs(current, "c_"), *metric_aggs(previous, "p_"))
    return kpi_rows(totals, keys=["snapshot_date"])


def archive_kpis_job(spark: SparkSession, folder: str, undated: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Store the archive as one table, split by date, and return each snapshot's KPIs."""
    table = write_table(read_archive(spark, folder, undated), output_path(spark, "archive", out_dir), ["snapshot_date"])
    return archive_kpis(table)
