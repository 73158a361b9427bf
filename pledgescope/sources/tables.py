"""Plain Parquet table access by name below a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of ``<data_dir>/<name>.parquet``.

    Filters and projections applied later are pushed into this scan by
    Catalyst, so callers never select columns up front.
    """
    return spark.read.parquet(table_path(data_dir, name))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What jobs have written to ``path`` so far, which may be nothing."""
    nothing = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*nothing.columns)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing
