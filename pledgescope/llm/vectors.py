"""Vector columns: which vectors can be compared, and their Arrow form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors that are not NULL and hold finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def comparable(vector: Column) -> Column:
    """True for vectors that are not NULL, empty or zero and hold finite numbers only."""
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have a key and a vector that can be compared."""
    return (rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
            .where(F.col("id").isNotNull() & comparable(F.col("vector"))))


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """A column of equally long lists as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
