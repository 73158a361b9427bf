"""Comparing rows inside groups of any size, in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_blocks(members: DataFrame, cell: list[str], spread: Column, block_rows: int) -> DataFrame:
    """Deal the members of each cell so that every two of them meet in one bounded group.

    A cell of up to ``block_rows`` members stays whole; a larger one is cut into
    blocks by the hash ``spread``, and every two blocks form a group. Adds
    ``group_id`` (long), ``block`` (the member's own) and ``other`` (the block it
    meets there; equal to ``block`` in the group of one block with itself).
    Cells with a single member are left out, as nothing can meet there.
    """
    sizes = members.groupBy(*cell).agg(F.count("*").alias("n_members")).where("n_members > 1")
    blocks = F.ceil(F.col("n_members") / block_rows).cast("int")
    dealt = (members.join(sizes, cell)
             .withColumn("block", F.pmod(spread, blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .drop("n_members"))
    return dealt.withColumn("group_id", F.xxhash64(*cell, F.least("block", "other"), F.greatest("block", "other")))


def by_group(frame: DataFrame, *then: str) -> DataFrame:
    """The rows of each ``group_id`` together, one after another, in one partition."""
    return frame.repartition("group_id").sortWithinPartitions("group_id", *then)


def whole_groups(batches: Iterable[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of whole groups, of about ``rows`` rows, from batches sorted by ``group_id``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            ids = piece.column("group_id")
            last = ids[-1]
            if held and held[-1].column("group_id")[-1] == last and ids[0] == last:
                held.append(piece)
                continue
            cut = pc.index(ids, last).as_py()
            if held or cut:
                yield pa.Table.from_batches([*held, piece.slice(0, cut)]).combine_chunks()
            held = [piece.slice(cut)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest one that the links ``a``-``b`` lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
