"""Approximate nearest neighbours with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgescope.llm.vectors import matrix, usable_vectors


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    apart = (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T
    return np.maximum(apart, 0)


def fit_centres(points: np.ndarray, k: int, seed: int, turns: int = 12) -> np.ndarray:
    """Lloyd's k-means; a centre that loses all points stays where it is."""
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(turns):
        nearest = _squared(points, centres).argmin(1)
        for j in range(len(centres)):
            if (own := nearest == j).any():
                centres[j] = points[own].mean(0)
    return centres


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both vector halves; a cell is a pair of them."""

    left: np.ndarray
    right: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.left.shape[1]
        return (_squared(vectors[:, :half], self.left).argmin(1) * len(self.right)
                + _squared(vectors[:, half:], self.right).argmin(1)).astype(np.int32)

    def nearest_cells(self, vector: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
        """Cells by rising sum of both centroid distances until they hold ``wanted`` rows.

        The heap holds the frontier of the sorted distance table: a pair enters once
        its neighbour with the next smaller left or right distance has left.
        """
        half = self.left.shape[1]
        by_left, by_right = _squared(vector[None, :half], self.left)[0], _squared(vector[None, half:], self.right)[0]
        lefts, rights = by_left.argsort(), by_right.argsort()
        heap, held, out = [(by_left[lefts[0]] + by_right[rights[0]], 0, 0)], 0, []
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(lefts[i]) * len(rights) + int(rights[j])
            if sizes[cell]:
                out.append(cell)
                held += sizes[cell]
            if i + 1 < len(lefts) and j == 0:
                heapq.heappush(heap, (by_left[lefts[i + 1]] + by_right[rights[0]], i + 1, 0))
            if j + 1 < len(rights):
                heapq.heappush(heap, (by_left[lefts[i]] + by_right[rights[j + 1]], i, j + 1))
        return out


def _nearest(points: np.ndarray, rows: np.ndarray, k: int, ask_ids: np.ndarray, ids: np.ndarray):
    """For every point its ``k`` nearest rows with another id: ``(point, row, distance)``."""
    lengths, found = (rows ** 2).sum(1), [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
    for start in range(0, len(points), 64):
        rough = lengths - 2 * points[start:start + 64] @ rows.T
        for number, near in enumerate(rough, start):
            near[ids == ask_ids[number]] = np.inf
            # All rows that rounding could put among the k nearest, then the exact measure.
            edge = np.partition(near, min(k, len(near)) - 1)[min(k, len(near)) - 1]
            close = np.flatnonzero((near <= edge + 1e-9 * (1 + lengths.max())) & np.isfinite(near))
            exact = np.sqrt(((rows[close] - points[number]) ** 2).sum(1))
            best = np.lexsort((ids[close], exact))[:k]
            found.append((np.full(len(best), number), close[best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _about(rows: DataFrame, total: int, wanted: int, seed: int) -> DataFrame:
    """About ``wanted`` of ``total`` rows, picked by a hash of the id."""
    if total <= wanted:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) < int(wanted / total * (1 << 30)))


def nearest_rows(rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                 recall: float = 0.96, sample_rows: int = 20_000, sample_queries: int = 200,
                 query_block_rows: int = 50_000, seed: int = 7) -> DataFrame:
    """The ``k`` nearest other rows found for every query, by Euclidean distance.

    Centroids of both halves are fitted on a sample of about ``sample_rows`` rows, more
    of them the more rows there are; every row is indexed. A query visits the nearest cells
    until they hold a share of all rows (and at least ``k + 1``), and compares all rows
    there exactly. The share is measured: about ``sample_queries`` queries are first
    searched without the index, and it is what reaches the part ``recall`` of their
    neighbours. Vectors without clusters need more than half of all rows, clustered ones
    far fewer.

    Returns ``query_id``, ``rank`` (from 1; equal distances by smaller id), ``key`` and
    ``score`` (the distance). Vectors that are NULL, empty, zero or not finite take no
    part. Vectors are compared with those of their own length; the index serves the most
    common length, and those of any other form a cell of their own. A query's own id is
    never found; other rows that share an id are found each for itself. Cells above twice
    the mean size are cut into blocks.
    """
    spark = rows.sparkSession
    usable = usable_vectors(rows, key, vector)
    asked = usable_vectors(queries, key, vector).groupBy("id", F.size("vector").alias("n")).agg(F.min("vector").alias("vector"))
    # One row for each length that occurs.
    counts = {n: c for n, c in usable.groupBy(F.size("vector")).count().collect()}
    if not counts:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    length = max(counts, key=lambda n: (counts[n], -n))
    total, kind = counts[length], dict(usable.dtypes)["vector"]
    indexed, common = (x.where(F.size("vector") == length) for x in (usable, asked))
    points = matrix(_about(indexed, total, sample_rows, seed).select("vector").toArrow()["vector"], length)
    half, centres = length // 2, max(16, round(total ** 0.25))
    index = MultiIndex(fit_centres(points[:, :half], centres, seed), fit_centres(points[:, half:], centres, seed + 1))

    def cells_of(vectors: pa.Array) -> np.ndarray:
        """Cells of the index; vectors of another length have the cell -length."""
        sizes = vectors.value_lengths().to_numpy()
        cell, own = -sizes.astype(np.int32), np.flatnonzero(sizes == length)
        if len(own):
            cell[own] = index.cells(matrix(vectors.take(pa.array(own)), length))
        return cell

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells_of(batch.column("vector")))],
                                             [*batch.schema.names, "cell"])

    placed = usable.mapInArrow(place, f"id long, vector {kind}, cell int")
    # A count for each cell and each other length.
    sizes = np.zeros(len(index.left) * len(index.right), np.int64)
    for cell, n in placed.where("cell >= 0").groupBy("cell").count().collect():
        sizes[cell] = n
    most = max(1, 2 * total / np.count_nonzero(sizes))
    blocks = {**dict(enumerate(np.maximum(1, np.ceil(sizes / most)).astype(int).tolist())),
              **{-n: max(1, int(np.ceil(c / most))) for n, c in counts.items() if n != length}}

    # At most so many queries come to the driver.
    tried = _about(common, common.count(), sample_queries, seed).select("id", "vector").toArrow()
    tried_ids = tried["id"].to_numpy()
    tried_points = matrix(tried["vector"], length) if len(tried) else np.zeros((0, length))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.filter(pc.greater_equal(batch.column("cell"), 0))
            if own.num_rows and len(tried_ids):
                query, row, score = _nearest(tried_points, matrix(own.column("vector"), length), k, tried_ids, own.column("id").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), own.column("id").take(pa.array(row)), own.column("cell").take(pa.array(row)), pa.array(score)],
                    ["query_id", "id", "cell", "score"])

    truth = _ranked(placed.mapInArrow(search, "query_id long, id long, cell int, score double"), k).select("query_id", "cell").toPandas()
    needed = []
    for query, cells in truth.groupby("query_id").cell:
        order = index.nearest_cells(tried_points[query], sizes, np.inf)
        held = dict(zip(order, np.cumsum(sizes[order])))
        needed += [held[c] for c in cells]
    wanted = max(k + 1, np.quantile(needed, recall, method="higher") if needed else 0)
    query_blocks = 1 + asked.count() // query_block_rows

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                size = len(one.column("vector")[0])
                cells = index.nearest_cells(matrix(one.column("vector"), length)[0], sizes, wanted) if size == length else [-size]
                parts = [blocks.get(c, 0) for c in cells]
                cell = np.repeat(np.array(cells, np.int32), parts)
                block = np.concatenate([np.arange(n, dtype=np.int32) for n in parts])
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(np.zeros(len(cell), np.int64))) for c in one.columns),
                     pa.array(cell), pa.array(block)], ["id", "vector", "cell", "block"])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.array([blocks[c] for c in batch.column("cell").to_pylist()], np.int64)
            block = (batch.column("number").to_numpy() % np.maximum(parts, 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), batch.column("cell"), pa.array(block)],
                                             ["id", "vector", "cell", "block"])

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not asking.num_rows or not held.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        size = len(held["vector"][0])
        asks, ids = asking["id"].to_numpy(), held["id"].to_numpy()
        query, row, score = _nearest(matrix(asking["vector"], size), matrix(held["vector"], size), k, asks, ids)
        return pa.table({"query_id": asks[query], "id": ids[row], "score": score})

    visits = (asked.select("id", "vector").mapInArrow(visit, f"id long, vector {kind}, cell int, block int")
              .withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")))
    held = (placed.withColumn("number", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
            .mapInArrow(deal, f"id long, vector {kind}, cell int, block int")
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    group = ["cell", "block", "query_block"]
    near = visits.groupBy(*group).cogroup(held.groupBy(*group)).applyInArrow(
        compare, "query_id long, id long, score double")
    return _ranked(near, k).select("query_id", "rank", F.col("id").alias(key), "score")
