"""Hard negatives: rows of another label that score almost as high as a positive."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgescope.llm.vectors import finite, matrix
from pledgescope.plans.common import publish

SEGMENT = 8
# Shares of the highest possible score at which a search for positives starts, and how it goes on.
FIRST_SHARE, LOWERED = 0.7, 0.75


class NormIndex:
    """Inverted index of the rows that can reach a score, without what can't matter.

    Dimensions are taken ``SEGMENT`` at a time. A row is left out of the last ones, as
    soon as the norm of what it holds there is too small for any query to reach
    ``threshold`` with it alone; a row may be left out altogether. Rows that are in more
    segments come first, so that a segment's list of rows is one slice.
    """

    def __init__(self, rows: np.ndarray, threshold: float, query_norm: float):
        n, width = rows.shape
        self.cuts = np.append(np.arange(0, width, SEGMENT), width)
        rest = norms_from(rows, self.cuts)
        segments = (rest * query_norm >= threshold).sum(1) if threshold > 0 else np.full(n, len(self.cuts) - 1)
        segments = np.minimum(segments, len(self.cuts) - 1)
        self.order = np.argsort(-segments, kind="stable")
        self.segments = segments[self.order]
        self.rows = rows[self.order]
        self.rest = rest[self.order, self.segments]

    def reaching(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every query and row with a score of at least the query's threshold: ``(query, row, score)``."""
        listed = int((self.segments > 0).sum())
        partial = np.zeros((len(queries), listed))
        for k, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:])):
            here = int((self.segments > k).sum())
            if not here:
                break
            partial[:, :here] += queries[:, a:b] @ self.rows[:here, a:b].T
        # What is left of both can add the product of its norms at most.
        left = norms_from(queries, self.cuts)[:, self.segments[:listed]] * self.rest[:listed]
        query, row = np.nonzero(partial + left >= (thresholds - 1e-6 * np.abs(thresholds))[:, None])
        score = partial[query, row]
        open_ = np.flatnonzero(self.segments[row] < len(self.cuts) - 1)
        for start in range(0, len(open_), 1 << 16):
            some = open_[start:start + (1 << 16)]
            score[some] = np.einsum("ij,ij->i", queries[query[some]], self.rows[row[some]])
        hit = score >= thresholds[query]
        return query[hit], self.order[row[hit]], score[hit]


def norms_from(rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Norm of each row from every cut to its end."""
    squares = np.add.reduceat(rows ** 2, cuts[:-1], axis=1) if rows.shape[1] else np.zeros((len(rows), 0))
    return np.sqrt(np.cumsum(np.pad(squares, ((0, 0), (0, 1)))[:, ::-1], axis=1)[:, ::-1])


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of every group; equal ones by smaller id."""
    order = np.lexsort((ids, -score, group))
    start = np.flatnonzero(np.concatenate([[True], group[order][1:] != group[order][:-1]])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return order[rank < k]


def _whole(vectors: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    return np.floor(scale * matrix(vectors, width)) if len(vectors) else np.zeros((0, width))


def _held(rows: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a group of rows; an id that comes again counts once."""
    width = len(rows["vector"][0])
    ids, labels, raw = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width)
    order = np.argsort(ids, kind="stable")
    if (ids[order[1:]] == ids[order[:-1]]).any():
        order = np.lexsort((*raw.T[::-1], labels, ids))
        order = order[np.concatenate([[True], ids[order[1:]] != ids[order[:-1]]])]
    return ids[order], labels[order], np.floor(scale * raw[order])


def _positives(k: int, scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best rows of an anchor's own label in one group."""

    def run(asking: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if asking.num_rows and rows.num_rows:
            ids, labels, held = _held(rows, scale)
            anchors, own = asking["id"].to_numpy(), asking["label"].to_numpy()
            queries = _whole(asking["vector"], held.shape[1], scale)
            norms, top = np.linalg.norm(queries, axis=1), np.linalg.norm(held, axis=1).max()
            for start in range(0, len(anchors), 64):
                left, share = np.arange(start, min(start + 64, len(anchors))), FIRST_SHARE
                while len(left):
                    # Below a tenth nothing is gained by leaving rows out: the last turn takes them all.
                    least = share * norms[left] * top if share > 0.1 else np.full(len(left), -np.inf)
                    query, row, score = NormIndex(held, least.min(), norms[left].max()).reaching(queries[left], least)
                    mine = (labels[row] == own[left][query]) & (ids[row] != anchors[left][query])
                    query, row, score = query[mine], row[mine], score[mine]
                    done = (np.bincount(query, minlength=len(left)) >= k) | (share <= 0.1)
                    kept = np.flatnonzero(done[query])
                    best = kept[_first(query[kept], score[kept], ids[row[kept]], k)]
                    found.append((anchors[left][query[best]], ids[row[best]], score[best].astype(np.int64)))
                    left, share = left[~done], share * LOWERED
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))

    return run


def _negatives(k: int, scale: float, low_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For every positive of an anchor, the ``k`` best rows of other labels in its window in one group."""

    def run(asking: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if asking.num_rows and rows.num_rows:
            ids, labels, held = _held(rows, scale)
            anchors, own = asking["id"].to_numpy(), asking["label"].to_numpy()
            queries = _whole(asking["vector"], held.shape[1], scale)
            norms = np.linalg.norm(queries, axis=1)
            positives, owner = asking["positives"].combine_chunks(), np.repeat(np.arange(len(anchors)), [
                len(x) for x in asking["positives"]])
            positive, high = (positives.flatten().field(i).to_numpy() for i in (0, 1))
            for start in range(0, len(anchors), 64):
                # Windows below zero are empty, as their lower end lies above the upper one.
                open_ = np.flatnonzero((owner >= start) & (owner < start + 64) & (high >= 0))
                for percent in dict.fromkeys((*range(95, low_percent, -5), low_percent)):
                    if not len(open_):
                        break
                    left, window_of = np.unique(owner[open_], return_inverse=True)
                    least = np.full(len(left), np.inf)
                    np.minimum.at(least, window_of, high[open_] * percent / 100)
                    query, row, score = NormIndex(held, least.min(), norms[left].max()).reaching(queries[left], least)
                    other = labels[row] != own[left][query]
                    query, row, score = query[other], row[other], score[other].astype(np.int64)
                    cuts = np.searchsorted(query, np.arange(len(left) + 1))
                    filled = np.zeros(len(open_), bool)
                    for i, (window, at) in enumerate(zip(open_, window_of)):
                        own_rows, own_scores = row[cuts[at]:cuts[at + 1]], score[cuts[at]:cuts[at + 1]]
                        fits = np.flatnonzero((own_scores <= high[window]) & (100 * own_scores >= low_percent * high[window]))
                        filled[i] = percent == low_percent or len(fits) >= k
                        if filled[i]:
                            best = fits[np.lexsort((ids[own_rows[fits]], -own_scores[fits]))[:k]]
                            same = np.ones(len(best), np.int64)
                            found.append((same * anchors[left[at]], same * positive[window], same * high[window],
                                          ids[own_rows[best]], own_scores[best]))
                    open_ = open_[~filled]
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    return run


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = 5, negatives: int = 5, low_percent: int = 80,
                   scale: float = 256.0, block_rows: int = 20_000, anchor_block_rows: int = 10_000) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label within a window.

    ``anchors`` says which rows are anchors. A score is the inner product of two vectors
    whose components are rounded down to steps of ``1 / scale``, counted in those steps:
    a whole number, exact up to 2^53. Higher scores come first, equal ones by smaller
    id. An anchor's positives are its first ``positives`` other rows of the same label.
    A negative's score lies between ``low_percent`` percent of the positive's score and
    that score, both included; the first ``negatives`` of these are returned, ranked
    from 1. An anchor without positives, or a positive without such rows, gives no rows.

    Rows without a key, a label or a vector of finite numbers take no part; vectors meet
    those of their own length only. Rows that share a key count as one, the one with the
    smallest label and then vector.

    Anchors and rows meet in blocks dealt by key, so no label or vector is one task's
    work. In a block, thresholds start high, where the index holds little, and are lowered
    for the anchors whose lists have not filled; only each block's best leave it.
    """
    spark = rows.sparkSession
    usable = (rows.withColumns({"id": F.col(key).cast("long"), "is_anchor": F.coalesce(anchors, F.lit(False))})
              .select("id", F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), "is_anchor")
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")) & (F.size("vector") > 0)))
    asked = (usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first"))
             .select("id", "first.label", "first.vector"))
    n, n_anchors = usable.agg(F.count("*"), F.count_if("is_anchor")).first()
    row_blocks = max(spark.sparkContext.defaultParallelism, math.ceil(n / block_rows))
    anchor_blocks = max(1, math.ceil(n_anchors / anchor_block_rows))
    groups = ["width", "row_block", "anchor_block"]

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    held = (usable.select("id", "label", "vector", F.size("vector").alias("width"), own(row_blocks).alias("row_block"))
            .withColumn("anchor_block", every(anchor_blocks)).groupBy(*groups))

    def meeting(asking: DataFrame):
        return (asking.withColumns({"width": F.size("vector"), "anchor_block": own(anchor_blocks)})
                .withColumn("row_block", every(row_blocks)).groupBy(*groups).cogroup(held))

    def ranked(found: DataFrame, by: list[str], prefix: str, most: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(f"{prefix}_score"), f"{prefix}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = meeting(asked).applyInArrow(_positives(positives, scale), "anchor_id long, positive_id long, positive_score long")
    listed = (ranked(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = publish(spark, asked.join(listed, "id"), "anchors", None)
    hard = meeting(asked).applyInArrow(
        _negatives(negatives, scale, low_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(hard, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
