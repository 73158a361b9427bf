"""Hard negatives against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgescope.llm.hard_negatives import NormIndex, hard_negatives

ROWS = "vec_id long, label int, embedding array<double>, id int, is_anchor string"


def by_hand(rows, every, k, low, scale=256):
    ids = np.array([i for i, _, _ in rows])
    labels, x = np.array([b for _, b, _ in rows]), np.floor(scale * np.array([v for _, _, v in rows])).astype(int)
    out = []
    for a in np.flatnonzero(ids % every == 0):
        score = x @ x[a]
        first = np.lexsort((ids, -score))
        for p in [i for i in first if labels[i] == labels[a] and i != a][:k]:
            fits = [i for i in first if labels[i] != labels[a] and low * score[p] <= 100 * score[i] <= 100 * score[p]][:k]
            out += [(ids[a], ids[p], r + 1, ids[i], score[p], score[i]) for r, i in enumerate(fits)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 4)), rng.normal(size=20).tolist()) for i in range(260)]
    same = rng.normal(size=20).tolist()
    rows += [(i, i % 3, same) for i in range(260, 330)]  # ties
    return rows + [(330, 0, [0.0] * 20), (340, 7, rng.normal(size=20).tolist())]  # no direction; the only one of its label


@pytest.mark.parametrize("k, low", [(5, 80), (3, 50), (400, 90)])
def test_negatives_are_those_of_brute_force(spark, vectors, k, low):
    odd = [(1000, None, vectors[0][2]), (1010, 1, None), (1020, 1, [math.nan] * 20), (1030, 1, [None] * 20), (1040, 1, []),
           (None, 1, vectors[0][2]), (1050, 1, [1.0] * 3), (0, 9, vectors[0][2])]  # the last shares an id and has a larger label
    table = spark.createDataFrame([(i, b, v, 0, "") for i, b, v in vectors + odd], ROWS)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=k, negatives=k, low_percent=low, block_rows=50, anchor_block_rows=16)
    assert sorted(map(tuple, got.collect())) == by_hand(vectors, 10, k, low)


def test_empty_tables_and_no_anchors_give_no_rows(spark, vectors):
    table = spark.createDataFrame([(i, b, v, 0, "") for i, b, v in vectors], ROWS)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(None).cast("boolean")).count() == 0


def test_the_index_leaves_out_dimensions_but_no_row_that_counts():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 40)) * np.linspace(3, 0.1, 40)
    queries, least = rows[:9] + 0.1, np.linspace(60, 200, 9)
    index = NormIndex(rows, least.min(), np.linalg.norm(queries, axis=1).max())
    query, row, score = index.reaching(queries, least)
    exact = queries @ rows.T
    assert set(zip(query.tolist(), row.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(exact >= least[:, None]))))
    assert np.allclose(score, exact[query, row]) and index.segments.max() < 5
