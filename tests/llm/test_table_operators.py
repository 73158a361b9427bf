"""Operators on vectors, URLs and document tables against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgescope.llm.components import connected_components
from pledgescope.llm.mixing import mix_sources, training_order
from pledgescope.llm.queries import mix_documents_job
from pledgescope.llm.sharding import place_in_shards
from pledgescope.llm.url_filter import Rule, judge_pages
from pledgescope.llm.vector_dedup import near_duplicate_vectors
from pledgescope.llm.vector_search import nearest_rows
from pledgescope.llm.words import word_count

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "bad.org", "/x")]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    centre = rng.normal(size=16)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 16)))]
    rows += [(300 + i, (centre + 0.1 * v).tolist()) for i, v in enumerate(rng.normal(size=(150, 16)))]
    rows += [(450 + i, centre.tolist()) for i in range(80)]
    return rows


ODD = [(900, None), (901, []), (902, [0.0] * 16), (903, [math.nan] * 16), (904, [1.0] * 3), (905, [None] + [1.0] * 15),
       (906, [math.inf] * 16), (None, [1.0] * 16)]


def test_near_duplicate_vectors(spark, vectors):
    table = spark.createDataFrame([(a, b, 1, 2) for a, b in vectors + ODD],
                                  "vec_id long, embedding array<double>, block int, copies int")
    got = {r.vec_id: r for r in near_duplicate_vectors(table, recall=0.9999, cell_rows=64, block_rows=32).collect()}
    x = np.array([v for _, v in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.9
    assert len(got) == len(vectors) + len(ODD)
    links = close.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.995 * links.sum()
    assert {got[i].component for i in range(450, 530)} == {got[450].component} and got[450].component < 450
    assert all(got[i].n_links == 0 and got[i].component == i for i in [i for i, _ in ODD])
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, 0.1 * i, 3.0, 4.0]) for i in range(5)] + [(10, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [1.0, 2.1]), (13, [-2.0, 1.0])]
    rows += [(20, [None, 1.0, 2.0]), (21, [0.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component) for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {**{i: (4, 0) for i in range(5)}, 10: (2, 10), 11: (2, 10), 12: (2, 10), 13: (0, 13), 20: (0, 20), 21: (0, 21)}


def test_nearest_rows(spark, vectors):
    table = spark.createDataFrame([(a, b, 1) for a, b in vectors + ODD], "vec_id long, embedding array<double>, cell int")
    queries = table.where("vec_id % 10 = 0 OR vec_id = 900")
    x, ids = np.array([v for _, v in vectors]), np.array([i for i, _ in vectors])

    def exact(i):
        apart = np.sqrt(((x - x[i]) ** 2).sum(1))
        return [(ids[j], apart[j]) for j in np.lexsort((ids, apart)) if j != i][:10]

    for recall, least in ((1.0, 1.0), (0.95, 0.9)):
        got = {}
        for r in nearest_rows(table, queries, recall=recall).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert sorted(got) == list(range(0, 530, 10)) and {len(v) for v in got.values()} == {10}
        hits = np.mean([len({a for a, _ in got[i]} & {a for a, _ in exact(i)}) / 10 for i in got])
        assert hits >= least
        if recall == 1:
            assert all([a for a, _ in got[i]] == [a for a, _ in exact(i)] for i in got)
    assert nearest_rows(table.limit(0), queries.limit(0)).count() == 0
    assert nearest_rows(table.where("vec_id < 4"), queries.where("vec_id = 0")).count() == 3


def test_nearest_rows_of_every_length(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=(24, 5, 1)[i % 4 // 2 + (i % 40 == 0)]).tolist()) for i in range(2000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_rows(table, table.where("vec_id % 20 = 0 OR vec_id % 22 = 3")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for i, v in rows:
        if i % 20 == 0 or i % 22 == 3:
            apart = sorted((math.dist(v, w), j) for j, w in rows if j != i and len(w) == len(v))[:10]
            hits.append(len({j for _, j in apart} & got[i]) / len(apart))
    assert np.mean(hits) >= 0.9


def test_components_of_chain_star_and_cycle(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 6), (6, 7), (7, 5), (8, 8), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 160)}, 5: 5, 6: 5, 7: 5}


def test_block_decisions_follow_aliases(spark):
    # Made-up pages.
    link = '<LINK href="{}" rel=canonical>'
    pages = [
        (1, "http://a.com/1", link.format("https://spam.net/x")),  # alias of a blocked page
        (2, "http://b.com/2?q#top", '<meta http-equiv="refresh" content="0; url=http://a.com/1">'),  # two steps away
        (3, "http://c.com/", "<p>free</p>"),
        (4, "http://www.example.net/en/1", link.format("http://spam.net/x")),  # its own rule allows it
        (5, "http://d.com/5", link.format("/6")), (6, "http://d.com/6", ""),
        (7, "http://e.com/7", link.format("http://bad.org/xy")), (8, "http://f.com/8", link.format("http://e.com/7")),
        (9, "http://SUB.Bad.ORG/xyz#f", None), (10, None, None), (11, "no scheme", ""), (12, "http://bad.org", ""), (13, "http://snet/", ""),
    ]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(table, RULES).collect()}
    assert got[4] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    # An explicit allow among the aliases outweighs the block.
    assert got[1][3] == got[2][3] == "allow"
    assert got[7][3] == got[8][3] == "block" and got[8][2] is None
    assert got[9] == ("sub.bad.org", "/xyz", "bad.org/x", "block")
    assert got[10] == got[11] == ("", "", None, "allow")
    assert got[12] == ("bad.org", "", None, "allow") and got[3][3] == got[5][3] == got[6][3] == got[13][3] == "allow"
    assert judge_pages(table.limit(0), RULES).count() == 0
    moved = spark.createDataFrame([("http://c.com/", "http://spam.net/y")], "from_url string, to_url string")
    assert judge_pages(table, RULES, moved).where("page_id = 3").first().verdict == "block"


def test_sharding_moves_only_into_the_new_shard(spark):
    keys = spark.range(4000).select(F.col("id").alias("key"), F.lit("x").alias("slice"), F.lit(0).alias("shard"))
    keys = keys.union(keys.where("key < 5")).union(keys.limit(2).select(F.lit(None).cast("long"), "slice", "shard"))
    weights = [1.0, 2.0, 0.0, 1.0]
    got = place_in_shards(keys, "key", weights)
    assert got.columns == ["key", "slice", "shard", "slot"] and got.count() == 4007
    by_shard = {}
    for r in got.collect():
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values()) and 2 not in by_shard
    assert abs(len(by_shard[1]) - 2000) < 200 and abs(len(by_shard[0]) - 1000) < 150
    grown = place_in_shards(keys, "key", [*weights, 1.0]).where("key >= 5").select("key", F.col("shard").alias("new"))
    moved = got.where("key >= 5").join(grown, "key").where("shard != new")
    assert {r.new for r in moved.collect()} == {4} and abs(moved.count() - 800) < 130
    assert place_in_shards(keys.limit(0), "key", weights).count() == 0


def level_by_hand(sizes, weights):
    """Targets by sharing out the excess again and again."""
    owed, target, full = 1.5 * sum(sizes.values()), {}, set()
    while True:
        free = [s for s in sizes if s not in full]
        left = owed - sum(2 * sizes[s] for s in full)
        target = {s: 2 * sizes[s] if s in full else left * weights[s] / sum(weights[f] for f in free) for s in sizes}
        over = {s for s in free if target[s] > 2 * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_mixing_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}" if i % 4 else None) for i in range(2000)]
    rows += [(3000 + i, "w " * 3, "small") for i in range(20)] + [(4000, None, "s1"), (4001, "", "s2"), (None, "w w", "s3"), (5, "w", "s1")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, start int, target int")
    got = mix_sources(docs, "doc_id", "source", word_count(F.col("text")))
    again = mix_sources(docs.repartition(7), "doc_id", "source", word_count(F.col("text")))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, again.collect()))
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(s for s in sizes if s is not None) + [None]
    want = level_by_hand(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    taken = got.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                                     F.max("copies").alias("most")).collect()
    assert np.allclose(sorted(r.target for r in taken), sorted(want.values()))
    assert all(abs(r.taken - r.target) <= 8 and r.most <= 2 for r in taken)
    assert all(0 <= m <= 1 for r in got.collect() for m in r.moments)
    ordered = training_order(docs, got, "doc_id")
    assert ordered.columns == docs.columns
    assert mix_sources(docs.limit(0), "doc_id", "source", word_count(F.col("text"))).count() == 0


def test_mixed_documents_come_in_training_order(spark, sf001):
    got = [(r.moments[0] if r.moments else 2.0, r.doc_id) for r in mix_documents_job(spark, sf001).collect()]
    assert len(got) > 100 and got == sorted(got)
