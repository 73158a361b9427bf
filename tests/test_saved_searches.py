import random

from pledgescope.operators import saved_searches as ops
from pledgescope.plans import saved_searches as P
from tests.frames import assert_same_rows


def test_matches_sql(spark, duck, sf001):
    assert_same_rows(P.saved_search_results_job(spark, sf001), duck.sql(P.SAVED_SEARCH_RESULTS_SQL))


def test_nodes_cover_each_range_once(spark):
    ranges = [(a, b) for a in (0, 1, 15, 16, 17, 255, 300) for b in (0, 15, 16, 31, 255, 256, 4095, 4999) if a <= b]
    df = spark.createDataFrame(ranges, "a long, b long")
    for a, b, nodes in df.select("a", "b", ops._nodes(df.a, df.b, 4)).collect():
        covered = [i for level, node in nodes for i in range(node * 16 ** level, (node + 1) * 16 ** level)]
        assert sorted(covered) == list(range(a, b + 1)) and len(nodes) <= 30 * 4


def test_answers_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(i // 2, rng.choice(["A", "B", None]), rng.choice(["x", "y", None]), float(rng.randint(1, 400)), float(rng.randint(0, 9)), i)
            for i in range(1500)]
    rows += [(5000, "A", "x", 77.0, 9.0, 1)] * 3  # copies count and are listed each time
    searches = [(i, rng.choice(["A", "B", "C", None]), rng.choice(["x", "y", None]), *sorted(float(rng.randint(0, 450)) for _ in "ab"))
                for i in range(60)]
    searches += [(60, "A", "x", 77.0, 77.0), (61, "A", "x", 500.0, 600.0), (62, "A", "x", 77.0, 77.0)]
    campaigns = spark.createDataFrame(
        rows, "campaign_id long, category string, subcategory string, goal double, pledged double, scraped_at long")
    asked = spark.createDataFrame(searches, "submission_id long, category string, subcategory string, lo double, hi double")
    got = {r.submission_id: (r.matches, r.campaign_ids) for r in ops.answer_searches(asked, campaigns).collect()}
    for i, category, subcategory, lo, hi in searches:
        found = sorted((-r[4], r[0], r[5]) for r in rows
                       if category in (None, r[1]) and subcategory in (None, r[2]) and lo <= r[3] <= hi)
        assert got[i] == (len(found), [f[1] for f in found[:10]])
    assert ops.answer_searches(asked, campaigns.limit(0)).filter("matches = 0 AND size(campaign_ids) = 0").count() == 63
