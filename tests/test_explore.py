import pytest
from pyspark.sql import functions as F

from pledgescope.operators import explore as ops
from pledgescope.plans import explore as P
from tests.frames import assert_same_rows

CASES = [
    (P.load_snapshot_job, P.LOAD_SNAPSHOT_SQL),
    (P.search_campaigns_job, P.SEARCH_CAMPAIGNS_SQL),
    (P.filter_campaigns_job, P.FILTER_CAMPAIGNS_SQL),
    (P.launched_within_job, P.LAUNCHED_WITHIN_SQL),
    (P.count_matches_job, P.COUNT_MATCHES_SQL),
    (P.explore_page_job, P.EXPLORE_PAGE_SQL),
    (P.paginate_last_page_job, P.PAGINATE_LAST_PAGE_SQL),
    (P.explore_all_sorts_job, P.EXPLORE_ALL_SORTS_SQL),
    (P.listing_report_job, P.LISTING_REPORT_SQL),
    (P.facet_counts_job, P.EXPLORE_FACET_COUNTS_SQL),
    (P.export_pages_job, P.EXPORT_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck.sql(sql))


def test_sort_campaigns_matches_sql(spark, duck, sf001, tmp_out):
    assert_same_rows(P.sort_campaigns_job(spark, sf001, out_dir=tmp_out), duck.sql(P.SORT_CAMPAIGNS_SQL))


def test_positions_agree_across_strategies(spark, sf001):
    df = P.campaigns(spark, sf001)
    keys = ops.sort_keys(df, "mostfunded")
    total = df.count()
    full = ops.with_positions(df, keys).select("position", "campaign_id")
    head = ops.rows_at(df, keys, 21, 30, total).select("position", "campaign_id")
    assert sorted(head.collect()) == sorted(full.filter(F.col("position").between(21, 30)).collect())
    old = ops.TOP_K_LIMIT
    try:
        ops.TOP_K_LIMIT = 5
        tail = ops.rows_at(df, keys, total - 3, total, total).select("position", "campaign_id")
        assert sorted(tail.collect()) == sorted(full.filter(F.col("position") >= total - 3).collect())
        middle = ops.rows_at(df, keys, 101, 110, total).select("position", "campaign_id")
        assert sorted(middle.collect()) == sorted(full.filter(F.col("position").between(101, 110)).collect())
    finally:
        ops.TOP_K_LIMIT = old


def test_page_clamping(spark):
    rows = [(i, float(i)) for i in range(1, 24)]
    df = spark.createDataFrame(rows, "campaign_id long, pledged double")
    keys = [ops.SortKey("pledged", False), ops.SortKey("campaign_id", False)]
    assert [r.campaign_id for r in ops.paginate(df, keys, 99).orderBy("position").collect()] == [21, 22, 23]
    assert [r.campaign_id for r in ops.paginate(df, keys, 0).orderBy("position").collect()] == list(range(1, 11))


def test_clamp_range():
    assert ops.clamp_range((-5, 500), (0, 100)) == (0, 100)
    assert ops.clamp_range((80, 20), (0, 100)) == (20, 20)
    assert ops.clamp_range(None, (0, 100)) == (0, 100)
    assert ops.clamp_range(("x", 3), (0, 100)) == (0, 100)


def test_search_unicode_and_nulls(spark):
    # Made-up campaign names for the test.
    df = spark.createDataFrame([(1, "CAFÉ Dice", None, None, None), (2, None, "café bar", None, None),
                                (3, "Plain", "x", "y", "z"), (4, None, None, None, None)],
                               "campaign_id long, project_name string, creator string, category string, subcategory string")
    assert sorted(r.campaign_id for r in ops.search(df, "  café ").collect()) == [1, 2]
    assert ops.search(df, "   ").count() == 4


def test_ranges_of_a_written_listing_need_no_sort(spark, sf001, tmp_out, monkeypatch):
    monkeypatch.setattr(ops, "with_positions", lambda df, keys, place=ops.with_positions: place(df, keys).repartitionByRange(5, "position"))
    listing = P.write_listing(spark, sf001, out_dir=tmp_out)
    monkeypatch.setattr(ops, "with_positions", None)  # sorting again would fail
    whole = {r.page: r for r in P.export_pages_job(spark, sf001, listing=listing).collect()}
    assert sum(len(r.campaign_ids) for r in whole.values()) == spark.read.parquet(listing).count()
    part = P.export_pages_job(spark, sf001, first=15, last=22, listing=listing).orderBy("page").collect()
    assert [(r.first_position, r.last_position) for r in part] == [(15, 20), (21, 22)]
    assert [r.campaign_ids for r in part] == [whole[2].campaign_ids[4:], whole[3].campaign_ids[:2]]
    assert len(P.read_listing(spark, listing, 15, 22).inputFiles()) == 1 < len(spark.read.parquet(listing).inputFiles())
    assert P.read_listing(spark, listing, 10**9).count() == 0


def test_subcategories_outside_the_chosen_categories_are_dropped(spark):
    taxonomy = spark.createDataFrame([("Games", "Dice"), ("Games", "Games"), ("Food", "Tea")],
                                     "category string, subcategory string")

    def left(categories, subcategories):
        req = ops.ExploreRequest(categories=categories, subcategories=subcategories)
        return ops.within_categories(req, taxonomy).subcategories

    assert left(["Games"], ["Dice", "Tea"]) == ["Dice"]
    assert left(["Games"], ["Tea", "unknown"]) is None
    assert left(None, ["Tea"]) == ["Tea"] and left(["Games"], None) is None
