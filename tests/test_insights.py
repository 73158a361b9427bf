import pytest

from pledgescope.functions.periods import Periods
from pledgescope.operators import insights as ops
from pledgescope.plans import insights as P
from tests.frames import assert_same_rows

CASES = [
    (P.overall_metrics_job, P.OVERALL_METRICS_SQL),
    (P.grouped_metrics_job, P.GROUPED_METRICS_SQL),
    (P.kpi_summary_job, P.KPI_SUMMARY_SQL),
    (P.kpi_summary_all_time_job, P.KPI_SUMMARY_ALL_TIME_SQL),
    (P.goal_distribution_job, P.GOAL_DISTRIBUTION_SQL),
    (P.trend_values_job, P.TREND_VALUES_SQL),
    (P.trend_values_in_category_job, P.TREND_VALUES_IN_CATEGORY_SQL),
    (P.trend_changes_job, P.TREND_CHANGES_SQL),
    (P.subcategory_trend_changes_job, P.SUBCATEGORY_TREND_CHANGES_SQL),
    (P.align_periods_job, P.ALIGN_PERIODS_SQL),
    (P.funding_per_backer_job, P.FUNDING_PER_BACKER_SQL),
    (P.funding_per_backer_in_category_job, P.FUNDING_PER_BACKER_IN_CATEGORY_SQL),
    (P.top_locations_job, P.TOP_LOCATIONS_SQL),
    (P.top_funded_job, P.TOP_FUNDED_SQL),
    (P.top_funded_in_category_job, P.TOP_FUNDED_IN_CATEGORY_SQL),
    (P.rank_trend_values_job, P.RANK_TREND_VALUES_SQL),
    (P.rank_trend_changes_job, P.RANK_TREND_CHANGES_SQL),
    (P.tag_periods_job, P.TAG_PERIODS_SQL),
    (P.started_or_ended_within_job, P.STARTED_OR_ENDED_WITHIN_SQL),
    (P.known_categories_job, P.KNOWN_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck.sql(sql))


def test_kpi_grid_matches_sql(spark, duck, sf001, tmp_out):
    assert_same_rows(P.kpi_grid_job(spark, sf001, out_dir=tmp_out), duck.sql(P.KPI_GRID_SQL),
                     rel=1e-9, abs_tol=1e-6)


def test_bundle_has_all_panels(spark, sf001):
    panels = {r.panel for r in P.insights_bundle_job(spark, sf001).select("panel").distinct().collect()}
    assert panels == {"kpis", "goal_histogram", "trends", "top_locations", "funding_per_backer", "top_funded"}


@pytest.mark.parametrize("months,categories", [(12, None), (6, ["Stagecraft"]), (None, None), (12, ["Stagecraft", "Motion"])])
def test_bundle_agrees_with_the_single_panels(spark, sf001, months, categories):
    df, listed, periods = P.campaigns(spark, sf001), P.catalog(spark, sf001), Periods.of(P.as_of_date(spark, sf001), months)
    chosen = ops.filter_categories(df, categories)
    got = {}
    for r in P.insights_bundle_job(spark, sf001, months=months, categories=categories).collect():
        got.setdefault(r.panel, {})[(r.key, r.metric)] = r.change if r.panel == "trends" and months else r.value
    want = {
        "kpis": {(None, r.metric): r.current for r in ops.kpi_summary(chosen, periods).collect()},
        "goal_histogram": {(r.bin, "campaigns"): r.campaigns for r in ops.goal_distribution(chosen, periods).collect()},
        "top_locations": {(r.location, "campaigns"): r.campaigns for r in ops.top_locations(chosen, periods).collect()},
        "funding_per_backer": {(r.name, "pledged_per_backer"): r.pledged_per_backer for r in
                               ops.funding_per_backer(chosen, periods, categories, listed).collect()},
        "trends": {(r.name, r.metric): r[2] for r in (
            ops.trend_changes(chosen, periods, categories) if months else ops.trend_values(chosen, categories, listed)).collect()},
    }
    for panel, rows in want.items():
        assert got[panel] == pytest.approx(rows), panel


def test_snapshot_scans(spark, sf001):
    """The bundle reads the snapshot once for its totals and once for the best funded; the grid once."""
    df, listed = P.campaigns(spark, sf001), P.catalog(spark, sf001)

    def files(frame):
        return frame._jdf.queryExecution().executedPlan().toString().count("projects.parquet")

    assert files(ops.insights_bundle(df, listed, P.as_of_date(spark, sf001))) == 1
    assert files(ops.kpi_grid(df, listed, P.as_of_date(spark, sf001))) == 1


def test_unknown_categories_are_ignored(spark, sf001):
    listed = P.catalog(spark, sf001)
    assert ops.valid_selection(["Stagecraft", "No such category"], listed) == ["Stagecraft"]
    assert ops.valid_selection(["No such category"], listed) == []
