"""Properties: results do not depend on how the input is partitioned, and pages
partition the sorted result."""

import math

from pyspark.sql import functions as F

from pledgescope.functions.periods import Periods
from pledgescope.operators import explore as ex
from pledgescope.operators import insights as ins
from pledgescope.plans.common import campaigns
from tests.frames import assert_same_rows


def test_insights_do_not_depend_on_partitioning(spark, sf001):
    df = campaigns(spark, sf001)
    shuffled = df.repartition(13, F.rand(7))
    p = Periods.of("2025-04-10", 12)
    for build in (lambda d: ins.kpi_summary(d, p), lambda d: ins.trend_changes(d, p),
                  lambda d: ins.goal_distribution(d, p), lambda d: ins.top_locations(d, p)):
        assert_same_rows(build(shuffled), build(df).toArrow())


def test_pages_partition_the_sorted_result(spark, sf001):
    df = campaigns(spark, sf001).filter(F.col("category") == "Tabletop")
    keys = ex.sort_keys(df, "mostbacked")
    total = df.count()
    seen = []
    for page in range(1, math.ceil(total / 10) + 1):
        seen += [r.position for r in ex.paginate(df, keys, page).collect()]
    assert sorted(seen) == list(range(1, total + 1))


def test_goal_bins_sum_to_positive_goals(spark, sf001):
    df = campaigns(spark, sf001)
    p = Periods.of("2025-04-10", 12)
    bins = sum(r.campaigns for r in ins.goal_distribution(df, p).collect())
    assert bins == df.filter(p.is_current("deadline_at") & (F.col("goal") > 0)).count()
