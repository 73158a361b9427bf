"""All Insights panels over twelve made-up campaigns whose answers were worked out by hand,
and snapshots that must be refused."""

import datetime as dt

import pytest

from pledgescope.functions.periods import Periods
from pledgescope.operators import insights as ops
from pledgescope.sources.snapshot import SnapshotSchemaError, conform_campaigns

AS_OF = "2025-04-10"
ROWS = [  # id, name, category, subcategory, country, state, pledged, goal, launched, deadline, backers
    (1, "CAFÉ Dice", "Games", "Puzzles", "France", "Successful", 3000, 1000, "2025-02-10", "2025-03-10", 30),
    (2, "Star Deck", "Games", "Puzzles", "France", "FAILED", 100, 999, "2025-03-10", "2025-04-09", 10),
    (3, "Plain Box", "Games", "Games", "Japan", "Canceled", 500, 10000, "2025-03-01", "2025-03-31", 5),
    (4, "Old Maze", "Games", "Puzzles", "Japan", "Successful", 1550, 500, "2025-01-10", "2025-02-10", 31),
    (5, "Late Bot", "Technology", "Robots", "Japan", "Live", 9000, 100000, "2025-04-01", "2025-04-10", 9),
    (6, "Same Day", "Technology", "Robots", "Kenya", "Live", 10, 2000, "2025-04-10 12:00:00", "2025-05-10", 1),
    (7, "Long Haul", "Technology", "Apps", "Kenya", "Live", 99999, 5000, "2025-03-01", "2025-04-30", 100),
    (8, "Big Ask", "Art", "Painting", "", "Successful", 1000000, 1000000, "2025-02-20", "2025-03-20", 1000),
    (9, "No Takers", "Art", "Painting", "Kenya", "Failed", 0, 200, "2025-01-20", "2025-02-20", 0),
    (10, "Gone Quiet", "Music", "Comedy", "France", "Successful", 450, 400, "2025-02-01", "2025-03-01", 9),
    (11, None, None, None, None, None, None, None, "2025-03-12", "2025-03-25", None),
    (12, "Stray", "Unlisted", "Misc", "France", "Failed", 400, 0, "2025-03-11", "2025-03-21", 4),
]


@pytest.fixture(scope="module")
def campaigns(spark):
    number = lambda v: None if v is None else float(v)
    rows = [(*r[:6], number(r[6]), number(r[7]), dt.datetime.fromisoformat(r[8]), dt.datetime.fromisoformat(r[9]), r[10]) for r in ROWS]
    return conform_campaigns(spark.createDataFrame(
        rows, "campaign_id long, project_name string, category string, subcategory string, country string, state string, "
              "pledged double, goal double, launched_at timestamp_ntz, deadline_at timestamp_ntz, backer_count long"))


def test_headline_numbers_and_goals(campaigns):
    month = Periods.of(AS_OF, 1)
    got = {r.metric: (r.current, r.previous, r.change) for r in ops.kpi_summary(campaigns, month).collect()}
    assert got["total_campaigns"] == (6, 3, 100) and got["total_pledged"] == (1_004_000, 2000, 50_100)
    assert got["successful_campaigns"] == (2, 2, 0)
    assert got["success_rate"] == pytest.approx((100 / 3, 200 / 3, -100 / 3))
    assert [r.campaigns for r in ops.goal_distribution(campaigns, month).orderBy("bin_order").collect()] == [1, 1, 1, 0, 1]


def test_trends_by_category(campaigns):
    month = Periods.of(AS_OF, 1)
    current = {r.category: r for r in ops.grouped_metrics(campaigns.filter(month.is_current("deadline_at"))).collect()}
    assert (current["Games"].total_campaigns, current["Games"].total_pledged, current["Games"].success_rate) == (3, 3600, 50)
    got = {(r.name, r.metric): r.change for r in ops.trend_changes(campaigns, month).collect()}
    games = {"total_campaigns": 200, "total_pledged": 2050 / 15.5, "successful_campaigns": 0, "success_rate": -50}
    art = {"total_campaigns": 0, "success_rate": 100}  # nothing was pledged and nobody succeeded before
    assert got == pytest.approx({**{("Games", k): v for k, v in games.items()}, **{("Art", k): v for k, v in art.items()}})


def test_places_backers_and_leaders(spark, campaigns):
    month = Periods.of(AS_OF, 1)
    listed = spark.createDataFrame([(c,) for c in ("Art", "Games", "Music", "Technology")], "category string")
    assert [(r.location, r.campaigns) for r in ops.top_locations(campaigns, month).orderBy("rank").collect()] == [("France", 3), ("Japan", 1)]
    assert {r.name: r.pledged_per_backer for r in ops.funding_per_backer(campaigns, month, None, listed).collect()} == {"Art": 1000, "Games": 80}
    assert {r.name: r.pledged_per_backer for r in ops.funding_per_backer(campaigns, month, ["Games"]).collect()} == {"Puzzles": 77.5}
    assert [r.campaign_id for r in ops.top_funded(campaigns, AS_OF, 1).orderBy("rank").collect()] == [8, 5, 1, 3, 12]


def test_snapshots_that_cannot_be_used_are_refused(spark, campaigns):
    with pytest.raises(SnapshotSchemaError, match="required columns missing: .*goal"):
        conform_campaigns(campaigns.drop("goal"))
    with pytest.raises(SnapshotSchemaError, match="duplicate column names: .*state"):
        conform_campaigns(campaigns.select("*", "state"))
    with pytest.raises(SnapshotSchemaError, match="no columns"):
        conform_campaigns(campaigns.select())
    placeless = conform_campaigns(campaigns.drop("country"))
    assert placeless.columns == campaigns.columns and ops.top_locations(placeless, Periods.of(AS_OF, 1)).count() == 0
