import datetime as dt

import pytest

from pledgescope.operators import snapshot as ops
from pledgescope.plans import archive
from pledgescope.plans import snapshot as P
from tests.frames import assert_same_rows


def test_refresh_matches_sql(spark, duck, sf001, tmp_out):
    assert_same_rows(P.refresh_snapshot_job(spark, sf001, out_dir=tmp_out), duck.sql(P.REFRESH_SNAPSHOT_SQL))
    counts = {r.outcome: r.rows for r in spark.read.parquet(f"{tmp_out}/snapshot_counts").collect()}
    updates = duck.sql("SELECT count(*) FROM project_updates").fetchall()[0][0]
    assert sum(counts.values()) == updates and min(counts.values()) >= 0


@pytest.mark.parametrize("job,sql", [(P.duplicate_campaign_audit_job, P.DUPLICATE_CAMPAIGN_AUDIT_SQL),
                                     (P.creator_history_job, P.CREATOR_HISTORY_SQL),
                                     (P.funding_progress_job, P.FUNDING_PROGRESS_SQL),
                                     (P.refresh_history_job, P.REFRESH_HISTORY_SQL)],
                         ids=["duplicate_campaign_audit", "creator_history", "funding_progress", "refresh_history"])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck.sql(sql))


def test_creator_history_edges(spark):
    rows = [  # id, creator, state, pledged, goal, launched, deadline
        (1, "a", "successful", 10.0, 5.0, "2020-01-01 00:00:00", "2020-02-01 00:00:00"),
        (2, "a", "failed", None, 8.0, "2020-02-01 00:00:00", "2020-03-01 00:00:00"),   # launches as 1 ends
        (3, "a", "Successful", 30.0, None, "2020-03-02 00:00:00", "2020-01-15 00:00:00"),  # ends before launch
        (4, None, "successful", 1.0, 1.0, "2021-01-01 00:00:00", "2020-01-01 00:00:00"),
        (5, "a", "live", 1.0, 1.0, None, "2020-04-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "campaign_id long, creator string, state string, pledged double, goal double, "
                                     "l string, d string")
    df = df.selectExpr("campaign_id", "creator", "state", "pledged", "goal",
                       "cast(l as timestamp_ntz) as launched_at", "cast(d as timestamp_ntz) as deadline_at")
    got = {r.campaign_id: r for r in ops.creator_history(df).collect()}
    assert got[1].previous_count == 0
    assert got[2].previous_count == 1          # 3 ended 2020-01-15; 1 ends exactly at launch: not before
    assert got[3].previous_count == 2 and got[3].previous_successes == 1
    assert got[3].previous_mean_pledged == 10.0 and got[3].previous_mean_goal == 6.5
    assert got[4].previous_count == 0 and got[5].previous_count == 0


@pytest.mark.parametrize("own", [1e17, float("inf"), float("nan"), None])
def test_own_amount_leaves_no_trace(spark, own):
    # Made-up records: campaign 3 ends before it launches, on a day when another ends.
    rows = [(1, "successful", 4.0, 1, 2), (2, "failed", 16.0, 3, 5), (3, "successful", own, 9, 5), (4, "failed", 10.0, 3, 9), (5, "live", 7.0, 9, 10)]
    days = [f"CAST(date_add(DATE '2024-01-01', {c}) AS TIMESTAMP_NTZ) AS {n}" for c, n in (("l", "launched_at"), ("d", "deadline_at"))]
    df = spark.createDataFrame(rows, "campaign_id long, state string, pledged double, l int, d int").selectExpr(
        "campaign_id", "'Ada' AS creator", "state", "pledged", "pledged AS goal", *days)
    got = {r.campaign_id: r for r in ops.creator_history(df).collect()}
    assert (got[3].previous_count, got[3].previous_mean_pledged, got[3].previous_mean_goal) == (2, 10.0, 10.0)


def test_extending_history_twice_adds_nothing(spark, sf001, tmp_out):
    once = P.refresh_history_job(spark, sf001, out_dir=tmp_out)
    records = spark.read.parquet(f"{tmp_out}/snapshot")
    assert ops.newly_finished(records, once).count() == 0


def test_refresh_of_empty_tables(spark, sf001, tmp_out):
    nothing = spark.read.parquet(f"{sf001}/projects.parquet").limit(0)
    for name in ("projects", "project_updates"):
        nothing.write.parquet(f"{tmp_out}/{name}.parquet")
    assert P.refresh_snapshot_job(spark, tmp_out, out_dir=f"{tmp_out}/out").count() == 0
    assert [r.rows for r in spark.read.parquet(f"{tmp_out}/out/snapshot_counts").collect()] == [0, 0, 0]


def test_archive_takes_dates_from_names(spark, tmp_out):
    # Two made-up raw snapshots: dates as text, deadlines in microseconds.
    micros = 1_735_689_600_000_000  # 2025-01-01
    rows = [(1, "Art", "successful", 10.0, 5.0, "2024-12-01 00:00:00", micros), (2, "Art", "failed", 1.0, 5.0, "unknown", micros)]
    raw = spark.createDataFrame(rows, "campaign_id long, category string, state string, pledged double, goal double, "
                                      "launched_at string, deadline_at long")
    raw.write.parquet(f"{tmp_out}/raw/campaigns_2025-04-10T06_00.parquet")
    raw.limit(1).write.parquet(f"{tmp_out}/raw/campaigns.parquet")
    typed = archive.read_archive(spark, f"{tmp_out}/raw", undated="2026-02-01")
    got = {(str(r.snapshot_date), r.campaign_id): (r.launched_at, r.deadline_at) for r in typed.collect()}
    assert got[("2025-04-10", 2)] == (None, dt.datetime(2025, 1, 1)) and len(got) == 3
    kpis = {(str(r.snapshot_date), r.metric): (r.current, r.previous) for r in
            archive.archive_kpis_job(spark, f"{tmp_out}/raw", "2026-02-01").collect()}
    assert kpis[("2025-04-10", "total_campaigns")] == (2.0, 0.0)
    assert kpis[("2026-02-01", "total_campaigns")] == (0.0, 1.0)
    with pytest.raises(Exception, match="no date in its name"):
        archive.read_archive(spark, f"{tmp_out}/raw").collect()
