import datetime as dt
import math

from pledgescope.operators.campaign_checks import CHECKED, validate_campaigns
from pledgescope.plans import snapshot as P
from tests.frames import assert_same_rows


def test_matches_sql_and_writes_quarantine(spark, duck, sf001, tmp_out):
    got = P.validate_campaigns_job(spark, sf001, out_dir=tmp_out)
    assert_same_rows(got, duck.sql(P.VALIDATE_CAMPAIGNS_SQL))
    failed = spark.read.parquet(f"{tmp_out}/campaign_quarantine")
    assert {"project_name", "pledged_label", "problems"} <= set(failed.columns)
    assert failed.count() == got.filter("size(problems) > 0").count()
    counts = {r.problem: r.records for r in spark.read.parquet(f"{tmp_out}/campaign_problems").collect()}
    assert list(counts) == CHECKED
    assert counts["goal"] == got.filter("array_contains(problems, 'goal')").count()


def test_rules_case_by_case(spark):
    day = dt.datetime(2025, 1, 2)
    good = dict(campaign_id=1, category="Dice", country="X", state="LIVE", pledged=0.0, goal=1.0, raised_pct=0.0,
                launched_at=day, deadline_at=day, link="https://a")
    cases = [({}, []), (dict(category="dice"), ["category"]), (dict(category="All Categories"), ["category"]),
             (dict(state=" Live "), ["state"]), (dict(country=""), ["country"]), (dict(pledged=math.nan), ["pledged"]),
             (dict(goal=0.99, raised_pct=-1.0), ["goal", "raised_pct"]), (dict(launched_at=None), ["launched_at"]),
             (dict(deadline_at=dt.datetime(2025, 1, 1)), ["deadline_at"]), (dict(link="HTTP://a"), ["link"]),
             (dict.fromkeys(CHECKED), CHECKED)]
    types = dict(campaign_id="int", pledged="double", goal="double", raised_pct="double", launched_at="timestamp_ntz", deadline_at="timestamp_ntz")
    rows = [tuple({**good, **change, "campaign_id": i}.values()) for i, (change, _) in enumerate(cases)]
    records = spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}" for c in good))
    catalog = spark.createDataFrame([("categories", "All Categories"), ("categories", "Dice"), ("states", "Live"), ("states", "live")],
                                    "facet string, value string")
    got = {r.campaign_id: r.problems for r in validate_campaigns(records, catalog).collect()}
    assert got == {i: problems for i, (_, problems) in enumerate(cases)}
