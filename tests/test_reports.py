from pyspark.sql import functions as F

from pledgescope.operators import reports as ops
from pledgescope.plans import reports as P
from tests.frames import assert_same_rows


def test_clean_explanations_matches_sql(spark, duck, sf001):
    assert_same_rows(P.clean_explanations_job(spark, sf001), duck.sql(P.CLEAN_EXPLANATIONS_SQL))


def test_clean_explanations_cases(spark):
    # Made-up generated report texts for the test.
    rows = [(1, 1, "\n\n```html\n<p>Hi</p>\n```\n"), (2, 1, "```\n<div>x</div>"), (3, 1, "Sure! <p>x</p>"),
            (4, 1, None), (5, 1, ""), (6, 1, "  <b>ok</b> ```")]
    df = spark.createDataFrame(rows, "report_id long, submission_id long, raw_text string")
    got = {r.report_id: (r.cleaned, r.looks_html) for r in ops.clean_explanations(df).collect()}
    assert got[1] == ("<p>Hi</p>", True)
    assert got[2] == ("<div>x</div>", True)
    assert got[3] == ("Sure! <p>x</p>", False)
    assert got[4] == (None, False)
    assert got[5] == ("", False)
    assert got[6] == ("<b>ok</b>", True)


def test_compact_labels(spark):
    df = spark.createDataFrame([(999.0,), (1150.0,), (1250.0,), (999999.0,), (-2500.0,), (None,)], "v double")
    got = [r.c for r in df.select(ops.compact_number(F.col("v"), False).alias("c")).collect()]
    assert got == ["999", "1.1K", "1.3K", "1000.0K", "-2.5K", "N/A"]
    money = [r.c for r in df.select(ops.compact_number(F.col("v"), True).alias("c")).collect()]
    assert money[0] == "$999" and money[4] == "-$2.5K"


def test_kpi_and_trend_labels(spark):
    kpis = spark.createDataFrame([("total_campaigns", 1250.0, 1000.0, 25.0),
                                  ("total_pledged", 2.5e9, None, None),
                                  ("successful_campaigns", 10.0, 10.0, 0.0),
                                  ("success_rate", 0.004, 50.0, -49.996)],
                                 "metric string, current double, previous double, change double")
    got = {r.metric: (r.value_text, r.change_text, r.direction) for r in ops.kpi_report(kpis).collect()}
    assert got["total_campaigns"] == ("1.3K", "+25.0%", "up")
    assert got["total_pledged"] == ("$2.5B", "vs Prev", "neutral")
    assert got["successful_campaigns"] == ("10", "+0%", "neutral")
    assert got["success_rate"] == ("0.0%", "-50.0 pts", "down")
    trends = spark.createDataFrame([("total_pledged", "a", 20000.0), ("total_pledged", "b", -20000.0),
                                    ("success_rate", "c", 0.004), ("total_campaigns", "d", 1.25)],
                                   "metric string, name string, change double")
    labels = {r.name: r.label for r in ops.trend_report(trends).collect()}
    assert labels == {"a": ">+10k%", "b": "< -10k%", "c": "+0 pts", "d": "+1.3%"}


def test_top_funded_cells(spark, sf001):
    cells = P.top_funded_report_job(spark, sf001).collect()
    assert len(cells) <= 5
    for c in cells:
        assert c.link_text == "N/A" or c.link_text == "Invalid Link" or c.link_text.startswith("http")
