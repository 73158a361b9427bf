"""Hand-worked cases of input that real deliveries contain. All rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from pledgescope.ml.text import embed, fit_text_embedder
from pledgescope.operators import insights
from pledgescope.operators.snapshot import creator_history
from pledgescope.streaming import jobs


def test_creator_averages_leave_out_the_own_amount(spark):
    rows = [(1, "c", "2020-01-01", "2020-02-01", 10.0), (2, "c", "2020-03-01", "2020-02-15", float("nan")),
            (3, "c", "2020-02-10", "2020-06-01", float("nan"))]
    df = spark.createDataFrame(rows, "campaign_id long, creator string, l string, d string, pledged double").select(
        "*", F.col("l").cast("timestamp_ntz").alias("launched_at"), F.col("d").cast("timestamp_ntz").alias("deadline_at"),
        F.lit(5.0).alias("goal"), F.lit("successful").alias("state"))
    got = {r.campaign_id: r for r in creator_history(df).collect()}
    assert [got[i].previous_count for i in (1, 2, 3)] == [0, 1, 1]
    assert [got[i].previous_mean_pledged for i in (1, 2, 3)] == [0.0, 10.0, 10.0]


def test_grid_of_an_empty_snapshot_is_zero(spark, sf001):
    empty = spark.read.parquet(f"{sf001}/projects.parquet").limit(0)
    grid = insights.kpi_grid(empty, spark.createDataFrame([("Art",)], "category string"), "2025-04-10")
    assert grid.where("metric != 'success_rate' AND coalesce(current, -1) != 0").count() == 0


def test_words_of_all_alphabets_have_vectors(spark):
    texts = spark.createDataFrame([(1, "новая книга"), (2, "café crème")], "id long, text string")
    model = fit_text_embedder(texts.union(spark.createDataFrame([(3, "other words")], texts.schema)))
    assert all(any(r.embedding) for r in embed(model, texts, "id").collect())
    assert model.stages[0].transform(texts).where("id = 2").first()["_tokens"] == ["café", "crème"]


def test_a_stop_while_seeding_leaves_no_half_table(spark, sf001, tmp_out):
    projects = spark.read.parquet(f"{sf001}/projects.parquet")
    # A stop during seeding leaves a base folder that nothing names.
    projects.limit(3).write.parquet(f"{tmp_out}/t/base-stopped")
    updates = spark.read.parquet(f"{sf001}/project_updates.parquet").limit(0)
    updates.write.parquet(f"{tmp_out}/updates")
    got = jobs.stream_refresh_snapshot(spark, projects, f"{tmp_out}/updates", f"{tmp_out}/t", f"{tmp_out}/checkpoint")
    assert got.count() == projects.select("campaign_id").distinct().count()
