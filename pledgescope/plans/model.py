"""Model jobs: text vectors, training with held-out metrics, scoring and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.ml import model as ml
from pledgescope.ml.text import embed, fit_text_embedder
from pledgescope.plans.common import publish, write_table
from pledgescope.plans.drafts import build_features_job
from pledgescope.plans.snapshot import refresh_history_job
from pledgescope.session import output_path, shared_dir
from pledgescope.sources.tables import read_table, read_written


def embed_descriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text vector per draft and per history description: ``(source, id, embedding)``."""
    history = read_table(spark, data_dir, "history").select(F.col("campaign_id").alias("id"),
                                                            F.col("raw_description").alias("text"))
    drafts = read_table(spark, data_dir, "drafts").select(F.col("submission_id").alias("id"),
                                                          F.col("description").alias("text"))
    model = fit_text_embedder(history)
    return (embed(model, history, "id").select(F.lit("history").alias("source"), "id", "embedding")
            .unionByName(embed(model, drafts, "id").select(F.lit("draft").alias("source"), "id", "embedding")))


_SAVED = "data_dir string, path string, trained_on string"


def _saved_models(spark: SparkSession) -> str:
    """Table of the models that this application has saved."""
    return f"{shared_dir(spark)}/pledgescope/saved_models"


def fingerprint(history: DataFrame) -> str:
    """Tells a training table from any other: its number of rows and the sum of their hashes."""
    row = F.xxhash64(*history.columns, *[F.col(c).isNull() for c in history.columns]).cast("decimal(38,0)")
    n, total = history.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
    return f"{n}:{total:f}"


def split(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled campaigns to fit on and to test on."""
    rows = ml.labelled_history(history)
    return rows.filter(~ml.is_test_row()), rows.filter(ml.is_test_row())


def train(spark: SparkSession, data_dir: str) -> tuple[ml.SuccessModel, DataFrame, DataFrame]:
    train_rows, test_rows = split(read_table(spark, data_dir, "history"))
    return ml.fit(train_rows), train_rows, test_rows


def _save(spark: SparkSession, data_dir: str, model: ml.SuccessModel, path: str, trained_on: str) -> None:
    """Save a model for scoring, with what identifies the rows it was fitted on."""
    model.save(path)
    saved = spark.createDataFrame([(data_dir, path, trained_on)], _SAVED).withColumn("saved_at", F.current_timestamp())
    saved.coalesce(1).write.mode("append").parquet(_saved_models(spark))


def train_success_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on finished campaigns (ids ending in 0 held out), save the model and
    write one row of held-out metrics."""
    model, train_rows, test_rows = train(spark, data_dir)
    path = output_path(spark, "success_model", out_dir)
    _save(spark, data_dir, model, path + "/model", fingerprint(read_table(spark, data_dir, "history")))
    metrics = ml.evaluate(model, test_rows).select(
        F.lit(train_rows.count()).cast("bigint").alias("train_rows"), F.col("test_rows").cast("bigint"),
        "test_accuracy", "test_auc")
    return write_table(metrics, path + "/metrics")


def trained_or_saved(spark: SparkSession, data_dir: str, model_path: str | None) -> ml.SuccessModel:
    """The model saved at ``model_path``, else the newest that was saved for ``data_dir`` in this
    application and fitted on the history table as it is now, else a fresh fit."""
    if not model_path:
        saved = read_written(spark, _saved_models(spark), _SAVED + ", saved_at timestamp").filter(F.col("data_dir") == data_dir)
        if not saved.isEmpty():
            now = fingerprint(read_table(spark, data_dir, "history"))
            newest = saved.filter(F.col("trained_on") == now).orderBy(F.desc("saved_at")).first()
            model_path = newest and newest.path
    return ml.SuccessModel.load(spark, model_path) if model_path else train(spark, data_dir)[0]


def retrain_success_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the success model anew with the campaigns that have finished since, compare it with
    the current one on the same held-out campaigns, and save the better for scoring."""
    history, extended = read_table(spark, data_dir, "history"), refresh_history_job(spark, data_dir, out_dir)
    fit_rows, test_rows = split(extended)
    models = {"current": (trained_or_saved(spark, data_dir, None), split(history)[0], history),
              "candidate": (ml.fit(fit_rows), fit_rows, extended)}
    metrics = {name: ml.evaluate(model, test_rows).first() for name, (model, _, _) in models.items()}
    best = "candidate" if metrics["candidate"].test_auc > metrics["current"].test_auc else "current"
    path = output_path(spark, "retrained_model", out_dir)
    _save(spark, data_dir, models[best][0], path + "/model", fingerprint(models[best][2]))
    rows = [(name, models[name][1].count(), m.test_rows, m.test_accuracy, m.test_auc, name == best) for name, m in metrics.items()]
    return write_table(spark.createDataFrame(
        rows, "model string, train_rows bigint, test_rows bigint, test_accuracy double, test_auc double, published boolean")
        .coalesce(1), path + "/metrics")


def model_calibration_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted success against what happened, over the held-out campaigns."""
    model = trained_or_saved(spark, data_dir, model_path)
    held_out = ml.labelled_history(read_table(spark, data_dir, "history")).filter(ml.is_test_row())
    return ml.calibration(ml.predicted(model, held_out))


def score_drafts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     model_path: str | None = None) -> DataFrame:
    """Score valid drafts with the saved model (or one trained on history now);
    scores are written as a table."""
    model = trained_or_saved(spark, data_dir, model_path)
    scores = ml.score(model, build_features_job(spark, data_dir)).drop("features")
    return publish(spark, scores, "draft_scores", out_dir)


def attribute_predictions_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Contribution of each feature group to each valid draft's score, in log-odds."""
    model = trained_or_saved(spark, data_dir, model_path)
    return ml.attribute(model, ml.score(model, build_features_job(spark, data_dir)))
