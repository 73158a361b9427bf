from pyspark.sql import functions as F

from pledgescope.ml import model as ml
from pledgescope.plans import model as P


def test_training_meets_quality_law(spark, sf001, tmp_out):
    m = P.train_success_model_job(spark, sf001, out_dir=tmp_out).first()
    assert m.train_rows > 0 and m.test_rows > 0
    assert m.test_auc >= 0.75 and m.test_accuracy >= 0.70


def test_scores_attributions_add_up_and_are_stable(spark, sf001, tmp_out):
    model, _, _ = P.train(spark, sf001)
    features = P.build_features_job(spark, sf001)
    scored = ml.score(model, features)
    attributions = ml.attribute(model, scored)
    assert attributions.select("feature").distinct().count() == 15
    logit = attributions.groupBy("submission_id").agg((F.sum("attribution") + F.first("base_value")).alias("z"))
    err = (logit.join(scored, "submission_id")
           .select(F.abs(F.col("z") - F.log(F.col("success_probability") / (1 - F.col("success_probability"))))
                   .alias("e")).agg(F.max("e")).first()[0])
    assert err < 1e-6
    # A draft's score does not depend on the other drafts in the batch.
    one = features.limit(1)
    alone = ml.score(model, one).select("submission_id", "success_probability").collect()[0]
    together = scored.filter(F.col("submission_id") == alone.submission_id).first()
    assert abs(alone.success_probability - together.success_probability) < 1e-12
    outcomes = scored.select(((F.col("success_probability") >= 0.5) ==
                              (F.col("predicted_outcome") == "Successful")).alias("ok"))
    assert outcomes.filter(~F.col("ok")).count() == 0


def test_embed_descriptions_rows(spark, sf001, duck):
    out = P.embed_descriptions_job(spark, sf001)
    n_hist = duck.sql("SELECT count(*) FROM history").fetchall()[0][0]
    n_drafts = duck.sql("SELECT count(*) FROM drafts").fetchall()[0][0]
    assert out.count() == n_hist + n_drafts


def test_saved_model_scores_the_same(spark, sf001, tmp_out):
    P.train_success_model_job(spark, sf001, out_dir=tmp_out)
    saved = P.score_drafts_job(spark, sf001, out_dir=tmp_out + "/a", model_path=tmp_out + "/success_model/model")
    fresh = ml.score(P.train(spark, sf001)[0], P.build_features_job(spark, sf001))
    joined = saved.alias("s").join(fresh.alias("f"), "submission_id")
    assert joined.count() == fresh.count()
    assert joined.filter(F.abs(F.col("s.success_probability") - F.col("f.success_probability")) > 1e-12).count() == 0
    attributed = P.attribute_predictions_job(spark, sf001, model_path=tmp_out + "/success_model/model")
    assert attributed.select("feature").distinct().count() == 15


def test_scoring_uses_the_newest_saved_model(spark, sf001, monkeypatch):
    metrics = P.train_success_model_job(spark, sf001).first()
    monkeypatch.setattr(P, "train", None)  # training again would fail
    bins = P.model_calibration_job(spark, sf001).orderBy("bin").collect()
    assert [r.bin for r in bins] == list(range(1, 11)) and sum(r.campaigns for r in bins) == metrics.test_rows
    assert all((r.bin - 1) / 10 <= r.mean_predicted <= r.bin / 10 for r in bins if r.campaigns)
    held_out = ml.labelled_history(spark.read.parquet(f"{sf001}/history.parquet")).filter(ml.is_test_row())
    assert round(sum(r.campaigns * r.actual_rate for r in bins if r.campaigns)) == held_out.filter("state = 1").count()


def test_a_model_is_not_reused_once_its_history_has_changed(spark, sf001, tmp_out, monkeypatch):
    history = spark.read.parquet(f"{sf001}/history.parquet")
    history.write.parquet(f"{tmp_out}/history.parquet")
    P.train_success_model_job(spark, tmp_out)
    monkeypatch.setattr(P, "train", lambda spark, data_dir: ["fitted anew"])
    assert P.trained_or_saved(spark, tmp_out, None) != "fitted anew"
    history.limit(1).write.mode("append").parquet(f"{tmp_out}/history.parquet")
    assert P.trained_or_saved(spark, tmp_out, None) == "fitted anew"


def test_the_better_of_two_models_is_published(spark, sf001):
    rows = {r.model: r for r in P.retrain_success_model_job(spark, sf001).collect()}
    old, new = rows["current"], rows["candidate"]
    assert old.test_rows == new.test_rows > 0 and new.train_rows > old.train_rows > 0
    assert (old.published, new.published) == (new.test_auc <= old.test_auc, new.test_auc > old.test_auc)
