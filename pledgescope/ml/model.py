"""Campaign-success classifier over fifteen feature groups.

Text fields become hashed TF-IDF vectors, the three categorical fields one-hot
vectors, and nine numbers scalars; a logistic regression reads them assembled.
Every fitted piece (IDF weights, category indexes, imputed means, feature
means for attributions) uses training rows only.

Attributions are Linear SHAP for the logistic model in log-odds space
(Lundberg and Lee, 2017): group ``g`` contributes ``sum_j w_j (x_j - mean_j)``
over its coordinates, and ``base_value = b + sum_j w_j mean_j``, so the base
plus the fifteen contributions equals each draft's logit exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (HashingTF, IDF, Imputer, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Feature groups in attribution order, with their source columns.
TEXT_GROUPS = {"description_embedding": "raw_description", "blurb_embedding": "raw_blurb",
               "risk_embedding": "raw_risks"}
CATEGORY_GROUPS = {"subcategory_embedding": "raw_subcategory", "category_embedding": "raw_category",
                   "country_embedding": "raw_country"}
NUMERIC_GROUPS = ["description_length", "funding_goal", "image_count", "video_count", "campaign_duration",
                  "previous_projects_count", "previous_success_rate", "previous_pledged", "previous_funding_goal"]
FEATURE_GROUPS = [*TEXT_GROUPS, *CATEGORY_GROUPS, *NUMERIC_GROUPS]
# Money amounts enter on a log scale.
LOG_SCALED = {"funding_goal", "previous_pledged", "previous_funding_goal"}

TEXT_DIMENSIONS = 256
# Category value standing for NULL or empty input.
MISSING_CATEGORY = "(missing)"
THRESHOLD = 0.5


def word_count(col: Column) -> Column:
    """Words in a text: runs of non-space characters; 0 for NULL or blank."""
    return F.size(F.filter(F.split(F.coalesce(col, F.lit("")), r"\s+"), lambda w: w != ""))


def prepare(df: DataFrame) -> DataFrame:
    """Model input columns from a feature record (drafts) or a history row."""
    cols = [F.col("_id")] + ([F.col("label")] if "label" in df.columns else [])
    for src in TEXT_GROUPS.values():
        cols.append(F.coalesce(F.col(src), F.lit("")).alias(src))
    for src in CATEGORY_GROUPS.values():
        c = F.col(src)
        cols.append(F.when(c.isNull() | (c == ""), F.lit(MISSING_CATEGORY)).otherwise(c).alias(src))
    for name in NUMERIC_GROUPS:
        if name == "description_length":
            v = word_count(F.col("raw_description")).cast("double")
        else:
            v = F.col(name).cast("double")
            if name in LOG_SCALED:
                v = F.log1p(F.greatest(v, F.lit(0.0)))
        cols.append(F.when(~F.isnan(v), v).alias(f"num_{name}"))
    return df.select(*cols)


def build_pipeline(text_dimensions: int = TEXT_DIMENSIONS, reg: float = 0.05) -> Pipeline:
    stages = []
    for group, src in TEXT_GROUPS.items():
        stages += [RegexTokenizer(inputCol=src, outputCol=f"{src}_tokens", pattern=r"(?U)\W+", minTokenLength=1),
                   HashingTF(inputCol=f"{src}_tokens", outputCol=f"{src}_tf", numFeatures=text_dimensions),
                   IDF(inputCol=f"{src}_tf", outputCol=group, minDocFreq=2)]
    for group, src in CATEGORY_GROUPS.items():
        stages += [StringIndexer(inputCol=src, outputCol=f"{src}_index", handleInvalid="keep",
                                 stringOrderType="alphabetAsc"),
                   OneHotEncoder(inputCol=f"{src}_index", outputCol=group, dropLast=False, handleInvalid="keep")]
    stages.append(Imputer(inputCols=[f"num_{n}" for n in NUMERIC_GROUPS], outputCols=NUMERIC_GROUPS,
                          strategy="mean"))
    stages.append(VectorAssembler(inputCols=FEATURE_GROUPS, outputCol="features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=200,
                                     threshold=THRESHOLD))
    return Pipeline(stages=stages)


@dataclass
class SuccessModel:
    """A fitted pipeline with what attribution needs: group index ranges and
    training means of the assembled features."""

    pipeline: PipelineModel
    groups: list[tuple[str, int, int]]
    means: list[float]

    @property
    def coefficients(self) -> list[float]:
        return self.pipeline.stages[-1].coefficients.toArray().tolist()

    @property
    def intercept(self) -> float:
        return float(self.pipeline.stages[-1].intercept)

    def save(self, path: str) -> None:
        """Save the pipeline and, beside it, the group ranges and feature means."""
        root = path.rstrip("/")
        self.pipeline.write().overwrite().save(f"{root}/pipeline")
        spark = SparkSession.getActiveSession()
        meta = [(name, start, size) for name, start, size in self.groups]
        spark.createDataFrame(meta, "feature string, start int, size int").coalesce(1) \
            .write.mode("overwrite").parquet(f"{root}/groups")
        spark.createDataFrame([(self.means,)], "means array<double>").coalesce(1) \
            .write.mode("overwrite").parquet(f"{root}/means")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuccessModel":
        root = path.rstrip("/")
        groups = sorted(((r.start, r.feature, r.size) for r in spark.read.parquet(f"{root}/groups").collect()))
        means = spark.read.parquet(f"{root}/means").first().means
        return cls(PipelineModel.load(f"{root}/pipeline"), [(f, st, sz) for st, f, sz in groups], list(means))


def labelled_history(history: DataFrame) -> DataFrame:
    """Finished campaigns with a 0/1 label (NULL labels skipped)."""
    return (history.filter(F.col("state").isin(0, 1))
                   .withColumn("label", F.col("state").cast("double"))
                   .withColumn("_id", F.col("campaign_id")))


def is_test_row(id_col: str = "campaign_id") -> Column:
    """Held-out rows: ids ending in 0."""
    return F.pmod(F.col(id_col), F.lit(10)) == 0


def fit(train: DataFrame) -> SuccessModel:
    """Fit the pipeline on training rows and record group ranges and means."""
    # Every stage fit and each optimiser iteration passes over the training
    # rows; keep them (spilling to disk if needed) for the length of the fit.
    prepared = prepare(train).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = build_pipeline().fit(prepared)
    assembled = pipeline.transform(prepared)
    first = assembled.select(*FEATURE_GROUPS).first()
    groups, start = [], 0
    for name in FEATURE_GROUPS:
        value = first[name]
        size = value.size if hasattr(value, "size") else 1
        groups.append((name, start, size))
        start += size
    means = assembled.agg(Summarizer.mean(F.col("features")).alias("m")).first()["m"].toArray().tolist()
    prepared.unpersist()
    return SuccessModel(pipeline, groups, means)


def score(model: SuccessModel, features: DataFrame, id_col: str = "submission_id") -> DataFrame:
    """``success_probability`` and ``predicted_outcome`` per row (threshold 0.5)."""
    scored = model.pipeline.transform(prepare(features.withColumn("_id", F.col(id_col))))
    p = vector_to_array("probability")[1]
    return scored.select(F.col("_id").alias(id_col), p.alias("success_probability"),
                         F.when(p >= THRESHOLD, "Successful").otherwise("Failed").alias("predicted_outcome"),
                         "features")


def attribute(model: SuccessModel, scored: DataFrame, id_col: str = "submission_id") -> DataFrame:
    """One row per (row, feature group): ``attribution`` in log-odds and the shared ``base_value``."""
    w, mu = model.coefficients, model.means
    base = model.intercept + sum(a * b for a, b in zip(w, mu))
    x = vector_to_array("features")
    parts = []
    for name, start, size in model.groups:
        weights = F.array(*[F.lit(float(v)) for v in w[start:start + size]])
        dot = F.aggregate(F.zip_with(F.slice(x, start + 1, size), weights, lambda a, b: a * b),
                          F.lit(0.0), lambda acc, v: acc + v)
        offset = sum(a * b for a, b in zip(w[start:start + size], mu[start:start + size]))
        parts.append(F.struct(F.lit(name).alias("feature"), (dot - F.lit(offset)).alias("attribution")))
    return (scored.select(id_col, F.explode(F.array(*parts)).alias("a"))
                  .select(id_col, "a.feature", "a.attribution", F.lit(base).alias("base_value")))


def predicted(model: SuccessModel, labelled: DataFrame) -> DataFrame:
    """``label`` and predicted probability ``p`` of labelled campaigns."""
    return model.pipeline.transform(prepare(labelled)).select("label", vector_to_array("probability")[1].alias("p"))


def evaluate(model: SuccessModel, test: DataFrame) -> DataFrame:
    """Accuracy at the 0.5 threshold and ROC-AUC (exact, ties counted half) on ``test``."""
    scored = predicted(model, test).persist(StorageLevel.MEMORY_AND_DISK)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", metricName="areaUnderROC",
                                        numBins=0).evaluate(scored)
    out = scored.agg(F.count(F.lit(1)).alias("test_rows"),
                     F.avg(((F.col("p") >= THRESHOLD).cast("double") == F.col("label")).cast("double"))
                     .alias("test_accuracy")).first()
    scored.unpersist()
    return scored.sparkSession.createDataFrame(
        [(out.test_rows, out.test_accuracy, float(auc))], "test_rows bigint, test_accuracy double, test_auc double")


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted against actual success (``p`` and ``label``) in equal bins of probability.

    Always one row per bin; the last bin includes 1.0."""
    edges = F.array(*[F.lit(b / bins) for b in range(1, bins)])
    found = scored.groupBy((F.size(F.filter(edges, lambda e: F.col("p") >= e)) + 1).alias("bin")).agg(
        F.count("*").alias("n"), F.avg("p").alias("mean_predicted"), F.avg("label").alias("actual_rate"))
    every = scored.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return every.join(found, "bin", "left").select(
        "bin", F.coalesce("n", F.lit(0)).cast("bigint").alias("campaigns"), "mean_predicted", "actual_rate")
