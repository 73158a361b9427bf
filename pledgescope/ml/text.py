"""Text vectors for descriptions: hashed TF-IDF, L2-normalised.

IDF weights are fitted on history descriptions; drafts are then embedded with
the same weights, so a draft's vector does not depend on other drafts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 256


def fit_text_embedder(corpus: DataFrame, text_col: str = "text", dims: int = DIMENSIONS) -> PipelineModel:
    stages = [RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"(?U)\W+", minTokenLength=1),
              HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dims),
              IDF(inputCol="_tf", outputCol="_tfidf"),
              Normalizer(inputCol="_tfidf", outputCol="_unit", p=2.0)]
    return Pipeline(stages=stages).fit(corpus.select(F.coalesce(F.col(text_col), F.lit("")).alias(text_col)))


def embed(model: PipelineModel, df: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """``(id, embedding array<double>)``; empty text gives a zero vector."""
    prepared = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))
    return model.transform(prepared).select(id_col, vector_to_array("_unit").alias("embedding"))
