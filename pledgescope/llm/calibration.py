"""Bounded labelled samples, and probabilities from a few numbers of evidence."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rows(evidence: np.ndarray) -> np.ndarray:
    evidence = np.asarray(evidence, float)
    return evidence[:, None] if evidence.ndim == 1 else evidence


@dataclass(frozen=True)
class Calibration:
    """Logistic curve: probability = 1 / (1 + e^-(offset + slopes * evidence)), with a slope for each number."""

    offset: float
    slopes: tuple[float, ...]

    @classmethod
    def fit(cls, evidence: np.ndarray, label: np.ndarray, ridge: float = 1e-3) -> Calibration:
        """Newton's method on standardised evidence, with a slight pull of the slopes to zero."""
        evidence = _rows(evidence)
        mean, spread = evidence.mean(0), evidence.std(0)
        spread[spread == 0] = 1.0
        x = np.column_stack([np.ones(len(evidence)), (evidence - mean) / spread])
        beta, pull = np.zeros(x.shape[1]), np.full(x.shape[1], ridge * len(evidence))
        pull[0] = 1e-6
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            gradient = x.T @ (label - p) - pull * beta
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-9), gradient)
            beta = beta + np.clip(step, -3, 3)
            if np.abs(step).max() < 1e-9:
                break
        slopes = beta[1:] / spread
        return cls(float(beta[0] - slopes @ mean), tuple(slopes.tolist()))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + _rows(evidence) @ np.array(self.slopes), -40, 40)))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> DataFrame:
    """``id``, ``label`` (0 or 1) and ``text`` of about ``rows`` labelled texts, picked by a hash of the key.

    Labels that are NULL or contradict each other are left out; repeated documents count once.
    """
    known = (labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
             .where("id IS NOT NULL").groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("top"))
             .where("label = top").drop("top"))
    share = rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    # The keys of the sample number about `rows`, whatever the size of the table.
    return texts.join(F.broadcast(known), "id").select("id", "label", "text")


def fit_calibration(model: Any, sample: DataFrame, evidence: Callable[[Any, pa.Array], np.ndarray]) -> Any:
    """The model with its calibration fitted on the evidence of the sampled texts."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(_rows(evidence(model, texts))), pa.list_(pa.float64()))

    seen = sample.select("label", measure("text").alias("evidence")).toPandas()
    if seen.label.nunique() < 2:
        rate = (seen.label.sum() + 0.5) / (len(seen) + 1)
        return replace(model, calibration=Calibration(float(np.log(rate / (1 - rate))), (0.0,) * len(model.calibration.slopes)))
    return replace(model, calibration=Calibration.fit(np.stack(seen.evidence), seen.label.to_numpy(float)))
