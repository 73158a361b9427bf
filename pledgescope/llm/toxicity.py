"""Toxic passages: maximum-scoring segments of token log-odds."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgescope.llm.calibration import Calibration, fit_calibration, labelled_sample
from pledgescope.plans.common import publish
from pledgescope.llm.words import WORD_PATTERN, coded_words, lower_ascii, split_words

EDGE_MARKS = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
# Words that are too rare by themselves are judged by their first letters.
STEM = 4


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)``, end exclusive, in linear time.

    Every segment's own prefixes and suffixes score above zero, and no segment can
    be joined with a neighbour for a higher score. Only positive tokens are visited one by one.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, next candidate to the left
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, float(total[at]), float(total[at + 1])
        while True:
            # Nearest segment to the left that begins at a lower sum.
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((start, at + 1, low, high, j))
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of telling words, of all other words together, and the calibration."""

    words: tuple[str, ...]
    odds: tuple[float, ...]
    other: float
    scale: float  # lambda: scores e^(lambda * s) have mean 1 over clean tokens
    calibration: Calibration = Calibration(0.0, (0.0,))

    def passages(self, texts: pa.Array, limit: float = 0.5) -> list[list[tuple[int, int, float]]]:
        """Significant passages of each text: first word, end, and excess over chance.

        By extreme-value theory a clean text of n words holds about
        ``n * e^(-scale * S)`` segments with a score of S or more. Passages for which that
        is below ``limit`` are significant; the excess is its negative logarithm.
        """
        words, starts = split_words(texts)
        code, distinct = coded_words(words)
        bare = pc.replace_substring_regex(distinct, EDGE_MARKS, "")
        table = pa.array(self.words, bare.type)
        stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(bare, 0, STEM), "*", "")
        place = pc.coalesce(pc.index_in(bare, table), pc.index_in(stems, table), len(table)).to_numpy()
        scores = np.append(self.odds, self.other)[place][code]
        out = []
        positive = np.concatenate([[0], np.cumsum(scores > 0)])
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            found = []
            if positive[b] > positive[a]:
                for start, end, score in maximal_segments(scores[a:b]):
                    excess = self.scale * score - math.log(b - a)
                    if excess > -math.log(limit):
                        found.append((start, end, excess))
            out.append(found)
        return out


def _scale(shares: np.ndarray, odds: np.ndarray) -> float:
    """Positive root of ``sum(share * e^(x * odds)) = 1`` over the tokens of clean texts."""
    low, high = 1e-6, 1.0
    value = lambda x: float(shares @ np.exp(np.minimum(x * odds, 700))) - 1
    if shares @ odds >= 0 or not (odds > 0).any():
        return 1.0
    while value(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 0 else (low, middle)
    return high


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", sample_rows: int = 20_000, prior: float = 0.01,
                   min_z: float = 1.96, max_words: int = 20_000) -> ToxicityModel:
    """Learn word log-odds and a calibration from about ``sample_rows`` labelled texts.

    Each word counts once per text, and so does each beginning of ``STEM`` letters. Their
    odds in toxic against clean texts carry a Dirichlet prior, spread like all words,
    of ``prior`` times the words seen. Entries whose odds differ from zero by ``min_z``
    standard errors are kept (at most ``max_words``); all other words share one value.
    """
    sample = labelled_sample(docs, labels, key, text, label, sample_rows)
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD_PATTERN), F.lit(0))
    each = (sample.select("label", "id", F.explode(F.array_distinct(words)).alias("w"))
            .select("label", "id", F.regexp_replace("w", EDGE_MARKS, "").alias("w")).where("w != ''"))
    stem = F.when(F.length("w") > STEM, F.concat(F.substring("w", 1, STEM), F.lit("*")))
    terms = (each.select("label", "id", F.explode(F.array_compact(F.array("w", stem))).alias("w")).distinct()
             .groupBy("w").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")))
    terms = publish(docs.sparkSession, terms, "label-words", None)
    sums = terms.where("w NOT LIKE '%*'").agg(F.sum("bad"), F.sum("good")).first()
    n_bad, n_good = float(sums[0] or 0), float(sums[1] or 0)
    if not n_bad or not n_good:
        return fit_calibration(ToxicityModel((), (), -1e-3, 1.0), sample, toxic_excess)
    share, extra = (F.col("bad") + F.col("good")) * prior, (n_bad + n_good) * prior
    bad, good = F.col("bad") + share, F.col("good") + share
    odds = F.log(bad / (n_bad + extra - bad)) - F.log(good / (n_good + extra - good))
    telling = (terms.select("w", "bad", "good", odds.alias("odds"), (odds / F.sqrt(1 / bad + 1 / good)).alias("z"))
               .where(F.abs("z") >= min_z).orderBy(F.desc(F.abs("z")), "w").limit(max_words).toPandas())
    whole = telling[~telling.w.str.endswith("*")]
    other = min(-1e-4, math.log(max(n_bad - whole.bad.sum(), 1) / n_bad)
                - math.log(max(n_good - whole.good.sum(), 1) / n_good))
    # Half a sighting in clean texts stands for telling words that were never seen there.
    seen = whole.good.to_numpy(float) + 0.5 / max(1, len(whole))
    model = ToxicityModel(tuple(telling.w), tuple(telling.odds), other,
                          _scale(np.append(seen, n_good - whole.good.sum()) / n_good, np.append(whole.odds, other)))
    return fit_calibration(model, sample, toxic_excess)


def _evidence(found: list[list[tuple[int, int, float]]]) -> np.ndarray:
    return np.log1p([sum(excess for _, _, excess in spans) for spans in found])


def toxic_excess(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Evidence of each text: the summed excess of its significant passages, as ``log(1 + x)``."""
    return _evidence(model.passages(texts))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages`` (first word, end word, excess) for a text column.

    NULL and empty texts have no passages and the score that goes with none.
    """
    kind = "struct<score:double,passages:array<struct<start:int,end:int,excess:double>>>"

    @F.arrow_udf(kind)
    def judge(texts: pa.Array) -> pa.Array:
        found = model.passages(texts)
        score = model.calibration.probability(_evidence(found))
        spans = pa.array([[{"start": a, "end": b, "excess": e} for a, b, e in f] for f in found],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("excess", pa.float64())])))
        return pa.StructArray.from_arrays([pa.array(score), spans], ["score", "passages"])

    return judge(text)
