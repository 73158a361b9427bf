"""Text quality by compression against dictionaries of good and bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgescope.llm.calibration import Calibration, fit_calibration, labelled_sample

# Texts are compressed in pieces of this many bytes, so that the dictionary, not
# the text's own beginning, explains each piece of a long text.
PIECE = 1024


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the calibration."""

    good: bytes
    bad: bytes
    calibration: Calibration = Calibration(0.0, (0.0, 0.0))

    def evidence(self, texts: pa.Array, level: int = 1) -> np.ndarray:
        """Two numbers per text, both 0 for an empty one.

        The first is how much smaller the good dictionary makes it than the bad one, over the
        sum of both sizes. Text that repeats itself gets small with either, so the second is
        the logarithm of the mean compressed size over the text's own.
        """
        good, bad = (zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(d),
                                              write_content_size=False, write_checksum=False, write_dict_id=False)
                     for d in (self.good, self.bad))
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts.to_pylist()):
            raw = (text or "").encode()
            if raw:
                pieces = [raw[a:a + PIECE] for a in range(0, len(raw), PIECE)]
                small = sum(len(good.compress(p)) for p in pieces)
                large = sum(len(bad.compress(p)) for p in pieces)
                out[i] = (large - small) / (large + small), np.log((large + small) / 2 / len(raw))
        return out


def _dictionary(texts: Iterator[str], size: int) -> bytes:
    pieces = [raw[a:a + PIECE] for raw in (t.encode() for t in texts) for a in range(0, len(raw), PIECE)]
    try:
        return zstandard.train_dictionary(size, pieces, level=1).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: take it as it is
        return b"".join(pieces)[-size:].rjust(8, b" ")


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", sample_rows: int = 10_000, pieces_per_label: int = 8_000,
                  dictionary_bytes: int = 112_640) -> QualityModel:
    """Train both dictionaries and the calibration on about ``sample_rows`` labelled texts.

    Each dictionary is built from about ``pieces_per_label`` pieces of ``PIECE``
    characters from anywhere in the texts of its label.
    """
    sample = labelled_sample(docs, labels, key, text, label, sample_rows)
    pieces = sample.select("id", "label", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.floor(F.length("text") / PIECE).cast("int")),
        lambda n: F.substring("text", n * PIECE + 1, F.lit(PIECE)))).alias("at", "piece")).where("piece != ''")
    counts = {r["label"]: r["count"] for r in pieces.groupBy("label").count().collect()}
    built = {}
    for value in (0, 1):
        share = min(1.0, pieces_per_label / max(1, counts.get(value, 0)))
        some = pieces.where((F.col("label") == value) & (
            F.pmod(F.xxhash64("id", "at"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)).select("id", "at", "piece")
        built[value] = _dictionary((r["piece"] for r in sorted(some.collect())), dictionary_bytes)
    return fit_calibration(QualityModel(built[1], built[0]), sample, QualityModel.evidence)


def quality(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is of good quality; NULL counts as an empty text."""

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(model.calibration.probability(model.evidence(texts)))

    return judge(text)
