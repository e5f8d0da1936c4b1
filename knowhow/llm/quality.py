"""Text quality by compression: does a text compress better beside good or bad examples?

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts. A text is compressed with each; the difference of the two sizes per byte
of text, put through a logistic curve fitted on labelled texts that trained no
dictionary, is the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from knowhow.llm.common import labelled_sample

#: Bytes of each dictionary.
DICTIONARY_BYTES = 32_768
#: Labelled documents that a classifier learns from, at most.
TRAINING_DOCUMENTS = 12_000


def _dictionary(texts: Sequence[bytes]) -> bytes:
    """A trained dictionary, or the texts' own bytes where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, list(texts)).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES] or b"none yet"


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries of good and bad text and the curve ``1 / (1 + exp(-(slope * x + offset)))``."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def differences(self, texts: Sequence[bytes]) -> np.ndarray:
        """Per text, how many bytes a byte of it saves beside good examples rather than bad ones."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        return np.array([(len(bad.compress(t)) - len(good.compress(t))) / max(1, len(t)) for t in texts], float)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -50, 50)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, lightly held towards a slope of 0."""
    scale = float(x.std()) or 1.0
    rows, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - y) + 1e-2 * weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
        weights -= np.clip(step, -4, 4)
        if abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def train_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_DOCUMENTS
) -> CompressionClassifier:
    """Learn from at most ``limit`` labelled documents, chosen by a hash of their id.

    Half of them train the dictionaries, the other half the curve. Labels of one
    kind only, or none, give a classifier whose scores hardly depend on the text.
    """
    rows = labelled_sample(documents, labels, label, limit).select("doc_id", "text", "label").collect()
    rows = sorted({r.doc_id: (r.text.encode(), r.label) for r in rows}.items())
    fit, tune = [r for _, r in rows[::2]], [r for _, r in rows[1::2]]
    model = CompressionClassifier(
        _dictionary([t for t, y in fit if y == 1 and t]), _dictionary([t for t, y in fit if y == 0 and t])
    )
    if not tune:
        return model
    slope, offset = _logistic(model.differences([t for t, _ in tune]), np.array([y for _, y in tune], float))
    return CompressionClassifier(model.good, model.bad, max(slope, 0.0), offset)


def score_quality(documents: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``doc_id, score`` for every row; score is 0 to 1, higher for better text.

    A null text counts as empty. Null and repeated ids are passed on, and other
    columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.scores(texts), pa.float64())], ["doc_id", "score"]
            )

    assert math.isfinite(model.slope) and math.isfinite(model.offset)
    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(score, "doc_id long, score double")
