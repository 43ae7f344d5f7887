"""Text quality from compressibility: does a text compress better with good or with bad examples?

Two zstandard dictionaries are made of good and of bad labelled texts. A text is compressed with
each; the difference in size, per byte of text, becomes a probability by a logistic curve that is
fitted on further labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.sampling import sampled_labels, texts_of

# Texts are compressed in pieces, so that a long text is compared with the dictionaries all along
# and not with its own beginning.
PIECE_BYTES = 512
DICTIONARY_BYTES = 1 << 18
LEVEL = 6


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries, and the curve from the size difference to the probability of label 1."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        differences = np.array([_difference(text, self.good, self.bad) for text in texts])
        return 1 / (1 + np.exp(-np.clip(self.slope * differences + self.offset, -50, 50)))


@lru_cache(maxsize=4)
def _compressor(examples: bytes) -> zstandard.ZstdCompressor:
    made = zstandard.ZstdCompressionDict(examples, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    made.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=made, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _difference(text: str | None, good: bytes, bad: bytes) -> float:
    """Compressed bytes with bad examples minus those with good ones, per byte of text."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0
    total = 0
    for start in range(0, len(data), PIECE_BYTES):
        piece = data[start:start + PIECE_BYTES]
        total += len(_compressor(bad).compress(piece)) - len(_compressor(good).compress(piece))
    return total / len(data)


def _examples(texts: list[str], parts: int = 4) -> bytes:
    """The same share of a dictionary for each text, taken from several places in it."""
    size = max(DICTIONARY_BYTES // max(len(texts) * parts, 1), 64)
    found = []
    for text in texts:
        data = text.encode("utf-8", "replace")
        starts = np.linspace(0, max(len(data) - size, 0), parts).astype(int)
        found.extend(data[start:start + size] for start in np.unique(starts))
    return b"\n".join(found)[:DICTIONARY_BYTES]


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the most likely logistic curve, by Newton's method, slightly damped."""
    scale = float(np.std(values)) or 1.0
    inputs = np.stack([values / scale, np.ones(len(values))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        gradient = inputs.T @ (chance - labels) + 1e-2 * weights
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def fit_compression_model(documents: DataFrame, labels: DataFrame,
                          rows_per_label: int = 2000) -> CompressionModel:
    """Learn from labelled documents: ``labels`` has doc_id and quality (1 good, 0 bad).

    At most ``rows_per_label`` texts of each label are used, half for the dictionaries and half for
    the curve, whose offset follows the share of each label among all labelled rows. Other quality
    values are ignored. Where a label has no text, every text gets the score 0.5.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    counts = {x["quality"]: x["count"] for x in labels.groupBy("quality").count().collect()}
    sample = texts_of(documents, sampled_labels(labels, "quality", rows_per_label, [0, 1]),
                      "quality")
    good, bad = ([text for text, label in sample if label == k] for k in (1, 0))
    if len(good) < 2 or len(bad) < 2:
        return CompressionModel(b"", b"", 0.0, 0.0)
    dictionaries = _examples(good[::2]), _examples(bad[::2])
    values = np.array([_difference(text, *dictionaries) for text in good[1::2] + bad[1::2]])
    truth = np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])])
    slope, offset = _logistic(values, truth)
    shift = np.log(counts[1] / counts[0]) - np.log(len(good[1::2]) / len(bad[1::2]))
    return CompressionModel(*dictionaries, slope, offset + float(shift))


def quality_score(text: Column, model: CompressionModel) -> Column:
    """The probability (0 to 1) that a text is good, from the whole text.

    A null or empty text gets the curve's value for no difference.
    """
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts.to_pylist()), pa.float64())

    return F.arrow_udf(score, "double")(text)
