"""Quality scoring by compression.

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts. A text that resembles good text compresses better with the first; the
difference of both compressed sizes, normalised by the size with the good
dictionary, is turned into a probability by a logistic curve fitted on texts
that neither dictionary has seen. Long texts are compressed in pieces, for a
compressor that has seen much of a text no longer needs the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import labelled_texts

_LEVEL = 3
#: Bytes added to the size that divides, so that a few bytes mean little in a short text.
_STEADY = 200
#: Bytes that are compressed together.
_PIECE = 4096


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float


def size_difference(good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor, text: str) -> float:
    """Positive when the good dictionary suits the text better."""
    data = text.encode("utf-8", "replace")
    pieces = [data[i : i + _PIECE] for i in range(0, len(data), _PIECE)]
    size = sum(len(good.compress(p)) for p in pieces)
    return (sum(len(bad.compress(p)) for p in pieces) - size) / (size + _STEADY)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=_LEVEL)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), level=_LEVEL)


def _train(texts: list[str], size: int) -> bytes:
    """A dictionary; raw text where there is too little of it to train on."""
    samples = [t.encode("utf-8", "replace") for t in texts]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:]


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small
    penalty that keeps the slope finite when the classes are separable."""
    a, b = 0.0, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        g = np.array([((p - y) * x).sum() + 1e-3 * a, (p - y).sum()])
        w = p * (1 - p)
        h = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(h, g)
        a, b = a - float(np.clip(step[0], -20, 20)), b - float(np.clip(step[1], -5, 5))
    return a, b


def fit_compression(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    at_most: int = 3000, size: int = 16384,
) -> CompressionModel:
    """Learn from at most ``at_most`` rows of either label (1 good, 0 bad),
    spread over the table by a hash of their key; a third of them, chosen by a
    hash of the text, only fits the curve. Rows without text or label teach
    nothing. With one label alone there is nothing to compare: the score is
    then a constant near that label."""
    found = {
        q: sorted(r.text for r in labelled_texts(docs, labels.where(F.col(label) == q), key, text, label, at_most).collect() if r.text)
        for q in (0, 1)
    }
    if not found[0] or not found[1]:
        return CompressionModel(b"", b"", 0.0, 5.0 if found[1] else -5.0 if found[0] else 0.0)
    apart = lambda t: crc32(t.encode("utf-8", "replace")) % 3 == 0
    learnt = {q: [t for t in ts if not apart(t)] or ts for q, ts in found.items()}
    kept = {q: [t for t in ts if apart(t)] or ts for q, ts in found.items()}
    good, bad = _train(learnt[1], size), _train(learnt[0], size)
    with_good, with_bad = _compressor(good), _compressor(bad)
    x = np.array([size_difference(with_good, with_bad, t) for q in (0, 1) for t in kept[q]])
    y = np.array([q for q in (0, 1) for _ in kept[q]], float)
    slope, offset = fit_logistic(np.clip(x, -1, 1), y)
    return CompressionModel(good, bad, slope, offset)


def quality_score(model: CompressionModel, text: Column) -> Column:
    """The probability (0 to 1) that a text is good. Null counts as empty; an
    empty text gets the score of a size difference of zero."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = _compressor(model.good), _compressor(model.bad)
        for batch in batches:
            x = np.array([size_difference(good, bad, t) if t else 0.0 for t in batch], float)
            yield pd.Series(1 / (1 + np.exp(-(model.slope * np.clip(x, -1, 1) + model.offset))))

    return score(F.coalesce(text, F.lit("")))
