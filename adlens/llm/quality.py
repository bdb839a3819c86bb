"""Text quality scores from how well a text compresses with dictionaries of good and of bad text.

One Zstandard dictionary is built from text labelled good and one from equally many texts
labelled bad.  Text compresses best with the dictionary that it resembles, so
the difference of the two compressed sizes per byte tells the classes apart; a
rising curve fitted on other labelled rows turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.shared import arrow_slices

# Compressed sizes are taken piece by piece, so that a dictionary counts as much late in a text as early.
PIECE_BYTES = 2048


def _pieces(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, and the share of good texts at some size differences, between which it is interpolated."""

    good: bytes
    bad: bytes
    differences: tuple[float, ...]
    shares: tuple[float, ...]
    base_rate: float

    def score(self, differences: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(differences), self.base_rate, np.interp(differences, self.differences, self.shares))


class _SizeDifference:
    """How many bytes more a text takes with the bad dictionary than with the good one, per byte; NaN without characters."""

    def __init__(self, good: bytes, bad: bytes, level: int = 3):
        kinds = [zstandard.ZstdCompressionDict(d) if d else None for d in (bad, good)]
        self.bad, self.good = (zstandard.ZstdCompressor(level=level, dict_data=d) for d in kinds)

    def __call__(self, text: str | None) -> float:
        if not text:
            return float("nan")
        pieces = _pieces(text)
        bad, good = (sum(len(c.compress(p)) for p in pieces) for c in (self.bad, self.good))
        return (bad - good) / len(text.encode())


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; with too few samples to train on, their plain text."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def size_differences(docs: DataFrame, good: bytes, bad: bytes, *keep: str) -> DataFrame:
    """The ``keep`` columns of (text, ...) with ``difference``, which is NaN for texts without characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = _SizeDifference(good, bad)
        for batch in arrow_slices(batches):
            found = pa.array(map(difference, batch["text"].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), found], [*keep, "difference"])

    kept = docs.select(*keep, "text")
    types = "".join(f"`{c}` {kept.schema[c].dataType.simpleString()}, " for c in keep)
    return kept.mapInArrow(run, f"{types}difference double")


def _rising_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, base_rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Corners (x, share) of the never falling step curve nearest to ``y``; each step counts one more row of the base rate."""
    blocks: list[list[float]] = []
    for i in np.argsort(x, kind="stable"):
        blocks.append([x[i], x[i], weight[i] * y[i], weight[i]])
        while len(blocks) > 1 and (blocks[-2][1] == blocks[-1][0] or blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]):
            _, high, good, n = blocks.pop()
            blocks[-1][1:] = [high, blocks[-1][2] + good, blocks[-1][3] + n]
    low, high, good, n = np.array(blocks).T
    share = np.maximum.accumulate((good + base_rate) / (n + 1))
    return np.stack([low, high], axis=1).ravel(), np.repeat(share, 2)


def fit_quality(labelled: DataFrame, dictionary_rows: int = 2000, calibration_rows: int = 4000, dictionary_bytes: int = 112_640) -> QualityModel:
    """Fit on (text, good) and, if there, an id of each row; ``good`` is 1 or 0.

    Uses the whole texts of about ``dictionary_rows`` rows of each label for the dictionaries, equally many of both, and
    ``calibration_rows`` other rows of each label for the curve, or all there are.  A hash of the whole row draws both samples, so
    copies of a text that have ids of their own are drawn one by one and keep their share.
    Rows with a NULL label or an empty text are ignored.
    """
    rows = labelled.filter("good in (0, 1) and text != ''").select("text", F.col("good").cast("int"), F.xxhash64(*labelled.columns).alias("draw"))
    counts = {0: 0, 1: 0} | {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    base_rate = (counts[1] + 1) / (sum(counts.values()) + 2)

    def sample(half: int, size: int) -> DataFrame:
        there = F.when(F.col("good") == 1, max(1, counts[1] // 2)).otherwise(max(1, counts[0] // 2))
        return rows.filter((F.pmod("draw", F.lit(2)) == half) & (F.pmod(F.shiftright("draw", 1), there) < size))

    of_each = min(dictionary_rows, max(1, min(counts.values()) // 2))
    texts = sorted(sample(0, of_each).collect(), key=lambda r: r["draw"])
    good, bad = (_dictionary([p for r in texts if r["good"] == label for p in _pieces(r["text"])], dictionary_bytes) for label in (1, 0))
    seen = size_differences(sample(1, calibration_rows), good, bad, "good").toPandas()
    x, y = seen["difference"].to_numpy(float), seen["good"].to_numpy(float)
    if len(set(y)) < 2:
        return QualityModel(good, bad, (0.0,), (base_rate,), base_rate)
    # Both labels were sampled up to the same size; the weights restore their true shares.
    weight = np.where(y == 1, base_rate / y.mean(), (1 - base_rate) / (1 - y.mean()))
    differences, shares = _rising_curve(x, y, weight, base_rate)
    return QualityModel(good, bad, tuple(differences), tuple(shares), base_rate)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, text): the probability that the text is good.

    NULL and empty texts get the share of good rows in training.  Each row is
    scored on its whole text alone, so repeats score alike; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch["difference"].to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return size_differences(ids, model.good, model.bad, "doc_id").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """The rows whose text scores at least ``threshold``, whatever their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = _SizeDifference(model.good, model.bad)
        for batch in arrow_slices(batches):
            score = model.score(np.fromiter(map(difference, batch["text"].to_pylist()), float, len(batch)))
            yield batch.filter(pa.array(score >= threshold))

    return docs.mapInArrow(run, docs.schema)
