"""Finds stretches of text that repeat themselves at a fixed distance, such as looped lines or stuck generators.

A run is a longest stretch of words in which words ``period`` apart are equal and which holds at
least two periods, so each of its words occurs in it twice.  Words that are too rare for that cut the
text into segments; within a smaller segment more words are too rare, so it is cut again until
nothing changes.  Little ordinary text survives, and only what does is compared with itself at every distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.shared import arrow_slices

# Places compared at a time; bounds the memory that a very long text takes.
PROBES = 2**20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def repetitive_segments(codes: np.ndarray, text: np.ndarray, min_words: int) -> np.ndarray:
    """(first, end) of the stretches of one text in which every word occurs at least twice, and at least ``min_words`` long.

    ``codes`` numbers the words of many texts one after the other, ``text`` says to which text each belongs.
    """
    place, segment = np.arange(len(codes)), text
    while len(place):
        _, own, counts = np.unique(segment * (codes.max() + 1) + codes[place], return_inverse=True, return_counts=True)
        often = counts[own] > 1
        near, segment = place[often], segment[often]
        segment = np.cumsum(np.r_[True, (np.diff(near) != 1) | (np.diff(segment) != 0)][: len(near)]) - 1
        long = np.bincount(segment, minlength=1)[segment] >= min_words
        if long.all() and often.all():
            first = np.flatnonzero(np.r_[True, np.diff(segment) != 0])
            return np.stack([place[first], np.r_[place[first[1:] - 1], place[-1]] + 1], axis=1)
        place, segment = near[long], segment[long]
    return np.zeros((0, 2), np.int64)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements are equal from the start on, looking at ever larger parts."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        other = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, 2 * step
    return n


def _probes(codes: np.ndarray, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(lag, place) where a few words around ``place`` recur ``lag`` words later, lags ascending.

    A run of period q repeats itself over at least q words and so at some multiple of q,
    which leaves few places to look at for large lags.
    """
    n, size = len(codes), max(1, (min_words // 2 + 1) // 2)
    grams = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        grams = (grams ^ codes[k : n - size + 1 + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    lags = np.arange(1, n // 2 + 1)
    places = (n - 1) // lags
    parts = np.cumsum(places) // PROBES
    for part in range(parts[-1] + 1):
        low, high = np.searchsorted(parts, (part, part + 1))
        lag, ends = np.repeat(lags[low:high], places[low:high]), np.cumsum(places[low:high])
        place = (np.arange(len(lag)) - np.repeat(ends - places[low:high], places[low:high])) * lag
        last = len(grams) - 1
        after = (place + lag <= last) & (grams[np.minimum(place, last)] == grams[np.minimum(place + lag, last)])
        back = np.maximum(place - size + 1, 0)
        before = (place >= size - 1) & (grams[back] == grams[np.minimum(back + lag, last)])
        same = after | before
        yield lag[same], place[same]


def segment_runs(codes: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in ``codes``, by period."""
    runs: list[tuple[int, int, int]] = []

    def inside(lag: np.ndarray, place: np.ndarray, run: tuple[int, int, int]) -> np.ndarray:
        # Here a multiple of the run's period shows the same run once more.
        start, length, period = run
        return (lag % period == 0) & (place >= start) & (place + lag < start + length)

    for lag, place in _probes(codes, min_words):
        known = np.zeros(len(lag), bool)
        for run in runs:
            known |= inside(lag, place, run)
        lag, place = lag[~known], place[~known]
        done = np.zeros(len(lag), bool)
        for i in range(len(lag)):
            if done[i]:
                continue
            q, at = int(lag[i]), int(place[i])
            end = at + _agree(codes[at:-q], codes[at + q :])
            start = at - _agree(codes[:at][::-1], codes[q : at + q][::-1])
            same_lag = slice(i, np.searchsorted(lag, q, "right"))
            done[same_lag] |= (place[same_lag] >= start) & (place[same_lag] < end)
            run = (start, end + q - start, q)
            if run[1] >= max(min_words, 2 * q):
                runs.append(run)
                rest = slice(i, np.searchsorted(lag, run[1]))
                done[rest] |= inside(lag[rest], place[rest], run)
    return runs


def _runs_of_texts(texts: list[list[bytes]], min_words: int) -> list[list[tuple[int, int, int]]]:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    numbers = _Numbers()
    codes = np.fromiter((numbers[w] for words in texts for w in words), np.int64, sizes.sum())
    owner, starts, found = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes, [[] for _ in texts]
    for first, end in repetitive_segments(codes, owner, min_words):
        text = owner[first]
        shift = int(first - starts[text])
        found[text].extend((start + shift, length, period) for start, length, period in segment_runs(codes[first:end], min_words))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that only repeat a run's first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        start, length, period = np.array(runs).T
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """(doc_id, text, n_words, runs) for every row of (doc_id, text).

    ``runs`` lists (start, length, period), in words from 0, by start and period: every stretch of at least ``min_words``
    words and two periods that no neighbouring word continues, with the smallest period it has.  ``text`` holds the
    words, joined by one space, without those that a run repeats after its first period.  Words are
    divided by ASCII white space and compared as they are.  NULL and empty texts have no words and no runs; rows with NULL or repeated
    ids are searched each; other columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            texts = [(text or "").encode().split() for text in batch["text"].to_pylist()]
            found = _runs_of_texts(texts, min_words)
            rows = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(_collapsed, texts, found), pa.string()), pa.array(map(len, texts), pa.int64()), pa.array(rows, pa.list_(RUN))],
                ["doc_id", "text", "n_words", "runs"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, text string, n_words long, runs array<struct<start: long, length: long, period: long>>"
    )
