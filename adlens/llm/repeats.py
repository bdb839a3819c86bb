"""Removes passages that an earlier document already has, by seeding and extending matches.

A passage counts from ``min_words`` words on.  Every window of that length chooses an anchor,
its shingle with the smallest hash, so equal windows share their anchor wherever they
stand.  Documents meet on anchors.  A match is first extended over all neighbouring
windows with the same anchor at once; only where these differ between documents is the
repeat's exact end found, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.shared import arrow_slices, slices, stored

BASE = 0x9E3779B97F4A7C15  # any odd number; odd numbers can be inverted modulo 2^64
KEPT_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < KEPT_WORDS:
            self[word] = value
        return value


class RollingHash:
    """64-bit hashes of any word ranges of a text, each in constant time."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)
    known = _WordHashes()

    def __init__(self, words: list[bytes]):
        own, n = type(self), len(words) + 1
        if n > len(own.powers):
            size = 2 * n
            own.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)], dtype=np.uint64)
            own.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(BASE, -1, 2**64), np.uint64)], dtype=np.uint64)
        hashes = np.fromiter(map(own.known.__getitem__, words), np.uint64, len(words))
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * own.inverses[: len(words)], dtype=np.uint64)]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.powers[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (x ^ (x >> np.uint64(32))).view(np.int64)


def _windows_by_anchor(hashes: RollingHash, n_words: int, min_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, first window, last window) for each run of windows that choose the same anchor."""
    starts = np.arange(n_words - anchor_words + 1)
    grams = hashes.of(starts, starts + anchor_words)
    chosen = np.concatenate(
        [
            at + part.argmin(1) + np.arange(len(part))
            for at in range(0, n_words - min_words + 1, 4096)
            for part in [sliding_window_view(grams, min_words - anchor_words + 1)[at : at + 4096]]
        ]
    )
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    return grams[chosen[first]], first, np.r_[first[1:], len(chosen)] - 1


def _runs(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """(doc_id, row, anchor, run, first, last): runs of windows per anchor; ``run`` is the hash of all their words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            out = []
            for doc, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                words = (text or "").encode().split()
                if len(words) >= min_words:
                    hashes = RollingHash(words)
                    anchor, first, last = _windows_by_anchor(hashes, len(words), min_words, anchor_words)
                    out.append((np.full(len(first), doc), np.full(len(first), row), anchor, hashes.of(first, last + min_words), first, last))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 6
            yield pd.DataFrame(dict(zip(("doc_id", "row", "anchor", "run", "first", "last"), columns)))

    return docs.mapInPandas(run, "doc_id long, row long, anchor long, run long, first int, last int")


def _single_windows(texts: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, row, anchor, window, first) for every window in the ``runs`` of each text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            out = []
            for doc, row, text, runs in zip(batch["doc_id"], batch["row"], batch["text"], batch["runs"]):
                hashes = RollingHash(text.encode().split())
                anchor, first, last = (np.array([r[k] for r in runs], np.int64) for k in ("anchor", "first", "last"))
                sizes = last - first + 1
                starts = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                out.append((np.full(len(starts), doc), np.full(len(starts), row), np.repeat(anchor, sizes), hashes.of(starts, starts + min_words), starts))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
            yield pd.DataFrame(dict(zip(("doc_id", "row", "anchor", "window", "first"), columns)))

    return texts.mapInPandas(run, "doc_id long, row long, anchor long, window long, first int")


def repeated_ranges(docs: DataFrame, min_words: int = 50, anchor_words: int = 20) -> DataFrame:
    """(doc_id, row, first, last): windows ``first`` to ``last`` of a row of (doc_id, row, text) also start in one with a smaller doc_id."""
    runs = stored(_runs(docs, min_words, anchor_words))
    # Both sides of each join below are shuffled for it alone, so that a hot anchor's part can be split.
    owners = stored(runs.groupBy("anchor", "run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last_doc")))
    # Anchors in one document only have no match to extend.
    anchors = owners.groupBy("anchor").agg(F.min("owner").alias("low"), F.max("last_doc").alias("high"), F.count("*").alias("n_runs"))
    shared = stored(anchors.filter("low < high").select("anchor", (F.col("n_runs") > 1).alias("differs")))
    matches = stored(owners.join(shared, "anchor").select("anchor", "run", "owner", "differs"))
    matched = stored(runs.join(matches, ["anchor", "run"]))

    # The owner of a run is its first document.  If its anchor has other runs, part of the run may occur before.
    edges = matched.filter("differs and doc_id = owner").groupBy("doc_id", "row").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
    windows = stored(_single_windows(docs.join(edges, ["doc_id", "row"]), min_words))
    earliest = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    single = windows.join(stored(earliest), ["anchor", "window"]).filter("doc_id > low")
    return matched.filter("doc_id > owner").select("doc_id", "row", "first", "last").unionByName(single.select("doc_id", "row", "first", F.col("first").alias("last")))


def without_repeats(docs: DataFrame, min_words: int = 50, anchor_words: int = 20) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each document without the passages that an earlier one has.

    A word goes if any window of ``min_words`` words that covers it also starts in a
    document with a smaller doc_id; all windows are judged on the input.  ``text``
    holds the words that stay, joined by one space.  Words are divided by ASCII white space and compared as
    they are.  Repeats inside one document stay, as do those between rows that share a doc_id.  Rows without
    an id come before and after no other, so they stay whole.  NULL and empty texts have no words; an empty table gives no rows.
    """
    # Rows are told apart by id and text, so that rows that share an id are cut each by its own passages.
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row"), "text")
    ranges = stored(repeated_ranges(texts.filter("doc_id is not null"), min_words, anchor_words))
    cuts = ranges.groupBy("doc_id", "row").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))

    def kept(text: str | None, cuts: list[dict] | None) -> tuple[str, int, int]:
        words = (text or "").encode().split()
        n = len(words)
        if cuts is not None:
            change = np.zeros(n + 1, np.int64)
            np.add.at(change, [c["first"] for c in cuts], 1)
            np.add.at(change, [c["last"] + min_words for c in cuts], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        return b" ".join(words).decode(), n, n - len(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            out = map(kept, batch.column("text").to_pylist(), batch.column("cuts").to_pylist())
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "text", "n_words", "n_removed"])

    return texts.join(cuts, ["doc_id", "row"], "left").mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")
