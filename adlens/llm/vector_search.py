"""Exact top-k search by inner product with vector-approximation files.

Vectors are approximated in blocks, each with a coarse grid: every component is stored as the
number of its cell, in one byte.  The cells bound a vector's score from both sides.  A first scan of
these small blocks finds, for each query, a score that k vectors reach for certain; a second one
lists the vectors whose bounds allow as much.  Exact vectors are kept apart and read only for
listed vectors whose score is still open, best bounds first, until the k-th result is certain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.shared import sized, stored

# Bytes of exact vectors that one block stands for, and query blocks that are sent to every executor at once.
BLOCK_BYTES = 2 * 2**20
PASS_BLOCKS = 16
# Listed vectors up to which they are sent to the exact ones (about 40 bytes each).
SENT_ROWS = 500_000


def _blocks(vectors: DataFrame, pack: Callable[[pd.DataFrame, np.ndarray], dict], schema: str, block_bytes: int) -> DataFrame:
    """``pack(rows, matrix)`` for each block of vectors of one length, numbered by ``block``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = []
            for dim, rows in batch.groupby(batch["vector"].map(len)):
                size = max(1, block_bytes // (8 * dim))
                for at in range(0, len(rows), size):
                    part = rows.iloc[at : at + size]
                    packed.append({"dim": dim} | pack(part, np.stack(part["vector"].to_numpy()).astype(np.int64)))
            yield pd.DataFrame(packed, columns=[c.split()[0] for c in schema.split(", ")])

    return stored(vectors.mapInPandas(run, schema).withColumn("block", F.monotonically_increasing_id()))


def approximate(vectors: DataFrame, k: int, block_bytes: int = BLOCK_BYTES, bits: int = 6) -> DataFrame:
    """Blocks (dim, places, ids, low, step, cells, block) of (place, vec_id, vector: array<long>).

    ``cells`` numbers cells of width ``step`` from ``low`` on.  Of equal vectors in a block only the ``k + 1``
    smallest ids are kept: ties go to the smaller id, so no others can be among the k best of any query.
    """

    def pack(rows: pd.DataFrame, exact: np.ndarray) -> dict:
        ids, places = rows["vec_id"].to_numpy(np.int64), rows["place"].to_numpy(np.int64)
        same = np.unique(exact, axis=0, return_inverse=True)[1].ravel()
        rows_of = pd.DataFrame({"same": same, "id": ids})
        kept = np.flatnonzero(rows_of.groupby("same")["id"].rank("dense") <= k + 1)
        exact, ids, places = exact[kept], ids[kept], places[kept]
        low = exact.min(0)
        step = np.maximum(1, -(-(exact.max(0) - low + 1) // 2**bits))
        parts = {"places": places, "ids": ids, "low": low, "step": step, "cells": ((exact - low) // step).astype(np.uint8)}
        return {name: part.tobytes() for name, part in parts.items()}

    return _blocks(vectors, pack, "dim int, places binary, ids binary, low binary, step binary, cells binary", block_bytes)


def _rank(groups: np.ndarray) -> np.ndarray:
    """The place, from 0, of each element in its group; equal groups stand together."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, int)
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))


def _bounds(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """(row, first query, low, high) for some queries at a time: whole numbers between which their scores with a block's vectors lie.

    Sums of doubles are exact for whole numbers below 2^53.  A query's own vector gets minus infinity.
    """
    for batch in batches:
        for row in batch.itertuples(index=False):
            whole = lambda raw, kind=np.int64: np.frombuffer(raw, kind).reshape(-1, row.dim).astype(float)
            step, ids, me = whole(row.step)[0], np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
            # Twice the middle of each cell, so that halves do not occur.
            centre = (2 * whole(row.low)[0] + step - 1 + 2 * step * whole(row.cells, np.uint8)).T
            queries = whole(row.queries)
            for at in range(0, len(queries), 256):
                part = queries[at : at + 256]
                middle, slack = part @ centre, (np.abs(part) @ (step - 1))[:, None]
                middle[me[at : at + 256, None] == ids] = -np.inf
                yield row, at, np.ceil((middle - slack) / 2), np.floor((middle + slack) / 2)


def _sure_scores(k: int) -> Callable:
    """For each query of a block, the ``k`` largest scores that vectors of another block reach for certain."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, at, low, _ in _bounds(batches):
            best = np.partition(low, -k, axis=1)[:, -k:] if low.shape[1] > k else low
            query, place = np.nonzero(np.isfinite(best))
            yield pd.DataFrame({"query_block": row.query_block, "query": at + query, "low": best[query, place].astype(np.int64)})

    return run


def _candidates(k: int) -> Callable:
    """The vectors that can reach the ``sure`` score of a query."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, at, low, high in _bounds(batches):
            ids, places, me = (np.frombuffer(x, np.int64) for x in (row.ids, row.places, row.query_ids))
            sure = np.full(len(me), -np.inf)
            if row.asked is not None:
                sure[np.asarray(row.asked, int)] = row.sure
            query, at_vector = np.nonzero((high >= sure[at : at + 256, None]) & np.isfinite(high))
            low, high = low[query, at_vector], high[query, at_vector]
            order = np.lexsort((ids[at_vector], -high, query))
            # If the bounds of a query meet, its k best in this block are known already.
            order = order[(low[order] < high[order]) | (_rank(query[order]) < k)]
            query, at_vector = query[order], at_vector[order]
            yield pd.DataFrame(
                {"query_id": me[at + query], "place": places[at_vector], "vec_id": ids[at_vector], "low": low[order].astype(np.int64), "high": high[order].astype(np.int64)}
            )

    return run


def _list_candidates(blocks: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, place, vec_id, low, high) for the query blocks ``asked``, of which there are at most ``PASS_BLOCKS``."""
    sure = blocks.join(F.broadcast(asked), "dim").mapInPandas(_sure_scores(k), "query_block long, query int, low long")
    best = Window.partitionBy("query_block", "query").orderBy(F.desc("low"))
    kth = sure.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k)
    limits = kth.groupBy("query_block").agg(F.sort_array(F.collect_list(F.struct("query", "low"))).alias("sure"))
    limited = asked.join(limits, "query_block", "left").select(*asked.columns, F.col("sure.query").alias("asked"), F.col("sure.low").alias("sure"))
    return blocks.join(F.broadcast(limited), "dim").mapInPandas(_candidates(k), "query_id long, place long, vec_id long, low long, high long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``, its own id left out.

    Both hold (vec_id, vector: array<long>).  Returns (query_id, rank from 1, vec_id,
    score); ties go to the smaller vec_id, and a query with fewer candidates gets all of them.
    Rows with a NULL id, vector or component take no part; a query meets only vectors of its own length.
    Rows of ``vectors`` that repeat an id are results of their own; a repeated query is asked once, with the smallest of its vectors.
    """
    whole = F.col("vector").isNotNull() & F.col("vec_id").isNotNull() & ~F.exists("vector", F.isnull) & (F.size("vector") > 0)
    exact = stored(vectors.filter(whole).select(F.monotonically_increasing_id().alias("place"), F.col("vec_id").cast("long"), "vector"))
    single = stored(queries.filter(whole).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector")))

    blocks = approximate(exact, k, block_bytes)
    spread = blocks.repartition(max(1, min(blocks.count(), 10_000)), "block")
    pack = lambda rows, matrix: {"query_ids": rows["vec_id"].to_numpy(np.int64).tobytes(), "queries": matrix.tobytes()}
    asked = _blocks(single, pack, "dim int, query_ids binary, queries binary", block_bytes).withColumnRenamed("block", "query_block")
    # One narrow row per query block is numbered; the vectors themselves never meet in one task.
    order = stored(asked.select("query_block", (F.row_number().over(Window.orderBy("query_block")) - 1).alias("n")))
    of_pass = lambda p: asked.join(F.broadcast(order.filter(F.expr(f"n div {PASS_BLOCKS} = {p}"))), "query_block").drop("n")
    listed = stored(*(_list_candidates(spread, of_pass(p), k) for p in range(max(1, -(-order.count() // PASS_BLOCKS)))))

    product = F.aggregate(F.zip_with("vector", "query", lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
    asked_for = single.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    def read(part: DataFrame) -> DataFrame:
        found = exact.select("place", "vector").join(sized(stored(part.select("query_id", "place", "vec_id")), SENT_ROWS), "place")
        return found.join(asked_for, "query_id").select("query_id", "vec_id", product.alias("score"))

    # What is open among the 2k best bounds is read first; the k-th score then rules out most of the others.
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("high"), "vec_id")
    ranked = listed.withColumn("turn", F.row_number().over(by_bound))
    first = read(ranked.filter(f"low < high and turn <= {2 * k}"))
    known = stored(listed.filter("low = high").select("query_id", "vec_id", F.col("low").alias("score")).unionByName(first))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranks = lambda scores: scores.withColumn("rank", F.row_number().over(best))
    kth = ranks(known).filter(F.col("rank") == k).select("query_id", "score")
    rest = read(ranked.filter(f"low < high and turn > {2 * k}").join(kth, "query_id").filter("high >= score"))
    return ranks(known.unionByName(rest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
