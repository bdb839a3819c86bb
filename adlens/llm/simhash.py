"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of the document's shingle
hashes.  To find all fingerprints within ``radius`` bits, every bit position
gets a non-zero vector of ``radius + 1`` bits, and table ``v`` keeps the positions
whose vector has an odd product with ``v``.  For any ``radius`` differing positions
some ``v`` is orthogonal to all their vectors, so every close pair agrees on all
kept bits of at least one of the ``2^(radius+1) - 1`` tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import component_roots
from adlens.llm.shared import arrow_slices, sized, stored
from adlens.session import ensure_checkpoint_dir

BITS = 64
# Buckets up to this size are compared row against row; larger ones are searched from linked rows on.
SMALL_BUCKET = 32
ROW = "row_of_near_copies"


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text as an unsigned 64-bit integer; a text without words has zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)))] or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), "<u8", len(shingles))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, bits) of every document's whole text; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            texts = batch.column("text").to_pylist()
            bits = np.fromiter((fingerprint(t, shingle_words, seed) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """The bit masks of the tables: any ``radius`` positions are all left out by at least one mask."""
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if ((i % vectors + 1) & table).bit_count() % 2)
        for table in range(1, vectors + 1)
    ]


def _forest(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly what all links within ``radius`` would join, at most one per row."""
    rest, froms, tos = np.arange(len(bits)), [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= radius
            found, rest = rest[near], rest[~near]
            queue.extend(found)
            froms.append(np.full(len(found), at))
            tos.append(found)
    return (np.concatenate(froms), np.concatenate(tos)) if froms else (rest, rest)


def _bucket_links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links inside the buckets of ``rows``, which are sorted by bucket and hold whole buckets."""
    bits, ids = rows["bits"].to_numpy(np.int64).view(np.uint64), rows["rep"].to_numpy()
    starts = np.flatnonzero(np.r_[True, (np.diff(rows["place"]) != 0) | (np.diff(rows["kept"]) != 0)])
    sizes = np.diff(np.r_[starts, len(rows)])
    bucket = np.repeat(np.arange(len(starts)), np.where(sizes <= SMALL_BUCKET, sizes, 0))
    small = np.flatnonzero(np.repeat(sizes <= SMALL_BUCKET, sizes))
    froms, tos = [], []
    for step in range(1, min(SMALL_BUCKET, len(small))):
        a, b = small[:-step], small[step:]
        near = (bucket[step:] == bucket[:-step]) & (np.bitwise_count(bits[a] ^ bits[b]) <= radius)
        froms.append(a[near])
        tos.append(b[near])
        if not (bucket[step:] == bucket[:-step]).any():
            break
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        a, b = _forest(bits[start : start + size], radius)
        froms.append(a + start)
        tos.append(b + start)
    at, to = (np.concatenate(x).astype(int) if x else np.zeros(0, int) for x in (froms, tos))
    return pd.DataFrame({"a": ids[at], "b": ids[to]})


def fingerprint_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between rows of (rep, bits), one per fingerprint, that connect all pairs within ``radius`` bits."""
    masks = F.array(*(F.lit(m - 2**BITS if m >= 2 ** (BITS - 1) else m) for m in covering_masks(radius)))
    buckets = distinct.select("rep", "bits", F.posexplode(masks).alias("place", "mask")).select(
        "place", F.col("bits").bitwiseAND(F.col("mask")).alias("kept"), "rep", "bits"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held["place"] == held["place"].iloc[-1]) & (held["kept"] == held["kept"].iloc[-1])
            whole, held = held[~last], held[last]
            if len(whole):
                yield _bucket_links(whole, radius)
        if held is not None and len(held):
            yield _bucket_links(held, radius)

    return buckets.repartition("place", "kept").sortWithinPartitions("place", "kept").mapInPandas(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3, seed: int = 42) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id that can be reached.  Copies share
    a fingerprint and enter the search once.  Documents without words (NULL and
    empty texts) have fingerprint zero and are linked like any other.  Rows that
    repeat a doc_id keep a row each.  Extra columns are ignored; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = stored(fingerprints(docs, shingle_words, seed))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("rep"))
    roots = component_roots(fingerprint_links(distinct, radius).distinct())
    merged = distinct.join(roots, distinct["rep"] == roots["node"], "left").select("bits", F.coalesce("root", "rep").alias("component_id"))
    return marked.join(merged, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id, or any if none has an id.

    Rows are told apart by a number of their own, so rows without an id or with a repeated one are judged like all others.
    """
    rows = stored(docs.withColumn(ROW, F.monotonically_increasing_id()))
    groups = stored(near_duplicate_groups(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle_words, radius))
    # Only rows of groups with several rows are looked at again.
    several = stored(groups.filter("doc_id != component_id").select("component_id").distinct())
    members = stored(groups.select(F.col("doc_id").alias(ROW), "component_id").join(sized(several), "component_id"))
    ids = members.join(rows.select(ROW, "doc_id"), ROW)
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", ROW))[ROW].alias(ROW))
    extra = stored(members.select(ROW).join(first.select(ROW), ROW, "left_anti"))
    return rows.join(sized(extra), ROW, "left_anti").select(docs.columns)
