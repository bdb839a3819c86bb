"""Packs documents into fixed token windows that keep each source's share of the corpus.

Every source is a queue of tokens.  Deficit round-robin deals the queues out in
slots of equal length: each round gives a source credit in proportion to its
weight, it sends as many slots as its credit covers, and the rest of the credit
is its deficit for the next round, whatever window or partition that falls into.
Sources start with different deficits, so that the many that have less than a slot are spread over the whole stream.
With slots of one length the round of a source's n-th slot follows from n alone, so the
packed stream is the slots sorted by round and source.  A sort by ranges and the
lengths of the ranges before give each piece its place, for any number of sources.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.shared import sized, slices, stored
from adlens.llm.tokens import TokenEncoder

def encode_documents(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """(part, source, doc_id, before, n_tokens, ids): ``before`` counts the source's earlier tokens in its part.

    ``ids`` holds little-endian 32-bit ids if the vocabulary needs them, else 16-bit ones.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sent = TokenEncoder(path), {}
        end = np.array([end_id], encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        for batch in slices(batches):
            ids = [encoder.encode(text) + end for text in batch["text"]]
            sizes = [len(x) // encoder.dtype.itemsize for x in ids]
            before = []
            for source, size in zip(batch["source"], sizes):
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + size
            yield pd.DataFrame({"part": part, "source": batch["source"], "doc_id": batch["doc_id"], "before": before, "n_tokens": sizes, "ids": ids})

    return docs.mapInPandas(run, "part int, source string, doc_id string, before long, n_tokens long, ids binary")


def slot_pieces(docs: DataFrame, slot: int) -> DataFrame:
    """(row, late, round, source, start, low, length): the documents cut where slots of their source end.

    ``docs`` has (row, source, start, n_tokens, total, late, share), ``start`` and ``total`` in tokens of the source; ``low`` counts from the document's start.
    """
    numbers = F.expr(f"sequence(start div {slot}, (start + n_tokens - 1) div {slot})")
    cut = docs.withColumn("slot", F.explode(numbers)).withColumn("from", F.greatest("start", F.col("slot") * slot))
    # The part of a slot that the source had to its credit at the start, the same for all its slots.
    credit = (F.pmod(F.xxhash64("source"), F.lit(2**20)) + 0.5) / 2**20
    filled = F.least(F.lit(1.0), F.col("total") / slot - F.col("slot"))
    end = F.least(F.col("start") + F.col("n_tokens"), (F.col("slot") + 1) * slot)
    return cut.select(
        "row", "late", F.ceil((F.col("slot") + (1 - credit) * filled) / F.col("share")).alias("round"), "source",
        F.col("from").alias("start"), (F.col("from") - F.col("start")).alias("low"), (end - F.col("from")).alias("length"),
    )


def stream_places(pieces: DataFrame) -> DataFrame:
    """(row, low, length, place): where each piece starts in the stream sorted by round, source and start, late sources last."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, sent = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = sent + batch["length"].cumsum()
            yield batch[["row", "low", "length"]].assign(part=part, place=ends - batch["length"])
            sent = int(ends.iloc[-1]) if len(ends) else sent

    order = ("late", "round", "source", "start")
    ranges = pieces.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.mapInPandas(run, "row long, low long, length long, part int, place long"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("part").agg(F.sum("length").alias("n"))
    starts = stored(sums.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    return placed.join(F.broadcast(starts), "part").select("row", "low", "length", (F.col("place") + F.col("part_start")).alias("place"))


def _joined(low: np.ndarray, length: np.ndarray, place: np.ndarray, window: int) -> np.ndarray:
    """Rows (first token, length, place in the stream) of a document's pieces, joined where they meet within a window."""
    room = window - place % window
    over = length > room
    low, place = np.append(low, (low + room)[over]), np.append(place, (place + room)[over])
    length = np.append(np.minimum(length, room), (length - room)[over])
    order = np.argsort(low)
    low, length, place = low[order], length[order], place[order]
    joined = np.r_[False, (place[1:] == place[:-1] + length[:-1]) & (place[1:] % window != 0)]
    first = np.flatnonzero(~joined)
    return np.stack([low[first], np.add.reduceat(length, first), place[first]])


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    weights: dict[str, float] | None = None,
    window: int = 2048,
    slot: int = 256,
    end_id: int = 1,
    vocabulary: str = "byte_bpe_50k.tiktoken",
) -> DataFrame:
    """Pieces (doc_id, source, start, ids, doc_tokens, sequence_id, offset) of all documents in windows of ``window`` tokens.

    ``weights`` are the target token shares of the sources; by default each
    source has its share of the corpus, so that all run out together.  At any
    point of the packed stream a source is less than a slot off its share.  A source that runs
    out leaves its place to the others; those without a weight follow at the end, by their size; none is dropped or repeated.  Only the
    last window can be short.  ``ids`` are 32-bit integers, ``end_id`` after each document included.

    A NULL source is a source of its own (the empty name); NULL and empty texts are one
    ``end_id``; repeated rows are packed each; an empty table gives no rows.
    """
    if window % slot:
        raise ValueError("window must be a multiple of slot")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary)
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    encoded = encode_documents(docs.select(F.col("doc_id").cast("long").cast("string"), "text", source.alias("source")), path, end_id)
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()))

    parts = encoded.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    of_source = Window.partitionBy("source")
    earlier = of_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("source_start"), F.sum("n").over(of_source).alias("total"))
    given = F.create_map(*(F.lit(x) for name, weight in (weights or {}).items() for x in (name, float(weight))))
    target = F.coalesce(F.element_at(given, F.col("source")), F.lit(0.0)) if weights else F.col("total")
    late = (target <= 0).alias("late")
    parts = stored(parts.select("*", late, F.when(target > 0, target).otherwise(F.col("total")).cast("double").alias("weight")))
    sums = {r["late"]: r["w"] for r in parts.filter("source_start = 0").groupBy("late").agg(F.sum("weight").alias("w")).collect()}
    share = F.col("weight") / F.when(F.col("late"), F.lit(sums.get(True, 1.0))).otherwise(F.lit(sums.get(False, 1.0)))
    starts = encoded.select("row", "source", "part", "before", "n_tokens").join(sized(parts), ["source", "part"])
    pieces = slot_pieces(starts.withColumns({"start": F.col("source_start") + F.col("before"), "share": share}), slot)
    places = stream_places(pieces).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("low", "length", "place"))).alias("p"))
    id_type = TokenEncoder(path, 0).dtype

    columns = ["doc_id", "source", "n_tokens", "ids", "low", "length", "place"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            out = []
            for doc, source, size, ids, *pieces in zip(*(batch[c] for c in columns)):
                wide = np.frombuffer(ids, id_type).astype("<u4").tobytes()
                for low, length, place in _joined(*pieces, window).T.tolist():
                    out.append((doc, source, low, length, wide[4 * low : 4 * (low + length)], size, place // window, place % window))
            yield pd.DataFrame(out, columns=["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = encoded.join(places, "row").select(*columns[:4], "p.low", "p.length", "p.place")
    # Ids pass through workers as text, since pandas rounds large ones beside a NULL.
    packed = placed.mapInPandas(
        run, "doc_id string, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))
