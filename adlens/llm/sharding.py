"""Shuffles a corpus that does not fit in memory and cuts it into shards of equal row counts.

The first pass scatters records into buckets by a seeded hash, each small enough for
one task's memory.  The second pass shuffles every bucket in memory and lays the
buckets end to end.  Both passes are uniform, so the whole order is, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.shared import sized, stored

# So that a small corpus, too, is shuffled by many tasks.
LEAST_BUCKETS = 64


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 17, bucket_bytes: int = 16 * 2**20) -> DataFrame:
    """``doc_id`` and ``text`` of every document with its ``shard`` (from 0) and ``slot``, its place in the shard.

    Shards differ by at most one row.  The same rows and arguments give the same
    order on any cluster: buckets are sorted by doc_id and text before they are shuffled, and one
    partition always holds the same buckets.  NULL texts are kept.  The id should
    identify a document: rows that repeat an id share a bucket.  With fewer rows than shards some shards are empty.
    """
    rows = docs.select("doc_id", "text")
    total_bytes = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    buckets = max(LEAST_BUCKETS, -(-total_bytes // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)).cast("int").alias("bucket")

    sizes = rows.select(bucket).groupBy("bucket").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("bucket", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("bucket_start")))
    total = starts.agg(F.sum("n")).first()[0] or 0

    piles = (
        rows.select(bucket, F.struct("doc_id", "text").alias("record"))
        .repartition(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("record")).alias("records"))
        .sortWithinPartitions("bucket")
    )
    shuffled = piles.select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    placed = shuffled.join(sized(starts), "bucket").withColumn("position", F.col("bucket_start") + F.col("place"))
    # Shard s holds the positions from ceil(s * total / shards) on.
    shard = F.floor(F.expr(f"position * {shards} div {max(total, 1)}"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).select(
        "record.doc_id", "record.text", "shard", (F.col("position") - first).alias("slot")
    )


def write_shards(shards: DataFrame, path: str) -> None:
    """Write the shards as Parquet folders ``shard=N`` under ``path``, rows in the order of their slots."""
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
