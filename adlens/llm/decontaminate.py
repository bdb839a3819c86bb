"""Finds benchmark text inside documents with a prefix-filtered set join.

Every window of an item's words that a document could repeat is keyed by the
one of its shingles that is rarest in the corpus.  Only places where a document
holds that shingle are candidates; the shingle's position gives the window's place
in the document, which must lie inside it, and the words are then compared one by one.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.shared import sized, stored

# ASCII characters other than digits and letters end a word; characters outside ASCII belong to it.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
# Item shingles looked for in one pass over the documents (a hash of 8 bytes each).
BLOCK_SHINGLES = 2_000_000
# Stands for a document itself among its shingles.
WHOLE = 0


def word_list(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; NULL and empty texts have none."""
    spaced = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase + SEPARATORS, string.ascii_lowercase + " " * len(SEPARATORS)
    )
    return F.array_remove(F.split(spaced, " "), "")


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """(words, items): each distinct window of the items' words, with the sorted ids of the items that hold it."""
    words = items.select(F.col("item_id").cast("string"), word_list(F.col("text")).alias("all_words")).filter(F.size("all_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all_words") - (window_words - 1), F.lit(1)))
    return (
        words.select("item_id", "all_words", F.explode(starts).alias("at"))
        .groupBy(F.slice("all_words", F.col("at"), F.lit(window_words)).alias("words"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )


def _shingle(words: str, place: str, length: int) -> Column:
    return F.xxhash64(*(F.get(words, F.col(place) + k) for k in range(length)))


def _item_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """(words, items, place, shingle) for every shingle of every window; a shorter window is one shingle."""
    rows = windows.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))).alias("place"))
    return rows.withColumn("shingle", _shingle("words", "place", shingle_words))


def _places(docs: DataFrame, keys: DataFrame, lengths: list[int], reach: int) -> DataFrame:
    """Places in documents that hold one of ``keys``, with the words up to ``reach`` before and after.

    Each document also has a row of its own, with the shingle ``WHOLE``.
    """
    texts = docs.select("doc_id", word_list(F.col("text")).alias("doc_words"))
    places = texts.select("doc_id", "doc_words", F.explode(F.sequence(F.lit(-1), F.size("doc_words") - 1)).alias("place"))
    hashes = [_shingle("doc_words", "place", length) for length in lengths]
    own = F.when(F.col("place") < 0, F.lit(WHOLE).cast("long"))
    if len(hashes) == 1:
        keyed = places.withColumn("shingle", F.coalesce(own, hashes[0]))
    else:
        keyed = places.withColumn("shingle", F.explode(F.when(own.isNull(), F.array(*hashes)).otherwise(F.array(own))))
    first = F.greatest(F.col("place") - reach, F.lit(0))
    around = F.when(F.col("place") >= 0, F.slice("doc_words", first + 1, F.lit(2 * reach + 1)))
    return keyed.join(F.broadcast(keys), "shingle").select(
        "doc_id", F.size("doc_words").alias("n_words"), "place", "shingle", first.alias("first"), around.alias("around")
    )


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 13, min_share: float = 0.05, shingle_words: int = 5) -> DataFrame:
    """One row (doc_id, n_words, n_hit, items, contaminated) per document of (doc_id, text).

    ``n_hit`` counts the words inside any repeated window of ``items`` (item_id, text)
    and ``items`` lists the ids whose windows occur, as sorted strings.  A document is
    contaminated if it has a hit and at least ``min_share`` of its words are hit.  An item of
    fewer words than a window is one window; items and documents without words match
    nothing.  Repeated items and windows count once.  Documents without an id cannot be
    matched and count as clean.  An empty table gives no rows.
    """
    windows = stored(item_windows(items, window_words))
    parts = stored(_item_shingles(windows, shingle_words))
    lengths = [r[0] for r in parts.select(F.least(F.size("words"), F.lit(shingle_words))).distinct().collect()]

    keys = stored(parts.select("shingle").distinct())
    blocks = max(1, -(-keys.count() // BLOCK_SHINGLES))
    whole = keys.sparkSession.range(1).select(F.lit(WHOLE).cast("long").alias("shingle"))
    found = [
        _places(docs, part.unionByName(whole) if block == 0 else part, sorted(lengths) or [shingle_words], window_words - 1)
        for block in range(blocks)
        for part in [keys.filter(F.pmod("shingle", F.lit(blocks)) == block)]
    ]
    places = stored(reduce(DataFrame.unionByName, found))
    shingled = places.filter("place >= 0")

    frequency = shingled.groupBy("shingle").count()
    rarest = (
        parts.join(frequency, "shingle", "left")
        .groupBy("words")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "shingle")).alias("key"), F.first("items").alias("items"))
        .filter("key.count > 0")
        .select("words", "items", F.col("key.place").alias("key_place"), "key.shingle")
    )
    start = F.col("place") - F.col("key_place")
    end = start + F.size("words")
    hits = (
        shingled.join(sized(stored(rarest), BLOCK_SHINGLES // 10), "shingle")
        .filter((start >= 0) & (end <= F.col("n_words")))
        .filter(F.slice("around", start - F.col("first") + 1, F.size("words")) == F.col("words"))
        .select("doc_id", start.alias("start"), end.alias("end"), "items")
    )
    so_far = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(so_far), F.col("start"))))
    per_doc = (
        hits.withColumn("fresh", fresh)
        .groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return places.filter("place < 0").join(per_doc, "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("long"), n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * min_share)).alias("contaminated"),
    )


def keep_uncontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, each row judged by its own text whatever its id."""
    key = F.xxhash64("text")
    found = contamination(docs.select(key.alias("doc_id"), "text").distinct(), items)
    return docs.join(sized(stored(found.filter("contaminated").select(F.col("doc_id").alias("text_key")))), key == F.col("text_key"), "left_anti")
