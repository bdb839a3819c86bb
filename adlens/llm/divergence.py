"""Audits how the sources of each language differ in the terms they use.

Counting shuffles a term's 64-bit digest instead of its text.  The smallest and the largest text of
each kept digest tell whether several terms share it; only those are counted again by text.
Text is joined back to the few terms that are reported.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.shared import sized, stored

# ASCII characters other than letters end a term; characters outside ASCII belong to it.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalpha())
SPACED = bytes.maketrans((string.ascii_uppercase + SEPARATORS).encode(), (string.ascii_lowercase + " " * len(SEPARATORS)).encode())
# Distinct terms that a worker gathers before it passes them on.
HELD_TERMS = 500_000
# Probabilities are counted in parts of this.
SCALE = 10**9
# Term and source pairs that a worker compares at a time, and parts of a language at least.
CELLS, PARTS = 2**22, 8


def _term_documents(docs: DataFrame, digest_bits: int) -> DataFrame:
    """(lang, digest, term, n_docs): in how many documents of a part of the table each term occurs."""
    cut = 64 - digest_bits

    def rows(seen: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in seen.items():
            terms = list(counts)
            digests = np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms)).view(np.int64) >> cut
            columns = [pa.array([lang]).take(pa.array(np.zeros(len(terms), np.int8))), pa.array(digests), pa.array(terms, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["lang", "digest", "term", "n_docs"])
        seen.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                seen[lang].update(set(text.as_py().encode().translate(SPACED).split()))
                if len(seen[lang]) > HELD_TERMS:
                    yield from rows(seen)
        yield from rows(seen)

    return docs.select("lang", "text").mapInArrow(run, "lang string, digest long, term string, n_docs long")


def _occurrences(docs: DataFrame, digest_bits: int) -> DataFrame:
    """(lang, source, term, digest) for every term in every text."""
    spaced = F.translate("text", string.ascii_uppercase + SEPARATORS, string.ascii_lowercase + " " * len(SEPARATORS))
    terms = docs.select("lang", "source", F.explode(F.split(spaced, " ")).alias("term")).filter("term != ''")
    return terms.withColumn("digest", F.shiftright(F.xxhash64("term"), 64 - digest_bits))


def term_counts(docs: DataFrame, min_docs: int = 30, digest_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, source, digest, part, n) of the terms in at least ``min_docs`` documents of their language, and their texts.

    ``part`` is empty unless several terms share a digest: then it is the term itself.
    The texts are (digest, part, term).
    """
    terms = stored(_term_documents(docs, digest_bits))
    often = stored(terms.groupBy("lang", "digest").agg(F.sum("n_docs").alias("n_docs")).filter(F.col("n_docs") >= min_docs).select("lang", "digest"))
    kept_terms = terms.join(sized(often), ["lang", "digest"])
    texts = stored(kept_terms.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last_term")))
    shared = stored(texts.filter("term != last_term").select("digest"))
    split = kept_terms.join(sized(shared), "digest").groupBy("lang", "digest", F.col("term").alias("part")).agg(F.sum("n_docs").alias("n_docs"))
    split = stored(split.filter(F.col("n_docs") >= min_docs).drop("n_docs"))

    keys = stored(often.join(sized(shared.withColumn("several", F.lit(True))), "digest", "left").withColumn("several", F.coalesce("several", F.lit(False))))
    part = F.when(F.col("several"), F.col("term")).otherwise(F.lit("")).alias("part")
    counts = _occurrences(docs, digest_bits).join(sized(keys), ["lang", "digest"]).groupBy("lang", "source", "digest", part).agg(F.count("*").alias("n"))
    whole = keys.filter("not several").select("lang", "digest", F.lit("").alias("part")).unionByName(split)
    names = texts.filter("term = last_term").select("digest", F.lit("").alias("part"), "term")
    names = names.unionByName(split.select("digest", "part", F.col("part").alias("term")).distinct())
    return stored(counts.join(sized(stored(whole)), ["lang", "digest", "part"])), stored(names)


def _share(count: Column | str, total: str, terms: str) -> Column:
    """The smoothed share of a term among ``total`` occurrences of ``terms`` terms, from 1, in exact integers."""
    return F.expr(f"1 + cast({SCALE} as decimal(10, 0)) * (cast({count} as decimal(20, 0)) + 5) div (cast({total} as decimal(20, 0)) + 5 * {terms})")


def source_distances(shares: DataFrame, groups: DataFrame, n_terms: int) -> DataFrame:
    """(lang, source, item, value): the summed differences of the term shares of any two sources of a language.

    ``shares`` has (lang, source, digest, part, p) where a source uses a term and ``groups``
    (lang, source, unused) the share of a term that it does not use.  Each task compares all sources on some of the terms.
    """
    sources = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    blocks = max(PARTS, -(-n_terms * sources // CELLS))
    block = F.pmod(F.xxhash64("digest", "part"), F.lit(blocks)).cast("int").alias("block")
    used = shares.select("lang", block, "source", F.xxhash64("digest", "part").alias("term"), "p")
    unused = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "source", F.lit(None).cast("long").alias("term"), F.col("unused").alias("p"))

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        names = rows["source"].combine_chunks().dictionary_encode()
        source, p, is_unused = names.indices.to_numpy(), rows["p"].to_numpy(), rows["term"].is_null().to_numpy()
        _, term = np.unique(rows["term"].filter(rows["term"].is_valid()).to_numpy(), return_inverse=True)
        base = np.zeros(len(names.dictionary), np.int64)
        base[source[is_unused]] = p[is_unused]
        table = np.repeat(base[:, None], term.max(initial=-1) + 1, axis=1)
        table[source[~is_unused], term] = p[~is_unused]
        for i, own in enumerate(table):
            others = np.delete(np.arange(len(table)), i)
            pick = lambda at: names.dictionary.take(pa.array(at))
            value = np.abs(table - own).sum(axis=1)[others]
            lang = pa.array([key[0].as_py()] * len(others), pa.string())
            yield pa.RecordBatch.from_arrays([lang, pick(np.full(len(others), i)), pick(others), pa.array(value)], ["lang", "source", "item", "value"])

    sums = used.unionByName(unused).groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, digest_bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank) over (lang, source, text): what sets each source of a language apart.

    Part ``pair`` ranks all other sources of the language by the summed difference of their term shares, part
    ``term`` the ``top_terms`` terms that the source uses more than its language does, by how much more.  Shares are in
    10^-9 and smoothed by 5 occurrences a term.  Ranks go by value, largest first, then by item in byte order.  Terms are runs of letters and of
    characters outside ASCII, with A-Z in lower case; those in fewer than ``min_docs`` documents of the language are left out.
    NULL texts, languages and sources are empty strings; repeated rows count each; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts, names = term_counts(docs, min_docs, digest_bits)
    per_lang = counts.groupBy("lang", "digest", "part").agg(F.sum("n").alias("n"))
    langs = stored(per_lang.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms")))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sized(langs), "lang", "left")
    groups = stored(groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")))

    unused = F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(F.lit(0)).alias("unused")
    shares = stored(counts.join(sized(groups), ["lang", "source"]).select("lang", "source", "digest", "part", _share("n", "total", "terms").alias("p")))
    n_terms = langs.agg(F.max("terms")).first()[0] or 0
    pairs = source_distances(shares, groups.select("lang", "source", unused), n_terms)

    lang_shares = per_lang.join(sized(langs), "lang").select("lang", "digest", "part", _share("n", "lang_total", "terms").alias("q"))
    more = shares.join(lang_shares, ["lang", "digest", "part"]).withColumn("value", F.expr("p - q")).filter("value > 0")
    of_group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Equal values stay until their texts are there to order them.
    best = stored(more.withColumn("place", F.rank().over(of_group)).filter(F.col("place") <= top_terms))
    named = best.join(names, ["digest", "part"]).select("lang", "source", F.lit("term").alias("kind"), F.col("term").alias("item"), "value")
    rows = pairs.select("lang", "source", F.lit("pair").alias("kind"), "item", "value").unionByName(named)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "kind").orderBy(F.desc("value"), "item")))
    return ranked.filter((F.col("kind") == "pair") | (F.col("rank") <= top_terms)).select("lang", "source", F.col("kind").alias("part"), "item", "value", "rank")
