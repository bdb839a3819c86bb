"""Packing, sharding and vector search."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm import packing, sharding, vector_search
from tests.llm.corpus import DOCS, documents

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def check_packing(rows, pieces, window):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text, *_ in rows:
        parts = sorted(by_doc[doc])
        assert [p[0] for p in parts] == np.cumsum([0, *(len(p[1]) for p in parts)])[:-1].tolist()
        assert sum((p[1] for p in parts), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence, parts in by_sequence.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == window or (at < window and sequence == len(by_sequence) - 1)


def test_packing_holds_every_token_once(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for weights in (None, {"books": 0.8, "web": 0.2}, {"web": 1.0}):
        check_packing(rows, packing.pack_documents(docs, TOKENIZERS, weights, window=256, slot=32).collect(), 256)
    assert packing.pack_documents(docs.limit(0), TOKENIZERS).count() == 0


def test_packing_of_many_sources_keeps_the_weights(spark):
    rows = [(i, f"text number {i} " * 9, "web" if i % 2 else f"site {i}") for i in range(400)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), TOKENIZERS, {"web": 1.0}, window=256, slot=32).collect()
    check_packing(rows, pieces, 256)
    last_web = max(p.sequence_id for p in pieces if p.source == "web" and p.length >= 32)
    assert sum(p.length for p in pieces if p.source != "web" and p.sequence_id < last_web) < 256


def token_sources(pieces):
    """The source of every token of the packed stream."""
    ordered = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    return np.repeat([p.source for p in ordered], [p.length for p in ordered])


def test_packing_keeps_the_target_shares(spark):
    totals = {"a": 64_000, "b": 32_000, "c": 3_217}
    rows = [(i, " a" * (n // 16 - 1), source) for source, n in totals.items() for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    owner = token_sources(packing.pack_documents(docs, TOKENIZERS, {"a": 1, "b": 1, "c": 0.1}, window=256, slot=64).collect())
    assert Counter(owner) == {source: n // 16 * 16 for source, n in totals.items()}
    for end in range(64, 60_000, 64):
        counts = Counter(owner[:end])
        assert abs(counts["a"] - counts["b"]) <= 2 * 64 and abs(counts["a"] - 10 * counts["c"]) <= 12 * 64


def test_packing_keeps_the_share_of_each_of_many_sources(spark):
    # Stored by source: 300 sources of 8 slots each, and one of 800.
    rows = [(i, " a" * 255, f"site {i:03}") for i in range(300)] + [(300 + i, " a" * 255, "web") for i in range(100)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), TOKENIZERS, window=256, slot=32).collect()
    check_packing(rows, pieces, 256)
    owner = token_sources(pieces)
    assert len(owner) == 3200 * 32 and set(owner) == {source for *_, source in rows}
    totals, seen = Counter(owner), Counter()
    for end in range(0, len(owner), 400 * 32):
        seen.update(owner[end : end + 400 * 32])
        # A round deals out one slot on average, but its slots go together.
        assert all(abs(seen[s] - n * (end + 400 * 32) / len(owner)) <= 40 for s, n in totals.items() if s != "web")


def test_packing_mixes_sources_smaller_than_a_slot(spark):
    # 10,000 sources of 100 tokens each, stored before one that has as many tokens as all of them.
    small = spark.range(10_000).selectExpr("id as doc_id", "repeat(' a', 99) as text", "concat('site ', id) as source")
    large = spark.range(1000).selectExpr("id + 10000 as doc_id", "repeat(' a', 999) as text", "'web' as source")
    for weights in (None, {"web": 1.0, "site 5": 1e-9}):
        packed = packing.pack_documents(small.unionByName(large), TOKENIZERS, weights).select("source", "length", "sequence_id", "offset")
        is_web = token_sources(packed.collect()) == "web"
        assert len(is_web) == 2_000_000 and is_web.sum() == 1_000_000
        shares = is_web.reshape(20, -1).mean(axis=1)
        assert abs(shares - 0.5).max() < 0.03 if weights is None else shares[:10].min() > 0.99


def test_shards_are_even_and_complete(spark):
    rows = documents() + documents()[:5]
    docs = spark.createDataFrame(rows, DOCS)
    found = sharding.shuffled_shards(docs, shards=7, bucket_bytes=2000).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == list(range(7))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffled_shards(docs.repartition(9), shards=7, bucket_bytes=2000).collect()
    assert sorted(found, key=str) == sorted(again, key=str)
    other = sharding.shuffled_shards(docs, shards=7, seed=18, bucket_bytes=2000).collect()
    assert sorted(found, key=str) != sorted(other, key=str)
    assert sharding.shuffled_shards(docs.limit(0)).count() == 0
    few = sharding.shuffled_shards(docs.limit(3)).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}


def test_written_shards(spark, tmp_path):
    docs = spark.createDataFrame(documents(), DOCS)
    sharding.write_shards(sharding.shuffled_shards(docs, 4), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().count() == 4


def best_by_hand(vectors, asked, k):
    """query id -> (rank, id, score) of its k best, from all pairs."""
    whole = [(i, v) for i, v in vectors if i is not None and v and None not in v]
    queries = {me: min(v for i, v in whole if i == me) for me in {i for i, _ in whole} if asked(me)}
    out = {}
    for me, query in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != me and len(v) == len(query))[:k]
        out[me] = [(rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


# Cells of one value, of several values, and of many; small blocks need several passes.
@pytest.mark.parametrize(("reach", "block_bytes"), [(20, 2**21), (40, 2**21), (40, 128), (100_000, 4096)])
def test_top_k_is_exact(spark, reach, block_bytes):
    rng = np.random.default_rng(reach)
    vectors = [(i, [int(x) for x in rng.integers(-reach, reach + 1, 8)]) for i in range(600)]
    vectors += [(600 + i, [9] * 8) for i in range(80)] + [(700, None), (701, [1, None] + [0] * 6), (702, []), (703, [3, 4]), (704, [1, 2]), (None, [1] * 8)]
    vectors += [(720, [0] * 8)] + [(620, [9] * 8)] * 30 + [(40, [reach] * 8)]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>").withColumn("score", F.lit("extra"))
    found = defaultdict(list)
    for r in vector_search.top_k(table, table.filter("vec_id % 20 = 0 or vec_id = 703"), 20, block_bytes).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert found == best_by_hand(vectors, lambda me: me % 20 == 0 or me == 703, 20)


def test_top_k_of_nothing(spark):
    table = spark.createDataFrame([(1, [2, 3])], "vec_id long, vector array<long>")
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0
    assert vector_search.top_k(table, table).count() == 0 and vector_search.top_k(table, table.limit(0)).count() == 0
