"""The trie against plain lookups, and scores against the model's formulas."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import language_model
from adlens.llm.ngram_trie import EliasFano, NgramTrie
from tests.llm.corpus import documents


@pytest.mark.parametrize("top", [0, 3, 500, 2**20, 2**45, 2**62])
def test_sequences_keep_their_values(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 2, 65, 1000):
        values = np.sort(rng.integers(0, top + 1, n))
        sequence = EliasFano(values)
        assert sequence.values().tolist() == values.tolist()
        asked = np.r_[values, values + 1, 0, top, top + 1]
        found = sequence.find(asked)
        assert all((values[i] == x) if i >= 0 else x not in values for x, i in zip(asked, found))


def test_trie_finds_exactly_its_sequences():
    rng = np.random.default_rng(1)
    grams = np.unique(rng.integers(0, 12, (600, 3)) ** 4, axis=0)
    trie, at = NgramTrie(list(grams.T)), {tuple(g): i for i, g in enumerate(grams.tolist())}
    asked = np.concatenate([grams, rng.integers(0, 13, (900, 3)) ** 4])
    node = np.zeros(len(asked), np.int64)
    for level in range(3):
        node = trie.find(level, node, asked[:, level])
    assert node.tolist() == [at.get(tuple(g), -1) for g in asked.tolist()]


def expected_scores(rows, pair_prior, prior):
    texts = [["<", "<", *(w.decode() for w in (t or "").encode().lower().split()), ">"] for _, t, _ in rows]
    learnt = [t for t, (*_, learn) in zip(texts, rows) if learn]
    one, two, three = (Counter(tuple(t[i - k : i + 1]) for t in learnt for i in range(2, len(t))) for k in range(3))
    n, context = sum(one.values()), Counter(tuple(t[i - 1 : i + 1]) for t in learnt for i in range(1, len(t) - 1))
    single = Counter(w for t in learnt for w in t[1:-1])
    for (doc, _, learn), t in zip(rows, texts):
        base = score = 0.0
        for i in range(2, len(t)):
            u, v, w = t[i - 2 : i + 1]
            own = (one[w,] + 1) / (n + len(one) + 1)
            pair = (two[v, w] + pair_prior * own) / (single[v] + pair_prior)
            base += math.log10(own)
            score += math.log10((three[u, v, w] + prior * pair) / (context[u, v] + prior))
        yield doc, bool(learn), len(t) - 2, sum(one[w,] > 0 for w in t[2:]), n, base, score


@pytest.mark.parametrize("pair_tokens", [10**6, 5])
def test_scores_follow_the_formulas(spark, monkeypatch, pair_tokens):
    # Small chunks and shards, and pairs that are divided among shards.
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 700)
    rng = random.Random(4)
    rows = [(2**60 + 2 * i + 1 if i % 7 else None, r[1], rng.choice((True, True, True, False, None))) for i, r in enumerate(documents(7, 120))]
    rows += [(1, "the of " * 300, True), (1, "THE\x0bof the", True)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, keep boolean, score double")
    found = language_model.score_texts(docs.repartition(3), F.col("keep"), 20.0, 3.0, pair_tokens).collect()
    expected = sorted(expected_scores(rows, 20.0, 3.0), key=str)
    for got, want in zip(sorted(map(tuple, found), key=str), expected, strict=True):
        assert got[:5] == want[:5] and got[5] == pytest.approx(want[5])
        assert abs(got[6] - want[6]) <= 0.001 * want[2] + 0.001, want


def test_nothing_learnt_and_nothing_to_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.lit(False)).collect()}
    assert found[1].score == pytest.approx(0, abs=0.01) and found[2].n_tokens == 1 and found[1].train_tokens == 0
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
