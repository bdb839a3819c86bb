"""Periodic runs against a search of every distance."""

from __future__ import annotations

import random

import numpy as np

from adlens.llm import periodic


def all_runs(words, min_words=12):
    """Every maximal stretch for every distance; of those that cover the same words the smallest distance counts."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(11)
    texts = [None, "", "  \n ", "a " * 11, "a " * 12, "a b " * 6 + "a", "x\x1fy z " * 9, "A a " * 7, "é　ü b\t" * 20]
    for _ in range(300):
        words = []
        while rng.random() < 0.8:
            unit = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.randrange(1, 12))]
            words += (unit * 9)[: rng.randrange(1, 70)] + [rng.choice(["b", "rare", str(rng.random())])] * rng.randrange(3)
        texts.append(rng.choice((" ", "\n")).join(words))
    return texts


def test_runs_equal_a_full_search(spark):
    texts = made_up_texts()
    rows = [(2**60 + 2 * i + 1 if i % 9 else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, r.text, r.n_words, [tuple(x) for x in r.runs]) for r in periodic.periodic_runs(docs).collect()]
    expected = []
    for doc, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        expected.append((doc, collapsed(words, runs), len(words), runs))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(len(r[3]) for r in found) > 300
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_probes_in_parts_find_the_same(monkeypatch):
    monkeypatch.setattr(periodic, "PROBES", 50)
    rng = random.Random(3)
    for _ in range(200):
        unit = [rng.randrange(3) for _ in range(rng.randrange(1, 9))]
        codes = [rng.randrange(3) for _ in range(rng.randrange(20))] + unit * rng.randrange(1, 9) + unit[:2] + [rng.randrange(3) for _ in range(20)]
        assert sorted(periodic.segment_runs(np.array(codes), 12)) == all_runs(codes)


def test_long_texts_take_little_time():
    for period in (1, 7, 30_000):
        words = [str(i).encode() for i in range(period)] * (100_000 // period)
        assert periodic._runs_of_texts([words], 12) == [[(0, len(words), period)]]
