"""Near-duplicate groups, benchmark contamination and repeated passages against brute force."""

from __future__ import annotations

import itertools
import re

import numpy as np
import xxhash

from adlens.llm import components, decontaminate, repeats, simhash
from tests.llm.corpus import DOCS, documents, sentence


def roots(nodes, linked):
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return {n: top(n) for n in nodes}


def test_fingerprint_follows_its_definition():
    for text in ("a b c d", "a  B\tc", "one two", "", None):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected


def test_masks_cover_every_choice_of_positions():
    masks = simhash.covering_masks(3)
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in itertools.combinations(range(64), 3))


def test_links_connect_what_all_close_pairs_connect(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 6)
    # One dense ball, larger than a small bucket, and loose neighbours.
    flips = lambda k: sum(1 << int(b) for b in rng.choice(62, k, replace=False))
    bits = {int(centres[i % 6 if i > 80 else 0]) ^ flips(int(rng.integers(0, 4))) for i in range(150)}
    rows = [(i, b) for i, b in enumerate(sorted(bits))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "rep long, bits long")).collect()
    close = [(a, b) for (a, x), (b, y) in itertools.combinations(rows, 2) if (x ^ y).bit_count() <= 3]
    assert roots(range(len(rows)), links) == roots(range(len(rows)), close)


def test_components_of_chains_and_an_empty_graph(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (95, 95), (7, 3)]
    found = dict(components.component_roots(spark.createDataFrame(edges, "a long, b long")).collect())
    expected = roots({n for e in edges for n in e}, edges)
    assert found == {n: r for n, r in expected.items() if n != r}
    assert components.component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_groups(spark):
    rows = documents()
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    bits = {r[0]: simhash.fingerprint(r[1]) for r in rows}
    group = roots(bits, [(a, b) for a, b in itertools.combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= 3])
    assert found == {d: (f"{b:016x}", group[d]) for d, b in bits.items()}
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = simhash.near_duplicate_groups(docs)
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in groups.collect()}


def test_near_copies_without_an_id_or_with_a_large_or_repeated_one(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    big = 2**60
    rows = [(big + 3, a), (big + 1, a), (None, a), (None, b), (None, b), (5, c), (5, c), (5, a + " more words that differ from all the others in here " + b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs.filter(f"doc_id > {big}")).collect()}
    assert found == {big + 1: big + 1, big + 3: big + 1}
    kept = sorted(map(tuple, simhash.keep_one_of_each_group(docs).collect()), key=str)
    assert kept == sorted([(big + 1, a), (None, b), (5, c), rows[-1]], key=str)


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination(spark):
    rows = documents(8)
    texts = [r[1] for r in rows if r[1]]
    items = [(1, " ".join(texts[20].split()[:40])), (2, texts[20]), (3, "two WORDS"), (4, ""), (5, None), (6, "one"), (10, "not in any document at all"), (11, texts[30])]
    found = decontaminate.contamination(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()}
    for doc, text, *_ in rows:
        own, hit, ids = words(text), set(), set()
        for item, item_text in items:
            item_words = words(item_text)
            size = min(13, len(item_words))
            windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(str(item))
        assert found[doc] == (len(own), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(own)), doc
    nothing = decontaminate.contamination(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], "item_id long, text string"))
    assert nothing.filter("contaminated").count() == 0 and nothing.count() == len(rows)
    assert decontaminate.contamination(spark.createDataFrame([], DOCS), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_repeated_passages(spark):
    import random

    rng = random.Random(2)
    line = sentence(rng, 30)
    twice = f"{line} {line} {line}"
    rows = documents(4, 90) + [(9001, twice, None, "", 0), (9002, twice + " end", None, "", 0)]
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeats.without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    earlier: set[tuple] = set()
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[i : i + 50]) for i in range(len(own) - 49)]
        gone = {j for i, w in enumerate(windows) if w in earlier for j in range(i, i + 50)}
        assert found[doc] == (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone)), doc
        earlier.update(windows)
    assert repeats.without_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_repeats_between_rows_without_an_id_or_with_a_repeated_one(spark):
    passage, other = (" ".join(f"{x}{i}" for i in range(60)) for x in "pq")
    big = 2**60
    rows = [(big + 1, passage), (big + 3, f"mine {passage}"), (big + 3, f"{other} and {other}"), (big + 3, "short"), (None, passage), (big + 5, f"{other} end"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted(((r.doc_id, r.text, r.n_removed) for r in repeats.without_repeats(docs).collect()), key=str)
    expected = [(big + 1, passage, 0), (big + 3, "mine", 60), (big + 3, f"{other} and {other}", 0), (big + 3, "short", 0), (None, passage, 0), (big + 5, "end", 60), (None, "", 0)]
    assert found == sorted(expected, key=str)
