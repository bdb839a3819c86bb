"""The audit of sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from adlens.llm import divergence


def audit(rows, min_docs, top_terms):
    """The audit's definition over (lang, source, text) rows, term by term."""
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        lowered = "".join(c.lower() if c.isascii() else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups.add((lang, source))
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        sources = sorted(s for a, s in groups if a == lang)

        def shares(names):
            n = {t: sum(counts[lang, s][t] for s in names) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}

        p, q = {s: shares([s]) for s in sources}, shares(sources)
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            by_value = lambda x: (x[0], x[1].encode())
            out += [(lang, s, "pair", item, -v, r) for r, (v, item) in enumerate(sorted(pairs, key=by_value), 1)]
            out += [(lang, s, "term", item, -v, r) for r, (v, item) in enumerate(sorted(terms, key=by_value)[:top_terms], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    terms = ["the", "The", "of", "über", "ÜBER", "naïve", "x1y", "don't", "😀", "a　b"] + ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
    rows = [("en", "lone", "only rare things here"), ("xx", "one", "a"), ("yy", "a", ""), ("yy", "b", None), (None, None, "the of\x00the"), ("en", None, "the " * 500)]
    for _ in range(300):
        source = rng.choice(("web", "web", "books", "code", None))
        text = rng.choice((" ", "\n", ", ", "\x00")).join(rng.choices(terms, weights=range(1, len(terms) + 1), k=rng.randrange(60)))
        rows.append((rng.choice(("en", "en", "de", None)), source, text))
    return rows + rows[-4:]


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_audit_equals_plain_counting(spark, digest_bits):
    # With 4 bits nearly all digests are shared and must be split.
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "lang string, source string, text string, digest int, term string")
    found = divergence.audit_sources(docs.repartition(3), min_docs=8, top_terms=9, digest_bits=digest_bits)
    assert sorted(map(tuple, found.collect())) == audit(rows, 8, 9)
    if digest_bits == 64:
        assert divergence.audit_sources(docs.limit(0)).count() == 0
        assert sorted(map(tuple, divergence.audit_sources(docs.limit(40), min_docs=1000).collect()))[0][4] == 0
