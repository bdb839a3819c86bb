"""Small made-up corpora for the tests: random words with copies, shared passages and odd rows."""

from __future__ import annotations

import random

WORDS = "the of and anler thwhint erstble ondre heati stionth eaween übung Ñandú tion".split()
DOCS = "doc_id long, text string, source string, spans string, fingerprint int"


def sentence(rng: random.Random, n: int) -> str:
    return rng.choice((" ", " ", "\n")).join(rng.choice(WORDS) + (str(rng.randrange(99)) if rng.random() < 0.6 else "") for _ in range(n))


def documents(seed: int = 3, n: int = 60) -> list[tuple]:
    """(doc_id, text, source) and two columns whose names operators use themselves."""
    rng = random.Random(seed)
    passage, long = sentence(rng, 70), sentence(rng, 400)
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", "A B\x1fC", long, long, long + " more", "x" * 3000, "-" * 500]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.3:
            texts.append(sentence(rng, rng.randrange(1, 120)))
        elif kind < 0.6:
            texts.append(f"{sentence(rng, rng.randrange(0, 30))} {passage} {sentence(rng, rng.randrange(0, 30))}")
        elif kind < 0.8:
            cut = passage.split()
            texts.append(" ".join(cut[rng.randrange(0, 15) : 70 - rng.randrange(0, 10)] + sentence(rng, 9).split()))
        else:
            texts.append(rng.choice(texts))
    order = list(range(n))
    rng.shuffle(order)
    return [(7 * i, text, rng.choice(("web", "web", "web", "books", None)), "extra", 1) for i, text in zip(order, texts)]
