"""Scores texts with a trigram language model whose counts grow with the corpus.

Texts are cut into chunks of many documents, which send each distinct trigram once to the shard that keeps it.
A shard holds all trigrams that end in the same two words, in a trie that is read from the last word back.  It
thus knows how often the pair and the trigram occur; the counts of single words come with the request.
The probability of a word w after u and v is smoothed towards that after v alone, and that towards the word's own:

    p(w | u v) = (count(u v w) + trigram_prior * p(w | v)) / (count(u v) + trigram_prior)
    p(w | v)   = (count(v w)   + pair_prior * p(w))       / (count(v)   + pair_prior)

The logarithm of the first denominator belongs to the pair (u v) and is added where that pair is kept, so
no count has to be sent back: shards return a sum for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.ngram_trie import NgramTrie
from adlens.llm.shared import stored

# Tokens of a chunk, which can be more if one text alone has more, and tokens for which a shard is planned.
CHUNK_TOKENS, SHARD_TOKENS = 2_000_000, 2_000_000
# Stands for the end of a text, which no word can equal.
END = b"\n"
END_DIGEST = np.uint64(xxhash.xxh64_intdigest(END)).view(np.int64)
# Numbers of what is no word: the place before a text, any word before a pair, the end of a text.
BEGIN, ANY, END_NUMBER, FIRST_WORD = range(4)
# A word's number also tells its count, on a logarithmic scale, in the bits from this one on.
COUNT_BIT, COUNT_STEPS = 40, 256
# Log-probabilities are kept in thousandths, in 16 bits from this value on.
STEPS, LEAST = 1000, -30.0
BLOCK = "shard int, chunk long, parts array<binary>"


def _pack(*arrays: np.ndarray) -> list[bytes]:
    """The arrays as compressed bytes: first all lowest bytes, then all second ones and so on."""
    out = []
    for array in arrays:
        planes = np.ascontiguousarray(np.asarray(array, "<i8").view(np.uint8).reshape(-1, 8).T)
        out.append(zstandard.ZstdCompressor(level=1).compress(planes.tobytes()))
    return out


def _unpack(part: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(part), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").reshape(-1)


def _quantised(x: np.ndarray) -> np.ndarray:
    return np.round((x - LEAST) * STEPS).clip(0, 2**16 - 1).astype(np.uint16)


def _with_count(numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.round(np.log2(counts + 1.0) * COUNT_STEPS).astype(np.int64) << COUNT_BIT | numbers


def _count(numbers: np.ndarray) -> np.ndarray:
    """The count that a number tells, within a quarter of a percent; small ones exactly."""
    return np.round(2.0 ** ((numbers >> COUNT_BIT) / COUNT_STEPS) - 1)


def _word(numbers: np.ndarray) -> np.ndarray:
    return numbers & ((1 << COUNT_BIT) - 1)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else np.zeros(0, np.int64)


def _rows(rows: list[tuple[int, int, list[bytes]]]) -> pa.RecordBatch:
    shard, chunk, parts = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(shard, pa.int32()), pa.array(chunk, pa.int64()), pa.array(parts, pa.list_(pa.binary()))], ["shard", "chunk", "parts"]
    )


def _by_shard(chunk: int, shard: np.ndarray, *arrays: np.ndarray) -> list[tuple[int, int, list[bytes]]]:
    """One row for each shard in ``shard``, which is sorted, with its part of the arrays."""
    first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][: len(shard)])
    ends = np.r_[first[1:], len(shard)]
    return [(int(shard[a]), chunk, _pack(*(x[a:b] for x in arrays))) for a, b in zip(first, ends)]


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def text_chunks(docs: DataFrame) -> DataFrame:
    """(chunk, doc_id, learn, n_tokens, parts, digests) of (doc_id, text, learn), with the documents of a chunk in arrays.

    ``digests`` are those of the chunk's distinct words, ascending; ``parts`` holds the number of tokens of each
    document, and for each token the place of its word in ``digests``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        ids, learn, sizes, tokens, numbers = [], [], [], [], _Numbers()

        def chunk() -> pa.RecordBatch:
            digests = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            order = np.argsort(digests)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            names = ["chunk", "doc_id", "learn", "n_tokens", "parts", "digests"]
            row = [[part << 32 | n], [ids], [learn], [sum(sizes)], [_pack(sizes, place[np.concatenate(tokens)])], [digests[order].tobytes()]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.int64(), pa.list_(pa.binary()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(row, kinds)], names)

        held = 0
        for batch in batches:
            for doc, text, learns in zip(batch["doc_id"].to_pylist(), batch["text"], batch["learn"].to_pylist()):
                words = (text.as_py() or "").encode().lower().split()
                words.append(END)
                ids.append(doc)
                learn.append(learns)
                sizes.append(len(words))
                tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                held += len(words)
                if held >= CHUNK_TOKENS:
                    yield chunk()
                    ids, learn, sizes, tokens, numbers, n, held = [], [], [], [], _Numbers(), n + 1, 0
        if ids:
            yield chunk()

    return docs.mapInArrow(run, "chunk long, doc_id array<long>, learn array<boolean>, n_tokens long, parts array<binary>, digests binary")


def word_counts(chunks: DataFrame, shards: int) -> DataFrame:
    """(shard, chunk, parts): numbers and counts of the words of each chunk; rows without a chunk have a shard's total count and number of words."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, learn, parts, digests in zip(*(batch[c].to_pylist() for c in ("chunk", "learn", "parts", "digests"))):
                sizes, tokens, digests = *map(_unpack, parts), np.frombuffer(digests, np.uint64)
                counts = np.bincount(tokens[np.repeat(np.array(learn, bool), sizes)], minlength=len(digests))
                # Shards are ranges of digests, so that their answers follow each other in the order of the words.
                shard = ((digests >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
                yield _rows(_by_shard(chunk, shard, digests.view(np.int64), counts))

    def answer(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = key[0].as_py(), [(c, *map(_unpack, p)) for b in batches for c, p in zip(b["chunk"].to_pylist(), b["parts"].to_pylist())]
        words, own = np.unique(np.concatenate([r[1] for r in rows]), return_inverse=True)
        counts = np.bincount(own, np.concatenate([r[2] for r in rows]), len(words)).astype(np.int64)
        # Frequent words get small numbers, which take less room.
        place, at = np.empty(len(words), np.int64), 0
        place[np.argsort(-counts, kind="stable")] = np.arange(len(words))
        for chunk, digests, _ in rows:
            mine = own[at : at + len(digests)]
            at += len(digests)
            numbers = np.where(digests == END_DIGEST, END_NUMBER, place[mine] * shards + shard + FIRST_WORD)
            yield _rows([(shard, chunk, _pack(numbers, counts[mine]))])
        yield _rows([(shard, None, _pack(np.array([counts.sum(), (counts > 0).sum()])))])

    return chunks.select("chunk", "learn", "parts", "digests").mapInArrow(ask, BLOCK).groupBy("shard").applyInArrow(answer, BLOCK)


def _words_of(parts: list[bytes], answers: list[dict]) -> tuple[np.ndarray, ...]:
    """(sizes, tokens, numbers, counts) of a chunk, the last two for each of its distinct words."""
    return *map(_unpack, parts), *(np.concatenate([_unpack(a["parts"][k]) for a in answers]) for k in range(2))


def _model_words(sizes: np.ndarray, tokens: np.ndarray, numbers: np.ndarray, counts: np.ndarray, n_texts: int) -> tuple[np.ndarray, ...]:
    """(sizes, tokens, numbers with counts), with the place before a text as one more word."""
    return sizes, tokens, _with_count(np.append(numbers, BEGIN), np.append(counts, n_texts))


def _trigram_shard(u: np.ndarray, v: np.ndarray, w: np.ndarray, parts: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each pair (v, w); of pairs in several parts, the word before decides, too."""
    mixed = np.zeros(len(w), np.uint64)
    for x in (w, v, _word(u) % parts):
        mixed = (mixed ^ x.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(shards)).astype(np.int64)


def _parts(v: np.ndarray, w: np.ndarray, pair_tokens: int) -> np.ndarray:
    """Among how many shards a pair is divided; it is at most as frequent as either of its words."""
    return 1 + (np.minimum(_count(v), _count(w)) // pair_tokens).astype(np.int64)


def _trigram_rows(chunk: int, learn: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, numbers: np.ndarray, shards: int, pair_tokens: int) -> list:
    """The chunk's distinct trigrams for each shard: last word, the two before, times learnt, times in all, and the document of each time."""
    begin, starts = len(numbers) - 1, np.cumsum(sizes) - sizes
    before = np.r_[begin, tokens[:-1]]
    before[starts] = begin
    first = np.r_[begin, before[:-1]]
    first[starts] = begin
    pair, pairs = pd.factorize(before << 32 | tokens)
    gram, grams = pd.factorize(pair << 32 | first)
    w, v, u = (numbers[x] for x in (pairs[grams >> 32] & (2**32 - 1), pairs[grams >> 32] >> 32, grams & (2**32 - 1)))
    shard = _trigram_shard(u, v, w, _parts(v, w, pair_tokens), shards)
    order = np.lexsort((v, w, shard))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    place = place[gram]
    learnt, times = (np.bincount(x, minlength=len(order)) for x in (place[np.repeat(learn, sizes)], place))
    doc = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(place)]
    w, v, u, shard, doc_ends = w[order], v[order], _word(u[order]), shard[order], np.cumsum(times)
    edges = np.flatnonzero(np.r_[True, np.diff(shard) != 0, True])
    rows = []
    for a, b in zip(edges, edges[1:]):
        docs = doc[doc_ends[a] - times[a] : doc_ends[b - 1]]
        rows.append((int(shard[a]), chunk, _pack(np.diff(w[a:b], prepend=0), v[a:b], u[a:b], learnt[a:b], times[a:b], docs)))
    return rows + _divided_pairs(chunk, w, v, learnt, shards, pair_tokens)


def _divided_pairs(chunk: int, w: np.ndarray, v: np.ndarray, learnt: np.ndarray, shards: int, pair_tokens: int) -> list:
    """For pairs divided among shards, how often the chunk has the whole pair, under ANY and for each shard once."""
    parts = _parts(v, w, pair_tokens)
    several = pd.DataFrame({"w": w, "v": v, "parts": parts, "learnt": learnt})[parts > 1]
    pairs = several.groupby(["w", "v", "parts"], as_index=False)["learnt"].sum()
    pairs = pairs.loc[pairs.index.repeat(pairs["parts"])]
    part = pairs.groupby(["w", "v"]).cumcount().to_numpy()
    pairs["shard"] = _trigram_shard(part, *(pairs[c].to_numpy() for c in ("v", "w", "parts")), shards)
    pairs = pairs.drop_duplicates(["shard", "w", "v"]).sort_values(["shard", "w"])
    none = np.zeros(0, np.int64)
    return [
        (int(shard), chunk, _pack(np.diff(p["w"], prepend=0), p["v"], np.full(len(p), ANY), p["learnt"], np.zeros(len(p)), none))
        for shard, p in pairs.groupby("shard")
    ]


class TrigramShard:
    """The trigrams of a shard in a trie (last word, the one before, the first), with quantised logarithms of their smoothed counts."""

    def __init__(self, w: np.ndarray, v: np.ndarray, u: np.ndarray, learnt: np.ndarray, n_words: int, n_tokens: int, priors: tuple[float, float]):
        self.pair_prior, self.prior = priors
        self.all = n_tokens + n_words + 1
        some = np.flatnonzero(learnt > 0)
        order = some[np.lexsort([_word(x[some]) for x in (u, v, w)])]
        w, v, u = w[order], v[order], u[order]
        new_pair = np.r_[True, (w[1:] != w[:-1]) | (v[1:] != v[:-1])][: len(w)]
        first = np.flatnonzero(new_pair | np.r_[True, u[1:] != u[:-1]][: len(w)])
        count, pairs = _sums(learnt[order], first), np.flatnonzero(new_pair[first])
        w, v, u = w[first], v[first], u[first]
        # A divided pair has its whole count under ANY; its trigrams here are only a part of it.
        whole = _sums(np.where(u == ANY, count, 0), pairs)
        pair_count = np.where(whole > 0, whole, _sums(count, pairs))
        lower = self.prior * self.after_pair(pair_count, w[pairs], v[pairs])
        self.trie = NgramTrie([_word(w), _word(v), _word(u)])
        self.unseen, self.context = _quantised(np.log10(lower)), _quantised(-np.log10(pair_count + self.prior))
        self.seen = _quantised(np.log10(count + np.repeat(lower, np.diff(np.r_[pairs, len(w)]))))

    def after_pair(self, pair_count: np.ndarray | int, w: np.ndarray, v: np.ndarray) -> np.ndarray:
        """The probability of the word w after v."""
        return (pair_count + self.pair_prior * (_count(w) + 1) / self.all) / (_count(v) + self.pair_prior)

    def scores(self, w: np.ndarray, v: np.ndarray, u: np.ndarray) -> np.ndarray:
        """What each trigram adds to the score of its text, in thousandths: the word's part, and the next word's denominator."""
        pair = self.trie.find(1, self.trie.find(0, np.zeros(len(w), np.int64), _word(w)), _word(v))
        gram = self.trie.find(2, pair, _word(u))
        new = pair < 0
        own, context = np.empty(len(w), np.int64), np.full(len(w), _quantised(-np.log10(np.array(self.prior))), np.int64)
        own[new] = _quantised(np.log10(self.prior * self.after_pair(0, w[new], v[new])))
        own[~new], context[~new] = self.unseen[pair[~new]], self.context[pair[~new]]
        own[gram >= 0] = self.seen[gram[gram >= 0]]
        shift = int(LEAST * STEPS)
        return own + shift + np.where(_word(w) == END_NUMBER, 0, context + shift)


def score_texts(docs: DataFrame, learn: Column, pair_prior: float = 10_000.0, trigram_prior: float = 3.0, pair_tokens: int = SHARD_TOKENS // 4) -> DataFrame:
    """(doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score) for every row of (doc_id, text).

    The model learns from the whole texts of the rows for which ``learn`` holds and scores all rows.  Tokens are words, divided by ASCII white space and with
    A-Z in lower case, and one end for each text.  ``score`` is the base-10 logarithm of the text's probability, ``base_score`` the same
    by the smoothed frequencies of single tokens.  Pairs of words that are each more frequent than ``pair_tokens`` are divided among shards.  ``n_known`` counts the tokens that occur in learnt texts and ``train_tokens``
    all tokens of these.  NULL and empty texts are an end alone; NULL and repeated ids keep a row each; rows for which ``learn`` is NULL are
    not learnt from; an empty table gives no rows.  Words are told apart by 64-bit digests: among a billion words, two share one with a chance of 3 %.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = stored(text_chunks(texts))
    shards = max(8, -(-(chunks.agg(F.sum("n_tokens")).first()[0] or 0) // SHARD_TOKENS))
    answers = stored(word_counts(chunks, shards))
    totals = np.array([_unpack(r[0][0]) for r in answers.filter("chunk is null").select("parts").collect()]).reshape(-1, 2).sum(0)
    n_tokens, n_words = map(int, totals)
    n_texts = chunks.agg(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    by_chunk = answers.filter("chunk is not null").groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("shard", "parts"))).alias("answers"))
    known = chunks.drop("n_tokens", "digests").join(by_chunk, "chunk")

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, ids, learnt, parts, found in zip(*(batch[c].to_pylist() for c in ("chunk", "doc_id", "learn", "parts", "answers"))):
                sizes, tokens, _, counts = _words_of(parts, found)
                starts = np.cumsum(sizes) - sizes
                seen = np.add.reduceat((counts > 0).astype(np.int64)[tokens], starts)
                base = np.add.reduceat(np.log10((counts + 1) / (n_tokens + n_words + 1))[tokens], starts)
                place = np.arange(len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), chunk)), pa.array(place), pa.array(ids, pa.int64()), pa.array(learnt, pa.bool_()), *map(pa.array, (sizes, seen, base))],
                    ["chunk", "place", "doc_id", "learnt", "n_tokens", "n_known", "base_score"],
                )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, learnt, parts, found in zip(*(batch[c].to_pylist() for c in ("chunk", "learn", "parts", "answers"))):
                yield _rows(_trigram_rows(chunk, np.array(learnt, bool), *_model_words(*_words_of(parts, found), n_texts), shards, pair_tokens))

    def score(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [(c, p) for b in batches for c, p in zip(b["chunk"].to_pylist(), b["parts"].to_pylist())]
        grams = [(np.cumsum(_unpack(p[0])), *map(_unpack, p[1:4])) for _, p in blocks]
        model = TrigramShard(*map(np.concatenate, zip(*grams)), n_words, n_tokens, (pair_prior, trigram_prior))
        for (chunk, parts), (w, v, u, _) in zip(blocks, grams):
            times, doc = map(_unpack, parts[4:])
            sums = np.bincount(doc, np.repeat(model.scores(w, v, u), times)).astype(np.int64)
            place = np.unique(doc)
            yield _rows([(key[0].as_py(), chunk, _pack(np.diff(place, prepend=0), sums[place]))])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(0, np.int64)
        for parts in (p for b in batches for p in b["parts"].to_pylist()):
            place, value = np.cumsum(_unpack(parts[0])), _unpack(parts[1])
            sums = np.append(sums, np.zeros(max(0, place.max(initial=-1) + 1 - len(sums)), np.int64))
            sums[place] += value
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), key[0].as_py())), pa.array(np.arange(len(sums))), pa.array(sums)], ["chunk", "place", "value"])

    parts_of_scores = known.mapInArrow(ask, BLOCK).groupBy("shard").applyInArrow(score, BLOCK)
    sums = parts_of_scores.groupBy("chunk").applyInArrow(add, "chunk long, place long, value long")
    texts = known.mapInArrow(facts, "chunk long, place long, doc_id long, learnt boolean, n_tokens long, n_known long, base_score double")
    total = sums.select("chunk", "place", (F.col("value") / STEPS - math.log10(n_texts + trigram_prior)).alias("score"))
    return texts.join(total, ["chunk", "place"]).select("doc_id", "learnt", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
