"""Finds credentials in texts: by their known forms, and by how random a string of characters looks.

Two Markov models give the probability of each character after the one before it: one of
random strings, one of ordinary words and identifiers.  A string that is
much likelier under the first is taken for a key, a password or a token.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Forms of secrets: (kind, pattern, group whose length counts, least length), in the order in which ties are listed.
# Runs of one character class carry their least length in the pattern, which finds the same matches faster;
# a short assigned value, in contrast, must be matched and dropped, since it may hold the next keyword.
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Strings that the models judge, of 16 characters at least with the padding at their end; 33 to 126 are the printable ASCII characters.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}|[A-Za-z0-9+/_-]{15}=|[A-Za-z0-9+/_-]{14}=="
# Strings that show how ordinary words are spelt: too short for a candidate, so that no key is among them.
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{6,15}(?![A-Za-z0-9+/_=-])"
# Ruled lines, which are as ordinary as words.
RULES = "---___///+++"
FIRST, LETTERS = 33, 94
# Characters of usual keys: both cases, one case, Base64 in its two spellings, hexadecimal.
_UPPER, _LOWER, _DIGITS = string.ascii_uppercase, string.ascii_lowercase, string.digits
ALPHABETS = (
    _UPPER + _LOWER + _DIGITS, _UPPER + _DIGITS, _LOWER + _DIGITS,
    _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_", _DIGITS + "ABCDEF", _DIGITS + "abcdef",
)


@dataclass(frozen=True)
class RandomnessModel:
    """``ratios[a * LETTERS + b]``: log of how much likelier character b follows a in random strings."""

    ratios: tuple[float, ...]
    least_mean: float

    def mean_ratio(self, text: Column) -> Column:
        """The mean log-likelihood ratio per character of a string of printable ASCII; 0 for less than two characters."""
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")
        codes = F.transform(F.split(text, ""), lambda c: F.ascii(c) - FIRST)
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * LETTERS + b)
        total = F.aggregate(pairs, F.lit(0.0), lambda acc, i: acc + F.coalesce(F.get(table, i), F.lit(0.0)))
        return F.when(F.length(text) > 1, total / (F.length(text) - 1)).otherwise(F.lit(0.0))


def fit_randomness(samples: DataFrame, smoothing: float = 20.0, least_mean: float = 0.5) -> RandomnessModel:
    """Count character pairs in (value, is_secret) samples and compare the two models.

    Counting is distributed; what reaches the driver is at most one row per pair of characters and label.
    Without samples of a label its model is uniform.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c) - FIRST)
    pairs = samples.select("is_secret", codes.alias("codes")).select(
        "is_secret", F.explode(F.arrays_zip(F.slice("codes", 1, F.size("codes") - 1).alias("a"), F.slice("codes", 2, F.size("codes") - 1).alias("b"))).alias("p")
    )
    logs = {}
    counts = {True: {}, False: {}}
    for row in pairs.filter(f"p.a between 0 and {LETTERS - 1} and p.b between 0 and {LETTERS - 1}").groupBy("is_secret", "p.a", "p.b").count().collect():
        counts[row["is_secret"]][row["a"], row["b"]] = row["count"]
    used = 66  # characters that a candidate can hold
    for label, seen in counts.items():
        totals, ends = [0] * LETTERS, [0] * LETTERS
        for (a, b), n in seen.items():
            totals[a] += n
            ends[b] += n
        # What rarely follows any character rarely follows one that the samples lack.
        share = [(n + smoothing / used) / (sum(ends) + smoothing) for n in ends]
        logs[label] = [
            math.log((seen.get((a, b), 0) + smoothing * share[b]) / (totals[a] + smoothing)) for a in range(LETTERS) for b in range(LETTERS)
        ]
    return RandomnessModel(tuple(s - o for s, o in zip(logs[True], logs[False])), least_mean)


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, keep: Callable[[Column], Column]) -> Column:
    """Spans (start, rank, kind, end), in characters, of the matches of ``pattern`` whose ``group`` passes ``keep``.

    The lengths of the texts between the matches give the places.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    values = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1))
    rows = F.arrays_zip(F.slice(F.split(text, pattern), 1, F.size(found)).alias("gap"), found.alias("match"), values.alias("value"))
    none = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int>>")

    def step(acc: Column, row: Column) -> Column:
        start = acc["at"] + F.length(row["gap"])
        end = start + F.length(row["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(keep(row["value"]), F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(rows, first, step, lambda acc: acc["spans"])).otherwise(none)


def random_strings(spark: SparkSession, per_alphabet: int = 1000, length: int = 40) -> DataFrame:
    """(value) of made-up keys: characters drawn by hash from each of the ``ALPHABETS``, the same on every call."""
    keys = spark.range(per_alphabet).select("id", F.explode(F.array(*map(F.lit, ALPHABETS))).alias("letters"))
    letter = lambda i: F.substring("letters", (F.pmod(F.xxhash64("id", "letters", i), F.length("letters")) + 1).cast("int"), F.lit(1))
    return keys.select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(length)), letter), "").alias("value"))


def labelled_strings(docs: DataFrame, sample_docs: int = 20_000) -> DataFrame:
    """(value, is_secret) samples: made-up random keys against the distinct words of about ``sample_docs`` texts.

    The texts are drawn by a hash of the doc_id and searched whole; values assigned to a keyword are left out.
    Each word is put into an identifier that repeats it in the cases and with the joints that names in code and paths use,
    followed by some number, since long numbers and dates are ordinary, too.
    """
    every = max(1, docs.count() // sample_docs)
    docs = docs.select("doc_id", "text").filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    assigned = "|".join(pattern for _, pattern, group, _ in FORMS if group)
    found = F.regexp_extract_all(F.regexp_replace("text", assigned, " "), F.lit(f"({WORD})"), F.lit(1))
    words = docs.select(F.explode(found).alias("w")).distinct()
    number = F.format_string("-%08d", F.pmod(F.xxhash64("w"), F.lit(10**8)))
    name = F.concat("w", F.lit("/"), "w", F.lit("-"), "w", F.initcap("w"), F.lit("_"), F.upper("w"), number, F.lit(RULES))
    return random_strings(docs.sparkSession).select("value", F.lit(True).alias("is_secret")).unionByName(words.select(name.alias("value"), F.lit(False).alias("is_secret")))


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """(doc_id, text, spans) for every document: ``spans`` lists (start, rank, kind, end), sorted, end exclusive.

    Each form is matched from the left without overlaps; matches whose value is too short are dropped.
    Kind ``random`` adds strings that touch no known form and look random to ``model``.  NULL texts are empty
    and have no spans; repeated rows are scanned each; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    known = [
        _spans(F.col("text"), kind, rank, pattern, group, lambda v, n=least: F.length(v) >= n)
        for rank, (kind, pattern, group, least) in enumerate(FORMS)
    ]
    random = _spans(F.col("text"), "random", len(FORMS), CANDIDATE, 0, lambda v: model.mean_ratio(v) >= model.least_mean)
    rows = docs.select("doc_id", text.alias("text")).select("doc_id", "text", F.concat(*known).alias("known"), random.alias("random"))
    free = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return rows.select("doc_id", "text", F.array_sort(F.concat("known", free)).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""

    def step(acc: Column, s: Column) -> Column:
        between = F.concat(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.array(between))).otherwise(acc["out"]).alias("out"),
        )

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, first, step, rest)).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced; ``n_chars``, if there, follows the new text.  NULL texts stay NULL."""
    model = fit_randomness(labelled_strings(docs))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    found = find_secrets(docs.select(others.alias("doc_id"), "text"), model)
    text = F.when(F.col("doc_id.text").isNotNull(), redacted(F.col("text"), F.col("spans")))
    new = found.select("doc_id", text.alias("new_text"))
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return new.select(*(changed.get(c, F.col(f"doc_id.`{c}`")).alias(c) for c in docs.columns))
