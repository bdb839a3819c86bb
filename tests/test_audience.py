"""Audience, tier and title reports against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from adlens.plans import churn, title_matches
from adlens.sources.readers import Sources

from .conftest import data_dir

ZONE, UTC, DAY = ZoneInfo("America/New_York"), dt.timezone.utc, dt.timedelta(days=1)
FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def plays_of(src):
    """One row per playback_id, with its start as microseconds."""
    rows = src.playback.withColumn("us", F.unix_micros("session_start")).collect()
    return list({r["playback_id"]: r for r in rows}.values())


def snapshots_of(src):
    return {(r["viewer_id"], r["report_date"], r["entitlement"]) for r in src.entitlements.collect()}


def premium_of(plays, snapshots):
    return [p for p in plays if (p["consumption_type"] or "").lower() == "vod" and (p["viewer_id"], p["event_date"], "Premium") in snapshots]


def is_other(tier):
    return tier is not None and tier.strip(" ").lower() != "premium"


def peaks(plays):
    """(day, class) -> most plays at once and the first instant of it, by counting at every start and midnight."""
    parts = defaultdict(list)
    for start, end, device in plays:
        day = dt.datetime.fromtimestamp(start / 1e6, ZONE).date()
        while (low := round(dt.datetime(day.year, day.month, day.day, tzinfo=ZONE).timestamp() * 1e6)) < end:
            tomorrow = day + DAY
            high = round(dt.datetime(tomorrow.year, tomorrow.month, tomorrow.day, tzinfo=ZONE).timestamp() * 1e6)
            for name in (device, "All"):
                parts[day, name].append((max(low, start), min(high, end)))
            day = tomorrow
    out = {}
    for key, spans in parts.items():
        changes = sorted([(a, 1) for a, _ in spans] + [(b, -1) for _, b in spans])
        running, best = 0, (0, 0)
        for at, group in itertools.groupby(changes, key=lambda c: c[0]):
            running += sum(c[1] for c in group)
            best = max(best, (running, -at))
        out[key] = best[0], -best[1]
    return out


def shared_titles(viewers, min_share):
    """title sets -> (viewers, lift), grown title by title as long as enough viewers watched them all."""
    total, watchers = len(viewers), defaultdict(set)
    for viewer, titles in viewers.items():
        for title in titles:
            watchers[title].add(viewer)
    enough = lambda group: len(group) * 10**6 >= round(min_share * 10**6) * total
    single = {t: w for t, w in watchers.items() if enough(w)}
    level, out = {(t,): w for t, w in single.items()}, {}
    while level:
        level = {(*s, t): w & v for s, w in level.items() for t, v in single.items() if t > s[-1] and enough(w & v)}
        for titles, group in level.items():
            expected = math.prod(len(single[t]) / total for t in titles)
            out[titles] = (len(group), pytest.approx(len(group) / total), pytest.approx(len(group) / total / expected))
    return out


def test_scores_use_nothing_from_later_days(spark):
    src, as_of = Sources.from_dir(spark, data_dir("sf0.01")), dt.date(2025, 5, 25)
    whole = churn.score_tier_changes(src.playback, src.entitlements, as_of).collect()
    cut = churn.score_tier_changes(src.playback.where(F.col("event_date") < as_of).repartition(7), src.entitlements.where(F.col("report_date") < as_of), as_of).collect()
    assert sorted(whole) == sorted(cut)
    listed = {v for v, day, tier in snapshots_of(src) if tier == "Premium" and 0 < (as_of - day).days <= 7}
    assert {r["viewer_id"] for r in whole} == listed
    first = churn.score_tier_changes(src.playback, src.entitlements, src.entitlements.agg(F.min("report_date")).first()[0] + DAY)
    assert first.count() > 0 and first.where("score is null or score > 0.5").count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(played, listed, num, den):
    out = set()
    for a in played:
        # Titles whose lengths alone are further apart than any suggestion can be need no comparison.
        near = [(distance(a, b), b) for b in listed if abs(len(a) - len(b)) * (den - num) <= num * len(a)]
        least = min((d for d, _ in near), default=None)
        out |= {(a, b, d) for d, b in near if d == least and d * den <= num * max(len(a), len(b))}
    return out


def test_suggestions_equal_a_comparison_of_all_titles(spark):
    src = Sources.from_dir(spark, data_dir("sf0.001"))
    listed = {r[0] for r in src.title_durations.select(F.lower("title")).collect() if r[0] is not None}
    counts = defaultdict(int)
    for r in src.playback.select(F.lower("title")).collect():
        counts[r[0]] += r[0] is not None and r[0] not in listed
    played = sorted(t for t, n in counts.items() if n)[::4]
    some = src.playback.where(F.lower("title").isin(played) | F.lower("title").isin(list(listed)[:50]))
    rows = title_matches.suggest_title_matches(some, src.title_durations).collect()
    assert {(r["title"], r["suggestion"], r["distance"]) for r in rows} == nearest(played, listed, 1, 5)
    assert all(r["playback_rows"] == counts[r["title"]] for r in rows) and len(rows) > 10


@pytest.mark.parametrize("share", [(1, 10), (1, 5), (2, 5)])
def test_suggestions_for_short_and_repetitive_titles(spark, share):
    words = ["", "a", "ab", "abc", "aaaa", "aaaaa", "aaaaaaaa", "ababab", "abababab", "été", "étés 1", "été 12", "😀😀😀😀x", "😀😀😀😀y", "b", "abcde", "abcdef", "fedcba", "aabbaabb"]
    played, listed = [w.upper() for w in words[::2]] + ["abcd", None], words[1::2] + ["ABCDE", None]
    frame = spark.createDataFrame([(w,) for w in played], "title string")
    lookup = spark.createDataFrame([(w, 30 if w else None) for w in listed] + [("abcde", 20), ("abcde", None)], "title string, set_duration long")
    rows = title_matches.suggest_title_matches(frame, lookup, share[0] / share[1]).collect()
    lower = lambda names: {n.lower() for n in names if n is not None}
    assert {(r["title"], r["suggestion"], r["distance"]) for r in rows} == nearest(lower(played) - lower(listed), lower(listed), *share)
    assert all(r["set_durations"] == [20, 30] for r in rows if r["suggestion"] == "abcde")
