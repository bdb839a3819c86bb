"""Changes of the ad load, estimates of late days and the dashboard repair against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adlens.functions import columns as C
from adlens.plans import jobs, reports, runs, trends
from adlens.sources import schemas, tables
from adlens.sources.readers import Sources

from .conftest import bag, data_dir
from .test_audience import FOLDERS, plays_of

DAY = dt.timedelta(days=1)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@FOLDERS
def test_effects_equal_a_plain_split_and_add_up(spark, folder):
    enriched = jobs.build_enriched(Sources.from_dir(spark, data_dir(folder))).withColumn("content_type", C.canonical_content_type("content_type"))
    sums = defaultdict(lambda: [0, 0])
    for r in enriched.select("event_date", "device_class", "content_type", "ad_seconds", "seconds_with_ads").collect():
        if r["ad_seconds"] is not None and r["seconds_with_ads"] is not None:
            week = r["event_date"] - (r["event_date"].weekday() + 1) % 7 * DAY
            sums[week, r["device_class"], r["content_type"]][0] += r["ad_seconds"]
            sums[week, r["device_class"], r["content_type"]][1] += r["seconds_with_ads"]
    weeks = defaultdict(dict)
    for (week, *segment), (ads, seconds) in sums.items():
        if seconds > 0:
            weeks[week][tuple(segment)] = ads, seconds
    expected = {}
    for week, now in weeks.items():
        before = weeks.get(week - 7 * DAY)
        if not before:
            continue
        total = [60 * sum(a for a, _ in side.values()) / sum(s for _, s in side.values()) for side in (now, before)]
        for segment in now | before:
            share = [side.get(segment, (0, 0))[1] / sum(s for _, s in side.values()) for side in (now, before)]
            rate = [60 * side[segment][0] / side[segment][1] if segment in side else None for side in (now, before)]
            rate = [rate[0] if rate[0] is not None else rate[1], rate[1] if rate[1] is not None else rate[0]]
            mix = (share[0] - share[1]) * (sum(rate) / 2 - sum(total) / 2)
            expected[week, *segment] = share[0], rate[0], mix, (rate[0] - rate[1]) * sum(share) / 2, total[0] - total[1]
    rows = trends.explain_ad_load_change(enriched).collect()
    assert len(rows) == len(expected) > 0
    effects = defaultdict(list)
    for r in rows:
        assert tuple(r[3:]) == pytest.approx(expected[tuple(r[:3])], abs=1e-9)
        effects[r["week_start"], r["total_change"]] += [r["mix_effect"], r["rate_effect"]]
    assert all(math.isclose(sum(parts), change, abs_tol=1e-9) for (_, change), parts in effects.items())


def cheapest_starts(values, min_days, strength):
    """The best of all allowed ways to cut a short series; rounding makes equal costs equal."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / 2 / (n - 1) if n > 1 else 0
    price, options = strength * math.log(n) * noise, []
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            edges = [0, *cuts, n]
            if count and min(b - a for a, b in itertools.pairwise(edges)) < min_days:
                continue
            parts = [values[a:b] for a, b in itertools.pairwise(edges)]
            cost = sum(sum(v * v for v in p) - sum(p) ** 2 / len(p) for p in parts) + price * len(parts)
            options.append((round(cost, 7), len(parts), edges[:-1]))
    return min(options)[2]


def test_levels_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(150):
        values = [float(rng.randint(0, 3) + rng.choice([0, 0, 9])) for _ in range(rng.randint(1, 11))]
        for min_days, strength in ((1, 0.5), (2, 0.2), (3, 1.0)):
            assert trends.level_starts(values, min_days, strength) == cheapest_starts(values, min_days, strength), values
    assert trends.level_starts([0.1] * 40, 7, 3.0) == [0]
    # The middle value lies as far from one level as from the other; the earlier cut is taken.
    assert trends.level_starts([0.0] * 7 + [4.0] + [8.0] * 7, 7, 0.1) == [0, 7]


def test_planted_changes_are_found(spark):
    rng, start, rows = random.Random(3), dt.date(2025, 3, 1), []
    for n in range(90):
        if n % 10 != 4:
            level = 5 if n < 30 else 9 if n < 61 else 6
            rows += [(start + n * DAY, "TV", "tv-wwe", int(60 * (level + rng.uniform(-0.5, 0.5))), 3600), (start + n * DAY, "Web", "Movies", 60, 3600)]
    rows += [(start, "Mobile", "Movies", None, 3600), (start, "Mobile", "TV-Kids", 120, 3600)]
    frame = spark.createDataFrame(rows, "event_date date, device_class string, content_type string, ad_seconds long, seconds_with_ads long")
    found = sorted(trends.ad_load_changepoints(frame).collect(), key=lambda r: r[:3])
    series = lambda device: [(r["start_date"], r["end_date"], r["days"]) for r in found if r["device_class"] == device]
    assert series("TV") == [(start, start + 29 * DAY, 27), (start + 30 * DAY, start + 60 * DAY, 28), (start + 61 * DAY, start + 89 * DAY, 26)]
    assert series("Web") == [(start, start + 89 * DAY, 81)] and series("Mobile") == [(start, start, 1)]
    levels = [r for r in found if r["device_class"] == "TV"]
    assert {r["content_type"] for r in levels} == {"TV-Wwe"} and levels[0]["change"] is None
    assert levels[1]["change"] == pytest.approx(levels[1]["level"] - levels[0]["level"]) == pytest.approx(4, abs=0.3)


def test_levels_cover_every_known_day_once(spark):
    enriched = jobs.build_enriched(Sources.from_dir(spark, data_dir("sf0.001")))
    rates = reports.ad_load_alerts(enriched).where("ad_rate is not null").groupBy("device_class", "content_type").count()
    days = trends.ad_load_changepoints(enriched).groupBy("device_class", "content_type").agg(F.sum("days"))
    assert bag(rates.collect()) == bag(days.collect())


@FOLDERS
@pytest.mark.parametrize("known_at", [dt.datetime(2025, 5, 20, 16, tzinfo=dt.timezone.utc), dt.datetime(2025, 4, 10, tzinfo=dt.timezone.utc)])
def test_estimates_equal_a_plain_count_of_delays(spark, folder, known_at):
    src = Sources.from_dir(spark, data_dir(folder))
    micros = lambda column: F.unix_micros(column).alias(column)
    loaded = {}
    for viewer, day, at in src.entitlements.where("entitlement = 'Premium'").select("viewer_id", "report_date", micros("loaded_at")).collect():
        loaded[viewer, day] = min(at, loaded.get((viewer, day), at))
    received = dict(src.playback.select("playback_id", micros("received_at")).collect())
    now, recent, delays = (known_at - EPOCH) // dt.timedelta(microseconds=1), defaultdict(list), []
    since = lambda at, day: at - (dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
    for p in plays_of(src):
        key = p["viewer_id"], p["event_date"]
        if (p["consumption_type"] or "").lower() != "vod" or key not in loaded:
            continue
        known = max(received[p["playback_id"]], loaded[key])
        if known <= now and (known_at.date() - p["event_date"]).days <= 14:
            recent[p["event_date"]].append(p)
        elif known <= now:
            delays.append(since(known, p["event_date"]))
    rows = trends.estimate_incomplete_days(src.playback, src.entitlements, known_at).collect()
    assert {r["event_date"] for r in rows} == set(recent) and len(rows) == len(recent) > 0
    for r in rows:
        plays = recent[r["event_date"]]
        share = sum(d <= since(now, r["event_date"]) for d in delays) / len(delays) if delays else None
        estimate = lambda values, unit: sum(values) / unit / share if share and values else None
        starts = [p["views_started"] for p in plays if p["views_started"] is not None]
        ads = [p["seconds_with_ads"] - p["seconds_no_ads"] for p in plays if p["seconds_with_ads"] is not None and p["seconds_no_ads"] is not None]
        seconds = [p["seconds_with_ads"] for p in plays if p["seconds_with_ads"] is not None]
        assert tuple(r[1:]) == pytest.approx((len(plays), share, estimate(starts, 1), estimate(ads, 60), estimate(seconds, 3600)))


@FOLDERS
def test_a_repair_merges_equal_keys_fills_days_and_is_final(spark, folder):
    src = Sources.from_dir(spark, data_dir(folder))
    stored = src.dashboard_daily.select(*schemas.DASHBOARD_COLUMNS)
    days = {r[0] for r in stored.select("event_date").distinct().collect()} - {None}
    gaps = [min(days) + n * DAY for n in range((max(days) - min(days)).days) if min(days) + n * DAY not in days]
    rows = {tuple(r) for r in stored.collect()}
    merged = defaultdict(list)
    for r in itertools.chain(rows, map(tuple, jobs.backfill_rows(src, gaps, hours_basis="with_ads").collect())):
        key = dict(zip(schemas.DASHBOARD_KEYS, r))
        day, label = key["event_date"], key["content_type"]
        if day is not None:
            first = dt.date(day.year, 1, 1)
            key["week"] = ((day - first).days + (first.weekday() + 1) % 7) // 7
        labels = {"tv-wwe": "TV-Wwe", "tv-sports": "TV-Sports", "tv-kids": "TV-Kids", "tv-originals": "TV-Originals", "tv-others": "TV-Others", "movies-kids": "Movies-Kids", "movies": "Movies"}
        key["content_type"] = None if label is None else labels.get(label.lower(), label.lower())
        key["set_duration"] = 40 if key["set_duration"] == 50 else key["set_duration"]
        key["first_genre"] = None if key["first_genre"] is None else key["first_genre"].strip()
        merged[tuple(key.values())].append(r[8:])
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    expected = Counter((*key, *(None if t is None else round(t, 2) for t in map(total, zip(*parts)))) for key, parts in merged.items())

    repaired = jobs.repair_dashboard(stored, src)
    got = Counter((*r[:8], *(None if v is None else round(v, 2) for v in r[8:])) for r in repaired.collect())
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
    assert {r[0] for r in repaired.select("event_date").distinct().collect()} >= days
    name = f"repair_{folder.replace('.', '_')}"
    tables.publish_table(stored, name, ["event_date"])
    once = bag(runs.run_repair_dashboard(spark, name, src).collect())
    assert once == bag(repaired.collect()) == bag(runs.run_repair_dashboard(spark, name, src).collect())


def test_an_empty_dashboard_stays_empty(spark):
    src = Sources.from_dir(spark, data_dir("sf0.001"))
    assert jobs.repair_dashboard(src.dashboard_daily.limit(0), src).count() == 0
