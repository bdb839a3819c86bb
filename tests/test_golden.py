"""A small hand-computed scenario run through the main jobs.

Seven playback rows on 2023-05-14 (a Sunday, week 20) from device 'Www',
franchise 'Other', pod 'preroll', 15-second ads.  Viewer u1 holds Premium
(its snapshot was loaded twice), u2 holds Free, u3 has no snapshot; row 6 is
anonymous and row 7 is not on demand.  The viewers and titles are made up
for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from adlens.plans import jobs
from adlens.sources import schemas
from adlens.sources.readers import Sources

DAY = dt.date(2023, 5, 14)
TS = dt.datetime(2023, 5, 14, 12, 0, 0)


def playback_row(i, viewer, category, genres, title, consumption, starts, ads, with_ads, no_ads):
    return (
        i, viewer, DAY, TS, TS, "Www", category, genres, title, "Other", consumption,
        starts, float(ads), 1, 15.0, "preroll", with_ads, no_ads,
    )


@pytest.fixture(scope="module")
def src(spark):
    rows = [
        playback_row(1, "u1", "tv", "Sports; Soccer", "Match Day", "VOD", 1, 2, 1920, 1800),
        playback_row(2, "u1", "tv", "Sports; Soccer", "MATCH DAY", "vod", 0, 1, 1698, 1668),
        playback_row(3, "u1", "Sports", "Sports", "Match Day", "VOD", 1, 1, 630, 600),
        playback_row(4, "u2", "tv", "Drama", "Late Story", "VOD", 1, 1, 630, 600),
        playback_row(5, "u3", "tv", "Drama", "Late Story", "VOD", 1, 1, 630, 600),
        playback_row(6, None, "tv", "Drama", "Late Story", "VOD", 1, 1, 630, 600),
        playback_row(7, "u1", "tv", "Drama", "Late Story", "Linear", 1, 1, 630, 600),
    ]
    ent = [("u1", DAY, "Premium", TS), ("u1", DAY, "Premium", TS), ("u2", DAY, "Free", TS)]
    return Sources(
        playback=spark.createDataFrame(rows, schemas.PLAYBACK),
        entitlements=spark.createDataFrame(ent, schemas.ENTITLEMENTS),
        title_durations=spark.createDataFrame([("match day", 90)], schemas.TITLE_DURATIONS),
        originals=spark.createDataFrame([], schemas.ORIGINALS),
        enriched_history=spark.createDataFrame([], schemas.ENRICHED),
    )


def measures(rows, *extra):
    return sorted((r["content_type"], r["content_starts"], r["ad_units"], r["ad_minutes"], r["hours_watched"], *[r[e] for e in extra]) for r in rows)


def test_enriched_keeps_premium_on_demand_rows(spark, src):
    rows = jobs.build_enriched(src, DAY, DAY, DAY).collect()
    assert sorted(r["seconds_with_ads"] for r in rows) == [630, 1698, 1920]
    assert {r["week"] for r in rows} == {20}
    assert {r["set_duration"] for r in rows} == {90}


def test_all_tiers_keeps_viewers_without_snapshot(spark, src):
    rows = jobs.enrich_all_tiers(src, DAY, DAY, DAY).collect()
    assert len(rows) == 5
    assert sorted((r["viewer_id"], r["entitlement"]) for r in rows if r["viewer_id"] != "u1") == [("u2", "Free"), ("u3", None)]


def test_daily_dashboard(spark, src):
    rows = jobs.build_daily_dashboard(src, DAY, DAY, DAY).collect()
    assert measures(rows) == [("TV-Others", 1, 1.0, 1.0, 0.18), ("TV-Sports", 1, 3.0, 3.0, 1.01)]
    assert {(r["entitlement"], r["device_class"], r["first_genre"]) for r in rows} == {("Premium", "Web", "sports")}


def test_title_dashboard_keeps_dominant_type_only(spark, src):
    rows = jobs.build_title_dashboard(src, DAY, DAY, DAY).collect()
    assert measures(rows) == [("TV-Sports", 1, 3.0, 3.0, 1.01)]


def test_backfill_counts_hours_without_ads(spark, src):
    empty = spark.createDataFrame([], schemas.DAILY_DASHBOARD)
    rows = jobs.backfill_days_replace(empty, src, [DAY], DAY).collect()
    assert measures(rows) == [("TV-Others", 1, 1.0, 1.0, 0.17), ("TV-Sports", 1, 3.0, 3.0, 0.96)]


def test_ad_rates_count_every_snapshot_copy(spark, src):
    rows = jobs.ad_rates(src, DAY, DAY, DAY).collect()
    got = measures(rows, "ad_units_per_hour", "ad_minutes_per_hour")
    assert got == [("Tv-Others", 2, 2.0, 1.0, 0.33, 6.06, 3.03), ("Tv-Sports", 2, 6.0, 5.0, 1.93, 3.11, 2.59)]
    deduped = measures(jobs.ad_rates(src, DAY, DAY, DAY, dedupe=True).collect())
    assert deduped == [("Tv-Others", 1, 1.0, 1.0, 0.17), ("Tv-Sports", 1, 3.0, 3.0, 0.96)]
