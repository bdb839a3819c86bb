"""Reports by clock hour and against earlier weeks, compared with plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from adlens.functions import columns as C
from adlens.plans import jobs, reports
from adlens.sources.readers import Sources

from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_load_follows_the_new_york_clock(spark, folder):
    src = Sources.from_dir(spark, data_dir(folder))
    premium = {(r["viewer_id"], r["report_date"]) for r in src.entitlements.where("entitlement = 'Premium'").collect()}
    plays = {r["playback_id"]: r for r in src.playback.withColumn("us", F.unix_micros("session_start")).collect()}
    starts, misdated = defaultdict(int), defaultdict(int)
    for r in plays.values():
        if (r["consumption_type"] or "").lower() == "vod" and (r["viewer_id"], r["event_date"]) in premium:
            at = dt.datetime.fromtimestamp(r["us"] // 10**6, ZoneInfo("America/New_York"))
            starts[at.date(), at.hour] += r["views_started"] or 0
            misdated[at.date(), at.hour] += r["event_date"] != at.date()
    rows = reports.hourly_ad_load(src.playback, src.entitlements).collect()
    assert {(r["local_date"], r["hour"]): r["content_starts"] or 0 for r in rows} == starts
    assert {(r["local_date"], r["hour"]): r["misdated"] for r in rows} == misdated


def test_alerts_compare_a_day_with_its_four_weeks_before(spark):
    enriched = jobs.build_enriched(Sources.from_dir(spark, data_dir("sf0.001")))
    kind = C.canonical_content_type("content_type").alias("kind")
    groups = enriched.groupBy("event_date", "device_class", kind).agg(F.sum("ad_seconds").alias("a"), F.sum("seconds_with_ads").alias("s"))
    rates = {(r[0], r[1], r[2]): 60 * r["a"] / r["s"] if r["a"] is not None and (r["s"] or 0) > 0 else None for r in groups.collect()}
    rows = reports.ad_load_alerts(enriched).collect()
    assert len(rows) == len(rates)
    for r in rows:
        day, *key = r["event_date"], r["device_class"], r["content_type"]
        before = [rates.get((day - dt.timedelta(days=n), *key)) for n in range(1, 29)]
        before = [x for x in before if x is not None]
        assert r["ad_rate"] == pytest.approx(rates[(day, *key)]) and r["baseline_days"] == len(before)
        assert r["baseline_mean"] == (pytest.approx(statistics.mean(before)) if before else None)
        assert r["baseline_sd"] == (pytest.approx(statistics.stdev(before), abs=1e-9) if len(before) > 1 else None)


def test_alert_needs_a_week_of_values_and_a_clear_change(spark):
    first = dt.date(2025, 4, 1)
    rate = [10.0, 11.0] * 5 + [30.0]
    rows = [(first + dt.timedelta(days=n), "TV", "Movies", int(60 * x), 3600) for n, x in enumerate(rate)]
    rows += [(first + dt.timedelta(days=n), "Web", "Movies", int(60 * x), 3600) for n, x in enumerate(rate[5:])]
    enriched = spark.createDataFrame(rows, "event_date date, device_class string, content_type string, ad_seconds long, seconds_with_ads long")
    alerts = [(r["event_date"], r["device_class"]) for r in reports.ad_load_alerts(enriched).where("alert").collect()]
    assert alerts == [(first + dt.timedelta(days=10), "TV")]
