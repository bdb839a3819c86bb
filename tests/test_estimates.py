"""Approximate reports against exact answers, the sampled preview against its
error bound, the forecast against brute-force least squares, and the slot
length imputation against held-out titles."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.plans import estimates, jobs
from adlens.sources.readers import Sources

from .conftest import data_dir


@pytest.fixture(scope="module")
def enriched(spark):
    return jobs.build_enriched(Sources.from_dir(spark, data_dir("sf0.01")))


def test_daily_reach_within_five_percent(enriched):
    approx = estimates.approx_daily_reach(enriched)
    exact = enriched.groupBy("event_date", "device_class", "content_type").agg(F.count_distinct("viewer_id").alias("exact"))
    rows = approx.join(exact, ["event_date", "device_class", "content_type"]).collect()
    assert rows
    for r in rows:
        assert abs(r["viewers"] - r["exact"]) <= 0.05 * r["exact"]
        assert r["exact"] > 0 or r["viewers"] == 0


def test_title_reach_within_five_percent(enriched):
    approx = estimates.approx_title_reach(enriched)
    exact = enriched.groupBy("title").agg(F.count_distinct("viewer_id").alias("exact"))
    for r in approx.join(exact, approx["title"].eqNullSafe(exact["title"])).collect():
        assert abs(r["viewers"] - r["exact"]) <= 0.05 * r["exact"]


def test_session_quantiles_are_close_in_rank(enriched):
    got = {(r["event_date"], r["content_type"]): r for r in estimates.approx_session_quantiles(enriched).collect()}
    values = (
        enriched.where(F.col("seconds_no_ads").isNotNull())
        .groupBy("event_date", "content_type")
        .agg(F.sort_array(F.collect_list("seconds_no_ads")).alias("v"))
        .collect()
    )
    assert len(values) == len(got)
    for row in values:
        v = row["v"]
        n = len(v)
        r = got[(row["event_date"], row["content_type"])]
        assert r["n"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_sampled_dashboard_is_close_on_large_groups(spark):
    n = 200_000
    df = spark.range(n).select(
        F.lit("Premium").alias("entitlement"),
        F.lit(dt.date(2025, 4, 1)).alias("event_date"),
        F.lit("TV").alias("device_class"),
        F.lit("TV-Others").alias("content_type"),
        F.lit(1).cast("bigint").alias("views_started"),
        F.lit(1.0).alias("ads_viewed"),
        F.lit(30).cast("bigint").alias("ad_seconds"),
        (F.lit(600) + F.col("id") % 101).alias("seconds_with_ads"),
    )
    est = estimates.scaled_dashboard(df.sample(0.1, 7), 0.1).collect()[0]
    exact_hours = df.agg(F.sum("seconds_with_ads")).first()[0] / 3600
    assert abs(est["content_starts"] - n) <= 0.1 * n
    assert abs(est["ad_units"] - n) <= 0.1 * n
    assert abs(est["ad_minutes"] - n / 2) <= 0.1 * n / 2
    assert abs(est["hours_watched"] - exact_hours) <= 0.1 * exact_hours


def series_frame(spark, values):
    start = dt.date(2025, 3, 2)
    rows = [(start + dt.timedelta(days=i), "TV", "Movies", float(a), float(h)) for i, (a, h) in enumerate(values)]
    return spark.createDataFrame(rows, "event_date date, device_class string, content_type string, ad_minutes double, hours_watched double")


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    weekday = [5, -3, 0, 2, -1, -4, 1]
    values = [(100 + 2 * t + weekday[t % 7], 50 + 0.5 * t + weekday[t % 7]) for t in range(35)]
    out = estimates.forecast_series(series_frame(spark, values), horizon=7).orderBy("forecast_date").collect()
    assert len(out) == 7
    for step, r in enumerate(out, start=1):
        t = 34 + step
        assert r["ad_minutes"] == pytest.approx(100 + 2 * t + weekday[t % 7], abs=1e-6)
        assert r["hours_watched"] == pytest.approx(50 + 0.5 * t + weekday[t % 7], abs=1e-6)


def test_forecast_equals_brute_force_least_squares(spark):
    rng = np.random.default_rng(3)
    n = 31
    y = 40 + 1.5 * np.arange(n) + rng.normal(0, 3, n)
    out = estimates.forecast_series(series_frame(spark, [(v, v) for v in y]), horizon=3).orderBy("forecast_date").collect()
    start = dt.date(2025, 3, 2)
    dows = [((start + dt.timedelta(days=i)).isoweekday() % 7) for i in range(n + 3)]
    design = np.zeros((n + 3, 8))
    design[:, 0] = np.arange(n + 3)
    for i, d in enumerate(dows):
        design[i, 1 + d] = 1.0
    coef, *_ = np.linalg.lstsq(design[:n], y, rcond=None)
    expected = design[n:] @ coef
    assert [r["ad_minutes"] for r in out] == pytest.approx(list(np.maximum(expected, 0.0)), rel=1e-9)


def test_forecast_history_keeps_untyped_rows_and_counts_a_doubled_day_once(spark):
    first, second = dt.date(2025, 3, 23), dt.date(2025, 3, 24)
    day = [("TV", None, 5.0, 1.0), ("TV", "Movies", 7.0, 2.0), ("TV", "Movies", 7.0, 2.0), ("TV", "movies", 1.0, 1.0)]
    rows = [(first, *r) for r in day] + [(second, *r) for r in day * 2]
    stored = spark.createDataFrame(rows, "event_date date, device_class string, content_type string, ad_minutes double, hours_watched double")
    series = estimates.daily_series(stored)
    got = {(r["event_date"], r["content_type"]): (r["ad_minutes"], r["hours_watched"]) for r in series.collect()}
    assert got == {(d, t): v for d in (first, second) for t, v in ((None, (5.0, 1.0)), ("Movies", (15.0, 5.0)))}
    ahead = estimates.forecast_series(series, horizon=1).collect()
    assert {r["content_type"]: r["history_days"] for r in ahead} == {None: 2, "Movies": 2}


def test_sampled_dashboard_of_all_rows_is_the_exact_one(spark, enriched):
    src = Sources.from_dir(spark, data_dir("sf0.01"))
    got = estimates.sampled_daily_dashboard(src, fraction=1.0)
    assert sorted(map(str, got.collect())) == sorted(map(str, estimates.scaled_dashboard(enriched, 1.0).collect()))


def test_imputation_beats_the_most_common_length_on_held_out_titles(spark):
    random.seed(11)
    categories = {"movies": 120, "tv": 30, "news": 60, "sports": 210}
    titles = []
    for i in range(400):
        cat = random.choice(list(categories))
        dur = categories[cat] if random.random() < 0.8 else random.choice([20, 40, 90])
        titles.append((f"title {i}", cat, dur))
    plays = [(t, c.upper() if j % 2 else c, "Other") for t, c, _ in titles for j in range(3)]
    playback = spark.createDataFrame(plays, "title string, category string, franchise string")
    held_out = {t for t, _, _ in titles[300:]}
    lookup = spark.createDataFrame([(t, d) for t, _, d in titles[:300]], "title string, set_duration bigint")
    predicted = {r["title"]: r["predicted_duration"] for r in estimates.impute_set_duration(playback, lookup).collect()}
    assert set(predicted) == held_out
    truth = {t: d for t, _, d in titles}
    accuracy = sum(predicted[t] == truth[t] for t in held_out) / len(held_out)
    majority = max(set(truth.values()), key=lambda d: sum(truth[t] == d for t, _, _ in titles[:300]))
    baseline = sum(truth[t] == majority for t in held_out) / len(held_out)
    assert accuracy > baseline + 0.2


def test_imputation_backs_off_to_all_titles(spark):
    plays = [
        ("a", "movies", "x"),
        ("b", "movies", "y"),
        ("c", "movies", "y"),
        ("d", "tv", "x"),
        ("new movie", "Movies", "z"),
        ("new movie y", "movies", "y"),
        ("new doc", "documentary", "x"),
        ("no category", None, None),
    ]
    playback = spark.createDataFrame(plays, "title string, category string, franchise string")
    lookup = spark.createDataFrame(
        [("A", 120), ("b", 90), ("c", 90), ("d", 30), (None, 60)], "title string, set_duration bigint"
    )
    rows = estimates.impute_set_duration(playback, lookup).collect()
    got = {r["title"]: (r["predicted_duration"], r["basis"], r["support"]) for r in rows}
    assert got == {
        "new movie": (90, "category", 2),
        "new movie y": (90, "category+franchise", 2),
        "new doc": (90, "all_titles", 2),
        "no category": (90, "all_titles", 2),
    }


def test_viewer_ad_minutes_against_exact(enriched):
    from adlens.plans import reports

    got = {r["event_date"]: r for r in reports.viewer_ad_minutes(enriched).collect()}
    per_viewer = (
        enriched.groupBy("event_date", "viewer_id")
        .agg((F.sum("ad_seconds") / 60.0).alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy("event_date")
        .agg(F.sort_array(F.collect_list("m")).alias("v"))
        .collect()
    )
    assert len(per_viewer) == len(got)
    for row in per_viewer:
        v, r = row["v"], got[row["event_date"]]
        assert r["viewers"] == len(v)
        assert r["mean_minutes"] == pytest.approx(sum(v) / len(v))
        slack = math.ceil(0.01 * len(v))
        for q, col in ((0.5, "median_minutes"), (0.9, "p90_minutes")):
            positions = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert positions and min(abs(p - math.ceil(q * len(v))) for p in positions) <= slack
