"""Laws the jobs must keep on the test tables: conservation, idempotence,
doubling of appended days and the relations between reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlens.functions import columns as C
from adlens.plans import diagnostics, jobs, reports
from adlens.sources.readers import Sources

from .conftest import bag, data_dir

DAYS = [dt.date(2025, 4, 8), dt.date(2025, 4, 9)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def src(spark, request):
    return Sources.from_dir(spark, data_dir(request.param))


def total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_daily_dashboard_conserves_starts(src):
    enriched = jobs.build_enriched(src)
    assert total(jobs.daily_dashboard(enriched), "content_starts") == total(enriched, "views_started")


def test_title_dashboard_never_exceeds_daily(src):
    daily = total(jobs.build_daily_dashboard(src), "content_starts")
    assert total(jobs.build_title_dashboard(src), "content_starts") <= daily


def test_dashboard_conservation_is_balanced(src):
    rows = diagnostics.dashboard_conservation(jobs.build_enriched(src)).collect()
    assert all(r["balanced"] for r in rows)


def test_relabel_is_idempotent(src):
    once = jobs.relabel_content_types(src.dashboard_daily)
    assert bag(jobs.relabel_content_types(once).collect()) == bag(once.collect())
    legacy = once.where(F.col("content_type").isin("Tv-originals", "Tv-WWE", "Tv-Others", "Tv-Kids", "Movies-kids", "Tv-Sports"))
    assert legacy.count() == 0


def test_correct_durations_is_idempotent(src):
    once = jobs.correct_title_durations(src.title_durations)
    assert once.where(F.col("set_duration") == 50).count() == 0
    assert once.count() == src.title_durations.count()
    assert bag(jobs.correct_title_durations(once).collect()) == bag(once.collect())


def test_replace_backfill_is_idempotent(src):
    once = jobs.backfill_days_replace(src.dashboard_daily, src, DAYS)
    twice = jobs.backfill_days_replace(once, src, DAYS)
    assert bag(twice.collect()) == bag(once.collect())


def test_append_backfill_twice_doubles_the_day(src):
    once = jobs.backfill_day_append(src.dashboard_daily, src, DAYS[0])
    twice = jobs.backfill_day_append(once, src, DAYS[0])
    new_rows = jobs.backfill_rows(src, [DAYS[0]])
    assert twice.count() == src.dashboard_daily.count() + 2 * new_rows.count()


def test_backfill_with_ads_equals_daily_dashboard_of_the_day(src):
    replaced = jobs.backfill_days_replace(src.dashboard_daily, src, DAYS, hours_basis="with_ads")
    for day in DAYS:
        fresh = jobs.daily_dashboard(jobs.build_enriched(src, day, day, include_history=False))
        assert bag(replaced.where(F.col("event_date") == day).collect()) == bag(fresh.collect())


def test_banding_twice_changes_nothing(src):
    banded = jobs.migrate_duration_bands(src.dashboard_daily)
    assert banded.columns[-1] == "set_duration"
    assert dict(banded.dtypes)["set_duration"] == "string"
    assert bag(jobs.migrate_duration_bands(banded).collect()) == bag(banded.collect())


def test_banded_backfill_is_idempotent_and_typed(src):
    banded = jobs.migrate_duration_bands(src.dashboard_daily)
    once = jobs.backfill_banded_replace(banded, src, DAYS)
    assert once.dtypes == banded.dtypes
    assert bag(jobs.backfill_banded_replace(once, src, DAYS).collect()) == bag(once.collect())


def test_missing_day_backfill_adds_nothing_on_rerun(src):
    once = jobs.backfill_missing_days(src.dashboard_daily, src)
    assert once.count() == jobs.backfill_missing_days(once, src).count()


def test_refresh_enriched_days_is_idempotent(src):
    base = jobs.build_enriched(src)
    once = jobs.refresh_enriched_days(base, src, DAYS)
    assert bag(jobs.refresh_enriched_days(once, src, DAYS).collect()) == bag(once.collect())


def test_ad_rates_dedup_keeps_keys_and_never_grows(src):
    full = jobs.ad_rates(src)
    dedup = jobs.ad_rates(src, dedupe=True)
    keys = ["event_date", "entitlement", "week", "device_class", "first_genre", "content_type", "ad_length_bucket", "ad_pod"]
    assert bag(full.select(keys).collect()) == bag(dedup.select(keys).collect())
    assert total(dedup, "content_starts") <= total(full, "content_starts")


def test_sports_news_labels_keep_daily_totals(src):
    plain = jobs.build_daily_dashboard(src).groupBy("event_date").agg(F.sum("content_starts").alias("s"))
    sports = jobs.daily_dashboard_sports_news(src).groupBy("event_date").agg(F.sum("content_starts").alias("s"))
    assert bag(plain.collect()) == bag(sports.collect())


def test_sports_news_title_dashboard_stays_within_its_daily_dashboard(src):
    title = jobs.title_dashboard_sports_news(src).groupBy("event_date").agg(F.sum("content_starts").alias("t"))
    daily = jobs.daily_dashboard_sports_news(src).groupBy("event_date").agg(F.sum("content_starts").alias("d"))
    rows = daily.join(title, "event_date", "left").collect()
    assert rows and all((r["t"] or 0) <= r["d"] for r in rows)


def test_weekly_reach_lies_between_daily_max_and_daily_sum(src):
    enriched = jobs.build_enriched(src)
    weekly = reports.weekly_title_reach(enriched)
    week = [F.year("event_date").cast("bigint").alias("year"), C.report_week("event_date").alias("week")]
    daily = (
        enriched.groupBy(*week, "title", "event_date")
        .agg(F.count_distinct("viewer_id").alias("v"))
        .groupBy("year", "week", "title")
        .agg(F.max("v").alias("most"), F.sum("v").alias("all_days"))
    )
    rows = weekly.join(daily, ["year", "week", "title"], "full").collect()
    assert rows and all(r["most"] <= r["viewers"] <= r["all_days"] for r in rows if r["title"] is not None)


def test_pod_shares_sum_to_one(src):
    shares = reports.pod_mix(jobs.build_enriched(src)).groupBy("event_date", "content_type").agg(
        F.sum("share").alias("s"), F.sum("ads_viewed").alias("a")
    )
    for row in shares.where(F.col("a") > 0).collect():
        assert abs(row["s"] - 1.0) < 1e-9


def test_title_gap_is_never_negative(src):
    rows = diagnostics.title_vs_daily_gap(jobs.build_enriched(src)).collect()
    assert all(r["missing_starts"] >= 0 for r in rows)


def test_history_schema_matches(src):
    assert all(r["matches"] for r in diagnostics.history_schema_check(src.enriched_history).collect())
