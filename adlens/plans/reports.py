"""Ad-load reports built on the enriched rows: weekly, per tier, per device,
pod mix, top titles and ad-length share.

Each report aggregates first and applies windows only to the aggregated
rows (one row per day and group), so no window partition ever holds raw
playback rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..operators import enrich as E
from ..operators import rollup as R
from ..sources.readers import Sources
from . import jobs


def weekly_ad_load(enriched: DataFrame) -> DataFrame:
    """Ad load per (year, Sunday-based week, tier, device class, content type), with rates."""
    keys = [
        F.year("event_date").cast("bigint").alias("year"),
        C.report_week("event_date").alias("week"),
        F.col("entitlement"),
        F.col("device_class"),
        F.col("content_type"),
    ]
    return jobs.with_rates(R.rollup_measures(enriched, keys, "with_ads"))


def weekly_title_reach(enriched: DataFrame) -> DataFrame:
    """Exact distinct viewers and content starts per (year, Sunday-based week, title).

    A single distinct count is planned as two aggregations: rows are first
    reduced to one per (week, title, viewer) on the full key, then counted
    per (week, title) with map-side partial counts, so a title holding a
    large share of the rows never lands whole in one task.
    """
    keys = [
        F.year("event_date").cast("bigint").alias("year"),
        C.report_week("event_date").alias("week"),
        F.col("title"),
    ]
    return enriched.groupBy(*keys).agg(
        F.count_distinct("viewer_id").alias("viewers"),
        F.sum("views_started").alias("content_starts"),
    )


def tier_ad_load_comparison(all_tiers: DataFrame) -> DataFrame:
    """Daily ad load and rates per subscription tier (NULL tier: no snapshot)."""
    return jobs.with_rates(R.rollup_measures(all_tiers, ["event_date", "entitlement"], "with_ads"))


def device_ad_load(enriched: DataFrame) -> DataFrame:
    """Daily ad load and rates per device class."""
    return jobs.with_rates(R.rollup_measures(enriched, ["event_date", "device_class"], "with_ads"))


def pod_mix(enriched: DataFrame) -> DataFrame:
    """Share of ad units by ad break position within each day and content type."""
    pods = enriched.groupBy("event_date", "content_type", "ad_pod").agg(F.sum("ads_viewed").alias("ads_viewed"))
    total = F.sum("ads_viewed").over(Window.partitionBy("event_date", "content_type"))
    return pods.withColumn("share", F.try_divide(F.col("ads_viewed"), F.when(total != 0, total)))


def top_titles_by_ad_minutes(enriched: DataFrame, top: int = 10) -> DataFrame:
    """The titles with the most ad minutes each day (top ``top``, ties at the boundary kept)."""
    minutes = (
        enriched.where(F.col("title").isNotNull())
        .groupBy("event_date", "title")
        .agg((F.sum("ad_seconds") / F.lit(60.0)).alias("ad_minutes"))
        .where(F.col("ad_minutes").isNotNull())
    )
    ranked = minutes.withColumn(
        "rank", F.rank().over(Window.partitionBy("event_date").orderBy(F.desc("ad_minutes"))).cast("bigint")
    )
    return ranked.where(F.col("rank") <= top)


def ad_length_share(
    src: Sources, start=dt.date(2025, 4, 1), end=dt.date(2025, 4, 10), as_of=jobs.DEFAULT_AS_OF
) -> DataFrame:
    """Daily Premium ad units per ad-length bucket and their share of the day.

    Uses the rows behind the ad-rates report, so every loaded copy of a
    snapshot counts (carried as a weight rather than repeated rows).
    """
    classified = E.classify(src.playback, src.originals, None, start, end, as_of)
    rows = E.attach_tier_copies(classified, src.entitlements, start, end)
    buckets = rows.groupBy("event_date", "ad_length_bucket").agg(
        F.sum(F.col("ads_viewed") * F.col("snapshot_copies")).alias("_units")
    )
    day_total = F.sum("_units").over(Window.partitionBy("event_date"))
    return buckets.select(
        "event_date",
        "ad_length_bucket",
        F.round("_units", 0).cast("double").alias("ad_units"),
        F.try_divide(F.col("_units"), F.when(day_total != 0, day_total)).alias("share"),
    )


def slot_band_ad_load(enriched: DataFrame) -> DataFrame:
    """Daily ad load and per-hour rates per slot-length band (NULL band: title not in the lookup)."""
    rows = enriched.withColumn("slot_band", C.duration_band("set_duration"))
    return jobs.with_rates(R.rollup_measures(rows, ["event_date", "slot_band"], "with_ads"))


def pod_ad_rates(enriched: DataFrame) -> DataFrame:
    """Daily ad load and per-hour rates per ad break position (spellings compared exactly)."""
    return jobs.with_rates(R.rollup_measures(enriched, ["event_date", "ad_pod"], "with_ads"))


def viewer_ad_minutes(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day, how ad minutes spread over viewers: viewers, mean, median and 90th percentile.

    Ad seconds are summed per viewer-day first (a shared account is one
    group, merged map-side), then summarised per day with a mergeable
    quantile summary; viewers with no known ad time are left out.
    """
    per_viewer = (
        enriched.groupBy("event_date", "viewer_id")
        .agg((F.sum("ad_seconds") / F.lit(60.0)).alias("minutes"))
        .where(F.col("minutes").isNotNull())
    )
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return per_viewer.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.avg("minutes").alias("mean_minutes"),
        q[0].alias("median_minutes"),
        q[1].alias("p90_minutes"),
    )


def premium_plays(playback: DataFrame, entitlements: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of on-demand playback by Premium viewers, with ad seconds, each record once however often it came.

    Copies of a record are equal, so distinct rows are enough and need no sort.
    """
    premium = entitlements.where(F.col("entitlement") == rules.PREMIUM).select("viewer_id", F.col("report_date").alias("event_date"))
    rows = E.known_on_demand(playback).join(premium, ["viewer_id", "event_date"], "left_semi")
    measures = ("views_started", "ads_viewed", "seconds_with_ads", "seconds_no_ads")
    return rows.select("playback_id", *columns, *measures).distinct().withColumn("ad_seconds", C.ad_seconds())


def hourly_ad_load(playback: DataFrame, entitlements: DataFrame, zone: str = rules.ORIGINALS_ZONE) -> DataFrame:
    """Premium ad load and rates per day and clock hour in ``zone``.

    A play counts in the hour it starts.  ``misdated`` counts plays whose reporting day is another than that date.
    """
    keys = [C.date_in_zone("session_start", zone).alias("local_date"), C.hour_in_zone("session_start", zone).alias("hour")]
    plays = premium_plays(playback, entitlements, "event_date", "session_start").select("*", *keys)
    misdated = F.count_if(F.col("event_date") != F.col("local_date")).alias("misdated")
    summed = plays.groupBy("local_date", "hour").agg(misdated, *R.measure_sums("with_ads"))
    return jobs.with_rates(summed.select("local_date", "hour", "misdated", *R.rounded_measures()))


def originals_launch_curve(playback: DataFrame, entitlements: DataFrame, originals: DataFrame) -> DataFrame:
    """Viewers and ad load of each original per day since it was first highlighted.

    Plays are reduced to one row per (program, day, viewer) first.  A viewer is
    new on the first of these days, and the running total of new viewers is
    the exact audience so far, without a list of viewers in any task.
    """
    launches = originals.where("program is not null").groupBy(F.lower("program").alias("program")).agg(F.min("base_date").alias("launch"))
    plays = premium_plays(playback, entitlements, "event_date", "viewer_id", "title")
    launched = plays.join(launches, F.lower("title") == F.col("program")).where("event_date >= launch")
    daily = launched.groupBy("program", "launch", "event_date", "viewer_id").agg(*R.measure_sums("with_ads"))
    first = F.min("event_date").over(Window.partitionBy("program", "viewer_id"))
    per_day = daily.withColumn("new", F.col("event_date") == first).groupBy("program", "launch", "event_date").agg(
        F.count("*").alias("viewers"), F.count_if("new").alias("new"), *[F.sum(c).alias(c) for c in R.RAW_SUMS]
    )
    so_far = F.sum("new").over(Window.partitionBy("program").orderBy("event_date"))
    rows = per_day.withColumn("viewers_so_far", so_far).select("*", *R.rounded_measures())
    day = F.datediff("event_date", "launch").cast("bigint").alias("day")
    return rows.select("program", day, "event_date", "viewers", "viewers_so_far", "content_starts", "ad_minutes", "hours_watched")


def ad_load_alerts(enriched: DataFrame, days_back: int = 28, least_days: int = 7, deviations: float = 3.0, least_change: float = 0.1) -> DataFrame:
    """Ad minutes per hour of each day, device class and content type, against the days before.

    A day raises an alert if it has ``least_days`` earlier values within ``days_back`` days and lies
    over ``deviations`` standard deviations and over ``least_change`` from their mean.
    """
    keys = ["event_date", "device_class", C.canonical_content_type("content_type").alias("content_type")]
    sums = enriched.groupBy(*keys).agg(F.sum("ad_seconds").alias("ads"), F.sum("seconds_with_ads").alias("seconds"))
    rates = sums.withColumn("ad_rate", F.when(F.col("seconds") > 0, 60.0 * F.col("ads") / F.col("seconds")))
    before = Window.partitionBy("device_class", "content_type").orderBy(F.unix_date("event_date")).rangeBetween(-days_back, -1)
    out = rates.select(
        "event_date", "device_class", "content_type", "ad_rate",
        F.count("ad_rate").over(before).alias("baseline_days"),
        F.avg("ad_rate").over(before).alias("baseline_mean"),
        F.stddev_samp("ad_rate").over(before).alias("baseline_sd"),
    )
    change = F.abs(F.col("ad_rate") - F.col("baseline_mean"))
    strays = (F.col("baseline_days") >= least_days) & (change > deviations * F.col("baseline_sd")) & (change > least_change)
    return out.withColumn("alert", F.coalesce(strays, F.lit(False)))


def fill_entitlement_gaps(playback: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Distinct tier snapshots, with the latest earlier tiers for days on which a viewer played but has none.

    ``snapshot_date`` is the day on which the tier was seen.  Both tables are reduced to
    one row per viewer and day before the window, so a shared account has no more rows than days.
    """
    seen = entitlements.where("entitlement is not null").select("viewer_id", "report_date", "entitlement")
    played = playback.where("viewer_id is not null").select("viewer_id", F.col("event_date").alias("report_date"), F.lit(None).cast("string").alias("entitlement"))
    days = seen.unionByName(played).groupBy("viewer_id", "report_date").agg(F.collect_set("entitlement").alias("tiers"))
    known = F.when(F.size("tiers") > 0, F.struct(F.col("report_date").alias("day"), "tiers"))
    latest = F.last(known, ignorenulls=True).over(Window.partitionBy("viewer_id").orderBy("report_date"))
    return days.select("viewer_id", "report_date", latest.alias("latest")).select(
        "viewer_id", "report_date", F.explode("latest.tiers").alias("entitlement"), F.col("latest.day").alias("snapshot_date")
    )
