"""Declared schemas of the input and output tables.

Sources are always read with these schemas so that a file with an unexpected
layout is noticed instead of silently producing NULL columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLAYBACK = T.StructType(
    [
        T.StructField("playback_id", T.LongType()),
        T.StructField("viewer_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("genre_list", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("franchise", T.StringType()),
        T.StructField("consumption_type", T.StringType()),
        T.StructField("views_started", T.LongType()),
        T.StructField("ads_viewed", T.DoubleType()),
        T.StructField("ads_served", T.LongType()),
        T.StructField("promo_length", T.DoubleType()),
        T.StructField("ad_pod", T.StringType()),
        T.StructField("seconds_with_ads", T.LongType()),
        T.StructField("seconds_no_ads", T.LongType()),
    ]
)

ENTITLEMENTS = T.StructType(
    [
        T.StructField("viewer_id", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("entitlement", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Distinct daily tier snapshots (the snapshot table without load times).
SNAPSHOTS = T.StructType(ENTITLEMENTS.fields[:3])

TITLE_DURATIONS = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("set_duration", T.LongType()),
    ]
)

ORIGINALS = T.StructType(
    [
        T.StructField("program", T.StringType()),
        T.StructField("base_date", T.DateType()),
    ]
)

# Row-level enriched playback: the published fact table and its history.
ENRICHED = T.StructType(
    [
        T.StructField("viewer_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("week", T.LongType()),
        T.StructField("device_class", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("first_genre", T.StringType()),
        T.StructField("genre_class", T.StringType()),
        T.StructField("views_started", T.LongType()),
        T.StructField("genre_list", T.StringType()),
        T.StructField("franchise", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("set_duration", T.LongType()),
        T.StructField("ads_viewed", T.DoubleType()),
        T.StructField("ads_served", T.LongType()),
        T.StructField("promo_length", T.DoubleType()),
        T.StructField("ad_length_bucket", T.StringType()),
        T.StructField("ad_pod", T.StringType()),
        T.StructField("seconds_with_ads", T.LongType()),
        T.StructField("seconds_no_ads", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("entitlement", T.StringType()),
        T.StructField("ad_seconds", T.LongType()),
    ]
)

# The classified rows before the tier join: the first 19 enriched columns.
CLASSIFIED_COLUMNS = [f.name for f in ENRICHED.fields[:19]]
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

DAILY_DASHBOARD = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("entitlement", T.StringType()),
        T.StructField("week", T.LongType()),
        T.StructField("set_duration", T.LongType()),
        T.StructField("device_class", T.StringType()),
        T.StructField("first_genre", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("ad_pod", T.StringType()),
        T.StructField("content_starts", T.LongType()),
        T.StructField("ad_units", T.DoubleType()),
        T.StructField("ad_minutes", T.DoubleType()),
        T.StructField("hours_watched", T.DoubleType()),
    ]
)

DASHBOARD_COLUMNS = [f.name for f in DAILY_DASHBOARD.fields]
DASHBOARD_KEYS = DASHBOARD_COLUMNS[:8]
MEASURES = ["content_starts", "ad_units", "ad_minutes", "hours_watched"]

TABLE_SCHEMAS = {
    "playback": PLAYBACK,
    "entitlements": ENTITLEMENTS,
    "title_durations": TITLE_DURATIONS,
    "originals": ORIGINALS,
    "enriched_history": ENRICHED,
    "dashboard_daily": DAILY_DASHBOARD,
}
