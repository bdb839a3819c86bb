"""Data-quality checks on the sources and on the published tables.

They explain where the dashboards lose, double or mis-measure rows: anonymous
and non-on-demand playback, missing or repeated snapshots, late and
redelivered records, lookup conflicts, legacy labels, stale and missing days.

Counts over the large tables are pre-aggregated on the narrowest key before
any join (for example playback rows per viewer-day before the snapshot
lookup), so a hot viewer or title never reaches a join as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..functions import rules
from ..operators import enrich as E
from ..operators import rollup as R
from ..sources import schemas
from ..sources.readers import Sources
from . import jobs


def _n(cond: Column) -> Column:
    """Number of rows meeting a condition (NULL counts as not met)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _exact_sum(c: str) -> Column:
    """Sum of a two-decimal measure without binary rounding noise."""
    return F.sum(F.col(c).cast("decimal(30,2)")).cast("double")


# ------------------------------------------------------------ stored tables


def duplicate_dashboard_keys(dashboard: DataFrame) -> DataFrame:
    """Dashboard keys (content type canonicalised) held by two or more rows."""
    keyed = dashboard.withColumn("raw_type", F.col("content_type")).withColumn(
        "content_type", C.canonical_content_type("content_type")
    )
    return (
        keyed.groupBy(*schemas.DASHBOARD_KEYS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct("raw_type") + F.max(F.col("raw_type").isNull().cast("int"))).cast("bigint").alias("spellings"),
            F.sum("content_starts").alias("content_starts"),
        )
        .where(F.col("copies") >= 2)
    )


def missing_dashboard_days(dashboard: DataFrame, playback: DataFrame, start="2025-03-01", end="2025-05-31") -> DataFrame:
    """Days of [start, end] absent from the dashboard, with the playback available for them."""
    gaps = jobs.missing_days(dashboard, start, end)
    volume = (
        E.filter_date_range(playback, "event_date", start, end)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("playback_rows"),
            F.max(F.col("viewer_id").isNotNull() & E.on_demand()).alias("backfillable"),
        )
    )
    return gaps.join(volume, "event_date", "left").select(
        "event_date",
        F.coalesce("playback_rows", F.lit(0)).cast("bigint").alias("playback_rows"),
        F.coalesce("backfillable", F.lit(False)).alias("backfillable"),
    )


def history_overlap(history: DataFrame, start=jobs.DEFAULT_START, end=jobs.DEFAULT_END) -> DataFrame:
    """History rows dated inside the build window, which a build would count twice."""
    return (
        E.filter_date_range(history, "event_date", start, end)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("viewer_id").alias("viewers"),
            F.sum("seconds_with_ads").alias("seconds_with_ads"),
        )
    )


def _spelling(c: Column) -> Column:
    return (
        F.when(c.isin(*rules.LEGACY_LABELS), "legacy")
        .when(c.isin(*rules.CURRENT_LABELS), "current")
        .otherwise("other")
    )


def legacy_label_census(history: DataFrame, dashboard: DataFrame) -> DataFrame:
    """Rows per stored content-type spelling in the history and the dashboard."""
    labels = history.select(F.lit("enriched_history").alias("source"), "content_type").unionByName(
        dashboard.select(F.lit("dashboard_daily").alias("source"), "content_type")
    )
    return (
        labels.groupBy("source", "content_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("source", "content_type", _spelling(F.col("content_type")).alias("spelling"), "rows")
    )


def week_mismatch(history: DataFrame, dashboard: DataFrame) -> DataFrame:
    """Stored rows whose week disagrees with the week of their date."""
    weeks = history.select(F.lit("enriched_history").alias("source"), "event_date", F.col("week").alias("stored_week")).unionByName(
        dashboard.select(F.lit("dashboard_daily").alias("source"), "event_date", F.col("week").alias("stored_week"))
    )
    counted = weeks.groupBy("source", "event_date", "stored_week").agg(F.count(F.lit(1)).alias("rows"))
    expected = C.report_week("event_date")
    return counted.where(~F.col("stored_week").eqNullSafe(expected)).select(
        "source", "event_date", "stored_week", expected.alias("expected_week"), "rows"
    )


def dashboard_drift(src: Sources, as_of=jobs.DEFAULT_AS_OF) -> DataFrame:
    """Stored dashboard days compared with a fresh recomputation from the sources."""
    dashboard = src.dashboard_daily
    # The compared days: stored days that playback also covers.  Their list is
    # bounded by the calendar, so it is collected and pushed into the scans.
    days = dashboard.select("event_date").distinct().join(
        src.playback.select("event_date").distinct(), "event_date", "left_semi"
    )
    day_list = sorted(r[0] for r in days.collect())
    fresh = jobs.daily_dashboard(jobs.build_enriched_days(src, day_list, as_of))

    def per_day(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("event_date").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.sum("content_starts").alias(f"{prefix}_starts"),
            _exact_sum("hours_watched").alias(f"{prefix}_hours"),
        )

    stored = per_day(E.filter_days(dashboard, "event_date", day_list), "stored")
    calendar = dashboard.sparkSession.createDataFrame([(d,) for d in day_list], "event_date date")
    joined = calendar.join(stored, "event_date", "left").join(per_day(fresh, "fresh"), "event_date", "left")

    def z(c: str, t: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c)

    out = joined.select(
        "event_date",
        z("stored_rows", "bigint"),
        z("fresh_rows", "bigint"),
        z("stored_starts", "bigint"),
        z("fresh_starts", "bigint"),
        z("stored_hours", "double"),
        z("fresh_hours", "double"),
    )
    return out.withColumn(
        "changed",
        (F.col("stored_starts") != F.col("fresh_starts"))
        | (F.col("stored_hours") != F.col("fresh_hours"))
        | (F.col("stored_rows") != F.col("fresh_rows")),
    )


# ------------------------------------------------------------ raw playback


_DAY_MICROS = 24 * 3600 * 1_000_000


def _lag_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("session_start")


def late_arrivals(playback: DataFrame) -> DataFrame:
    """Per day: rows, rows received over 24 hours late, the largest lag, rows after close."""
    close = C.zone_midnight(F.date_add("event_date", 2))
    return playback.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        _n(_lag_micros() > _DAY_MICROS).alias("late_rows"),
        (F.max(_lag_micros()) / F.lit(3600 * 1_000_000.0)).alias("max_lag_hours"),
        _n(F.col("received_at") > close).alias("after_close"),
    )


def redelivered_records(playback: DataFrame) -> DataFrame:
    """Per day: distinct records, records delivered more than once, extra rows."""
    per_record = playback.groupBy("event_date", "playback_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("records"),
        _n(F.col("copies") >= 2).alias("repeated_records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("extra_rows"),
    )


VALIDATION_CHECKS = (
    "anonymous",
    "not_on_demand",
    "null_title",
    "null_seconds",
    "negative_ad_time",
    "null_promo_length",
    "redelivered",
    "late",
)


def validate_playback(playback: DataFrame) -> DataFrame:
    """Per (day, check): playback rows meeting each data-quality condition, 0 included."""
    conditions = {
        "anonymous": F.col("viewer_id").isNull(),
        "not_on_demand": F.coalesce(~E.on_demand(), F.lit(True)),
        "null_title": F.col("title").isNull(),
        "null_seconds": F.col("seconds_with_ads").isNull() | F.col("seconds_no_ads").isNull(),
        "negative_ad_time": F.col("seconds_with_ads") < F.col("seconds_no_ads"),
        "null_promo_length": F.col("promo_length").isNull(),
        "late": _lag_micros() > _DAY_MICROS,
    }
    per_record = playback.groupBy("event_date", "playback_id").agg(
        F.count(F.lit(1)).alias("_copies"), *[_n(cond).alias(name) for name, cond in conditions.items()]
    )
    per_day = per_record.groupBy("event_date").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in conditions],
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
    )
    return per_day.unpivot("event_date", list(VALIDATION_CHECKS), "check", "rows")


def ingest_playback(playback: DataFrame) -> DataFrame:
    """One row per playback record: exact redeliveries collapsed, nothing else changed."""
    return playback.dropDuplicates(["playback_id"])


def filter_losses(playback: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Per day: rows dropped as anonymous, not on demand or without a Premium snapshot."""
    tagged = playback.select(
        "event_date",
        "viewer_id",
        F.when(F.col("viewer_id").isNull(), "anonymous")
        .when(F.coalesce(~E.on_demand(), F.lit(True)), "not_on_demand")
        .otherwise("candidate")
        .alias("stage"),
    )
    per_viewer_day = tagged.groupBy("event_date", "viewer_id", "stage").agg(F.count(F.lit(1)).alias("n"))
    premium = (
        entitlements.where(F.col("entitlement") == rules.PREMIUM)
        .groupBy("viewer_id", F.col("report_date").alias("event_date"))
        .agg(F.lit(True).alias("_premium"))
    )
    joined = per_viewer_day.join(premium, ["viewer_id", "event_date"], "left")
    day = joined.groupBy("event_date").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.sum(F.when(F.col("stage") == "anonymous", F.col("n")).otherwise(0)).cast("bigint").alias("anonymous"),
        F.sum(F.when(F.col("stage") == "not_on_demand", F.col("n")).otherwise(0)).cast("bigint").alias("not_on_demand"),
        F.sum(
            F.when((F.col("stage") == "candidate") & F.col("_premium").isNull(), F.col("n")).otherwise(0)
        ).cast("bigint").alias("no_premium"),
    )
    return day.withColumn("kept", F.col("total") - F.col("anonymous") - F.col("not_on_demand") - F.col("no_premium"))


# ------------------------------------------------------------ lookups


def title_duration_matches(playback: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per played title (lower-cased): lookup rows matching it and the slot lengths they give."""
    played = playback.where(F.col("title").isNotNull()).groupBy(F.lower("title").alias("title")).agg(
        F.count(F.lit(1)).alias("playback_rows")
    )
    matches = lookup.where(F.col("title").isNotNull()).groupBy(F.lower("title").alias("title")).agg(
        F.count(F.lit(1)).alias("lookup_rows"), F.array_sort(F.collect_set("set_duration")).alias("durations")
    )
    return played.join(matches, "title", "left").select(
        "title",
        "playback_rows",
        F.coalesce("lookup_rows", F.lit(0)).cast("bigint").alias("lookup_rows"),
        F.coalesce("durations", F.array().cast(T.ArrayType(T.LongType()))).alias("durations"),
    )


def title_lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Lookup titles entered more than once, ignoring case, with their slot lengths."""
    return (
        lookup.where(F.col("title").isNotNull())
        .groupBy(F.lower("title").alias("title"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("set_duration").alias("distinct_durations"),
            F.min("set_duration").alias("min_duration"),
            F.max("set_duration").alias("max_duration"),
        )
        .where(F.col("rows") >= 2)
    )


def unmatched_originals(originals: DataFrame, playback: DataFrame) -> DataFrame:
    """Original programmes with their listing days and how often a played title matches them."""
    programmes = originals.where(F.col("program").isNotNull()).groupBy(F.lower("program").alias("program")).agg(
        F.count_distinct("base_date").alias("days"),
        F.min("base_date").alias("first_date"),
        F.max("base_date").alias("last_date"),
    )
    played = playback.where(F.col("title").isNotNull()).groupBy(F.lower("title").alias("program")).agg(
        F.count(F.lit(1)).alias("played_rows")
    )
    return programmes.join(played, "program", "left").select(
        "program", "days", "first_date", "last_date",
        F.coalesce("played_rows", F.lit(0)).cast("bigint").alias("played_rows"),
    )


# ------------------------------------------------------------ snapshots


def entitlement_coverage(playback: DataFrame, entitlements: DataFrame, start=jobs.DEFAULT_START, end=jobs.DEFAULT_END) -> DataFrame:
    """Per day: on-demand rows of known viewers with a Premium snapshot, any snapshot, or none."""
    rows = E.select_on_demand(playback, start, end).groupBy("viewer_id", "event_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    snaps = E.filter_date_range(entitlements, "report_date", start, end).groupBy(
        "viewer_id", F.col("report_date").alias("event_date")
    ).agg(F.max(F.coalesce(F.col("entitlement") == rules.PREMIUM, F.lit(False))).alias("_premium"))
    joined = rows.join(snaps, ["viewer_id", "event_date"], "left")
    day = joined.groupBy("event_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("_premium"), F.col("n")).otherwise(0)).cast("bigint").alias("with_premium"),
        F.sum(F.when(F.col("_premium").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("with_any"),
    )
    return day.withColumn("without", F.col("rows") - F.col("with_any"))


def multi_tier_viewer_days(entitlements: DataFrame) -> DataFrame:
    """Viewer-days whose snapshots hold two or more distinct tiers."""
    return (
        entitlements.where(F.col("entitlement").isNotNull())
        .groupBy("viewer_id", "report_date")
        .agg(F.array_sort(F.collect_set("entitlement")).alias("tiers"))
        .where(F.size("tiers") >= 2)
    )


def repeated_snapshots(entitlements: DataFrame) -> DataFrame:
    """Snapshots (viewer, day, tier) loaded more than once."""
    return (
        entitlements.groupBy("viewer_id", "report_date", "entitlement")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dedupe_entitlements(entitlements: DataFrame, start=jobs.DEFAULT_START, end=jobs.DEFAULT_END, tier=None) -> DataFrame:
    """Distinct (viewer, day, tier) snapshots of the window."""
    return E.dedupe_entitlements(entitlements, start, end, tier)


# ------------------------------------------------------------ enriched rows


def ad_seconds_anomalies(src: Sources, start=jobs.DEFAULT_START, end=jobs.DEFAULT_END, as_of=jobs.DEFAULT_AS_OF) -> DataFrame:
    """Per day: classified rows whose ad time is missing or negative."""
    rows = jobs.classify_playback(src, start, end, as_of).select("event_date", C.ad_seconds().alias("ad_seconds"))
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        _n(F.col("ad_seconds").isNull()).alias("null_ad_seconds"),
        _n(F.col("ad_seconds") < 0).alias("negative_ad_seconds"),
        F.min("ad_seconds").alias("min_ad_seconds"),
        F.max("ad_seconds").alias("max_ad_seconds"),
    )


def hours_basis_gap(enriched: DataFrame) -> DataFrame:
    """Per day: hours with ads, hours without ads and their difference (rounded values)."""
    day = enriched.groupBy("event_date").agg(
        C.rounded_quotient(F.sum("seconds_with_ads"), 3600, 2).alias("hours_with_ads"),
        C.rounded_quotient(F.sum("seconds_no_ads"), 3600, 2).alias("hours_no_ads"),
    )
    gap = F.col("hours_with_ads").cast("decimal(30,2)") - F.col("hours_no_ads").cast("decimal(30,2)")
    return day.withColumn("gap", gap.cast("double"))


def history_schema_check(history: DataFrame) -> DataFrame:
    """Column-by-column comparison of the history schema with the enriched schema."""
    expected = {f.name.lower(): (i, f.dataType.simpleString()) for i, f in enumerate(schemas.ENRICHED.fields, 1)}
    actual = {f.name.lower(): (i, f.dataType.simpleString()) for i, f in enumerate(history.schema.fields, 1)}
    rows = []
    for name in list(expected) + [n for n in actual if n not in expected]:
        e = expected.get(name, (None, None))
        a = actual.get(name, (None, None))
        rows.append((name, e[0], a[0], e[1], a[1], e == a and e[0] is not None))
    schema = "column_name string, expected_position bigint, actual_position bigint, expected_type string, actual_type string, matches boolean"
    return history.sparkSession.createDataFrame(rows, schema)


def title_vs_daily_gap(enriched: DataFrame) -> DataFrame:
    """Per day: starts and seconds of the daily dashboard that the title dashboard leaves out.

    The enriched rows are aggregated once per (day, title, type); each group
    is flagged when the title dashboard keeps it, and one more aggregation
    per day sums everything and the kept part.
    """
    summed = enriched.groupBy("event_date", "title", F.lower("content_type").alias("type_key")).agg(
        F.sum("views_started").alias("starts"), F.sum("seconds_with_ads").alias("seconds")
    )
    marked = R.mark_dominant_types(summed, "title", "type_key", "seconds", "kept")

    def kept(c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kept"), F.col(c))), F.lit(0)).cast("bigint")

    day = marked.groupBy("event_date").agg(
        F.coalesce(F.sum("starts"), F.lit(0)).cast("bigint").alias("daily_starts"),
        kept("starts").alias("title_starts"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("daily_seconds"),
        kept("seconds").alias("title_seconds"),
    )
    return day.select(
        "event_date",
        "daily_starts",
        "title_starts",
        (F.col("daily_starts") - F.col("title_starts")).alias("missing_starts"),
        "daily_seconds",
        "title_seconds",
        (F.col("daily_seconds") - F.col("title_seconds")).alias("missing_seconds"),
    )


def dashboard_conservation(enriched: DataFrame) -> DataFrame:
    """Per day: starts and hours of the enriched rows against those of their daily dashboard.

    One aggregation on the dashboard keys serves both sides: the day totals
    of its unrounded sums are the enriched totals, and its rounded rows are
    the dashboard rows.
    """
    summed = enriched.groupBy(*R.daily_keys(week_from_date=True)).agg(*R.measure_sums("with_ads"))
    dashboard = summed.select("event_date", "_starts", "_seconds", *R.rounded_measures())
    day = dashboard.groupBy("event_date").agg(
        F.sum("_starts").alias("enriched_starts"),
        (F.sum("_seconds") / F.lit(3600.0)).alias("enriched_hours"),
        F.sum("content_starts").alias("dashboard_starts"),
        _exact_sum("hours_watched").alias("dashboard_hours"),
    )
    return day.select(
        "event_date",
        "enriched_starts",
        "dashboard_starts",
        "enriched_hours",
        "dashboard_hours",
        (F.coalesce("enriched_starts", F.lit(0)) == F.coalesce("dashboard_starts", F.lit(0))).alias("balanced"),
    )


def set_duration_coverage(enriched: DataFrame) -> DataFrame:
    """Per day: share of hours whose title has a known slot length."""
    day = enriched.groupBy("event_date").agg(
        (F.coalesce(F.sum("seconds_with_ads"), F.lit(0)) / F.lit(3600.0)).alias("hours"),
        (
            F.coalesce(F.sum(F.when(F.col("set_duration").isNotNull(), F.col("seconds_with_ads"))), F.lit(0))
            / F.lit(3600.0)
        ).alias("known_hours"),
    )
    return day.withColumn("share", F.try_divide(F.col("known_hours"), F.when(F.col("hours") != 0, F.col("hours"))))

