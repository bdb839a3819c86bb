"""Named reports over a folder of source tables, with their default parameters.

Each function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns the report as a lazy DataFrame.  They are the entry points used by
the command-line runner (``python -m adlens``) and by scheduled jobs that
keep sources in a folder; library users with catalog tables call the
functions of ``adlens.plans.jobs`` and friends directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_checkpoint_dir
from ..sources import tables
from ..sources.readers import Sources, read_as_stored, read_source
from . import churn, diagnostics, estimates, jobs, reports, rule_tables, runs, title_matches, trends


def _src(spark: SparkSession, data_dir: str) -> Sources:
    return Sources.from_dir(spark, data_dir)


# ---------------------------------------------------------------- main jobs


def classify_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified on-demand playback of known viewers, April-May 2025, with slot lengths."""
    return jobs.classify_playback(_src(spark, data_dir))


def build_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium enriched rows for April-May 2025 plus the enriched history."""
    return jobs.build_enriched(_src(spark, data_dir))


def build_daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily dashboard rolled up from ``build_enriched``."""
    return jobs.build_daily_dashboard(_src(spark, data_dir))


def build_title_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-title dashboard of each title's dominant content types."""
    return jobs.build_title_dashboard(_src(spark, data_dir))


def title_type_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with ads per title and lower-cased content type."""
    return jobs.title_type_hours(_src(spark, data_dir))


def rank_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each title's content types by rounded hours."""
    return jobs.rank_content_types(_src(spark, data_dir))


def dominant_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's dominant content types, ties kept."""
    return jobs.dominant_content_types(_src(spark, data_dir))


def enrich_all_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-tier audit extract for 2025-04-01 to 2025-04-12, legacy labels."""
    return jobs.enrich_all_tiers(_src(spark, data_dir))


def ad_rates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium ad rates for 2025-04-01 to 2025-04-10, every snapshot copy counted."""
    return jobs.ad_rates(_src(spark, data_dir))


def ad_rates_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium ad rates with repeated snapshots counted once."""
    return jobs.ad_rates(_src(spark, data_dir), dedupe=True)


def daily_dashboard_sports_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dashboard with Sports and News categories eligible for the sports and kids labels."""
    return jobs.daily_dashboard_sports_news(_src(spark, data_dir))


def title_dashboard_sports_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-title dashboard with Sports and News categories eligible for the sports and kids labels."""
    return jobs.title_dashboard_sports_news(_src(spark, data_dir))


# ---------------------------------------------------------------- repairs


def backfill_day_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dashboard with 2025-04-08 recomputed and appended."""
    src = _src(spark, data_dir)
    return jobs.backfill_day_append(src.dashboard_daily, src)


def backfill_day_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dashboard with 2025-04-08 and 2025-04-09 replaced (hours without ads)."""
    src = _src(spark, data_dir)
    return jobs.backfill_days_replace(src.dashboard_daily, src)


def backfill_day_with_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``backfill_day_replace`` with hours counted with ads."""
    src = _src(spark, data_dir)
    return jobs.backfill_days_replace(src.dashboard_daily, src, hours_basis="with_ads")


def backfill_banded_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace days of the stored dashboard after its slot lengths were banded."""
    src = _src(spark, data_dir)
    return jobs.backfill_banded_replace(jobs.migrate_duration_bands(src.dashboard_daily), src)


def backfill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dashboard with every missing day of March-May 2025 backfilled."""
    src = _src(spark, data_dir)
    return jobs.backfill_missing_days(src.dashboard_daily, src)


def relabel_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dashboard with legacy content-type spellings rewritten."""
    return jobs.relabel_content_types(read_source(spark, data_dir, "dashboard_daily"))


def relabel_history_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched history with legacy content-type spellings rewritten."""
    return jobs.relabel_content_types(read_source(spark, data_dir, "enriched_history"))


def correct_title_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title lookup with the wrong slot length 50 corrected to 40."""
    return jobs.correct_title_durations(read_source(spark, data_dir, "title_durations"))


def migrate_duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dashboard with slot lengths as text bands."""
    return jobs.migrate_duration_bands(read_source(spark, data_dir, "dashboard_daily"))


def repair_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored dashboard and then, in its place, the repaired one."""
    src = _src(spark, data_dir)
    tables.publish_table(src.dashboard_daily, "ad_load_repaired", ["event_date"])
    return runs.run_repair_dashboard(spark, "ad_load_repaired", src)


def per_hour_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored dashboard row with per-hour rates."""
    return jobs.per_hour_rates(read_source(spark, data_dir, "dashboard_daily"))


def refresh_enriched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table of April-May 2025 with 2025-04-08 and 2025-04-09 recomputed."""
    src = _src(spark, data_dir)
    return jobs.refresh_enriched_days(jobs.build_enriched(src), src)


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the enriched table and both dashboards as one release; the daily dashboard."""
    return runs.run_refresh_dashboards(
        spark, _src(spark, data_dir), "ad_load_enriched", "ad_load_daily", "ad_load_titles", as_of=jobs.DEFAULT_AS_OF
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dashboard after the run of 2025-05-21 02:00 UTC, a day after the one before."""
    src, run_at = _src(spark, data_dir), dt.datetime(2025, 5, 21, 2, tzinfo=dt.timezone.utc)
    return jobs.nightly_refresh(src.dashboard_daily, src, run_at - dt.timedelta(days=1), run_at)


# ---------------------------------------------------------------- rule tables


def device_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device class of each raw device name."""
    return rule_tables.device_classes(read_source(spark, data_dir, "playback"))


def first_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """First genre of each raw genre list."""
    return rule_tables.first_genres(read_source(spark, data_dir, "playback"))


def recent_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programmes counting as recent originals on 2025-06-01."""
    return rule_tables.recent_originals(read_source(spark, data_dir, "originals"))


def genre_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre class of each (genre list, title) pair."""
    src = _src(spark, data_dir)
    return rule_tables.genre_classes(src.playback, src.originals)


def originals_rerun_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose genre class differs between run dates 2025-06-01 and 2025-05-20."""
    src = _src(spark, data_dir)
    return rule_tables.originals_rerun_drift(src.playback, src.originals)


def ad_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket of each ad creative length."""
    return rule_tables.ad_length_buckets(read_source(spark, data_dir, "playback"))


def content_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy content type of each (franchise, category, genre class)."""
    return rule_tables.content_type_labels(_src(spark, data_dir))


def canonical_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current spelling of every stored dashboard content-type label."""
    return rule_tables.canonical_content_types(read_source(spark, data_dir, "dashboard_daily"))


def duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text band of each slot length in the title lookup."""
    return rule_tables.duration_bands(read_source(spark, data_dir, "title_durations"))


def report_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday-based week of each playback day."""
    return rule_tables.report_weeks(read_source(spark, data_dir, "playback"))


def title_case_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-cased display form of each raw primary genre."""
    return rule_tables.title_case_categories(read_source(spark, data_dir, "playback"))


# ---------------------------------------------------------------- diagnostics


def duplicate_dashboard_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dashboard keys held by two or more rows."""
    return diagnostics.duplicate_dashboard_keys(read_source(spark, data_dir, "dashboard_daily"))


def missing_dashboard_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of March-May 2025 missing from the stored dashboard."""
    src = _src(spark, data_dir)
    return diagnostics.missing_dashboard_days(src.dashboard_daily, src.playback)


def history_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows dated inside the April-May 2025 build window."""
    return diagnostics.history_overlap(read_source(spark, data_dir, "enriched_history"))


def legacy_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy and current content-type spellings in the stored tables."""
    src = _src(spark, data_dir)
    return diagnostics.legacy_label_census(src.enriched_history, src.dashboard_daily)


def dashboard_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dashboard days against a fresh recomputation."""
    return diagnostics.dashboard_drift(_src(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late playback records per reporting day."""
    return diagnostics.late_arrivals(read_source(spark, data_dir, "playback"))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once per reporting day."""
    return diagnostics.redelivered_records(read_source(spark, data_dir, "playback"))


def week_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose week disagrees with their date."""
    src = _src(spark, data_dir)
    return diagnostics.week_mismatch(src.enriched_history, src.dashboard_daily)


def title_duration_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup matches and slot lengths of each played title."""
    src = _src(spark, data_dir)
    return diagnostics.title_duration_matches(src.playback, src.title_durations)


def title_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles entered more than once in the lookup."""
    return diagnostics.title_lookup_conflicts(read_source(spark, data_dir, "title_durations"))


def entitlement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot coverage of on-demand playback per day."""
    src = _src(spark, data_dir)
    return diagnostics.entitlement_coverage(src.playback, src.entitlements)


def multi_tier_viewer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewer-days holding more than one tier."""
    return diagnostics.multi_tier_viewer_days(read_source(spark, data_dir, "entitlements"))


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots loaded more than once."""
    return diagnostics.repeated_snapshots(read_source(spark, data_dir, "entitlements"))


def dedupe_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct snapshots of April-May 2025, every tier."""
    return diagnostics.dedupe_entitlements(read_source(spark, data_dir, "entitlements"))


def ad_seconds_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and negative ad time per day."""
    return diagnostics.ad_seconds_anomalies(_src(spark, data_dir))


def validate_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts on raw playback."""
    return diagnostics.validate_playback(read_source(spark, data_dir, "playback"))


def ingest_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw playback with exact redeliveries collapsed (strict schema read)."""
    return diagnostics.ingest_playback(Sources.from_dir(spark, data_dir, strict=True).playback)


def hours_basis_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with ads against hours without ads per day."""
    return diagnostics.hours_basis_gap(jobs.build_enriched(_src(spark, data_dir)))


def history_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched history schema compared column by column with the enriched schema."""
    return diagnostics.history_schema_check(read_as_stored(spark, f"{data_dir}/enriched_history.parquet"))


def unmatched_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original programmes and how often a played title matches them."""
    src = _src(spark, data_dir)
    return diagnostics.unmatched_originals(src.originals, src.playback)


def filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playback rows dropped per day and why."""
    src = _src(spark, data_dir)
    return diagnostics.filter_losses(src.playback, src.entitlements)


def title_vs_daily_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts and seconds the title dashboard leaves out, per day."""
    return diagnostics.title_vs_daily_gap(jobs.build_enriched(_src(spark, data_dir)))


def dashboard_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts and hours of the enriched rows against the daily dashboard, per day."""
    return diagnostics.dashboard_conservation(jobs.build_enriched(_src(spark, data_dir)))


def set_duration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hours with a known slot length, per day."""
    return diagnostics.set_duration_coverage(jobs.build_enriched(_src(spark, data_dir)))


# ---------------------------------------------------------------- reports


def weekly_ad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ad load per tier, device class and content type."""
    return reports.weekly_ad_load(jobs.build_enriched(_src(spark, data_dir)))


def weekly_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct Premium viewers and content starts per title and week."""
    return reports.weekly_title_reach(jobs.build_enriched(_src(spark, data_dir)))


def tier_ad_load_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ad load per subscription tier, no-snapshot viewers included."""
    return reports.tier_ad_load_comparison(jobs.enrich_all_tiers(_src(spark, data_dir)))


def device_ad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Premium ad load per device class."""
    return reports.device_ad_load(jobs.build_enriched(_src(spark, data_dir)))


def pod_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ad units per ad break position."""
    return reports.pod_mix(jobs.build_enriched(_src(spark, data_dir)))


def top_titles_by_ad_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles with the most ad minutes each day."""
    return reports.top_titles_by_ad_minutes(jobs.build_enriched(_src(spark, data_dir)))


def ad_length_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ad units per ad length bucket and their share."""
    return reports.ad_length_share(_src(spark, data_dir))


# ---------------------------------------------------------------- estimates


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers per day, device class and content type."""
    return estimates.approx_daily_reach(jobs.build_enriched(_src(spark, data_dir)))


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers per title."""
    return estimates.approx_title_reach(jobs.build_enriched(_src(spark, data_dir)))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of content seconds."""
    return estimates.approx_session_quantiles(jobs.build_enriched(_src(spark, data_dir)))


def sampled_daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dashboard measures estimated from a 10% sample."""
    return estimates.sampled_daily_dashboard(_src(spark, data_dir))


def forecast_ad_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day forecast of ad minutes and hours per device class and content type."""
    return estimates.forecast_ad_minutes(_src(spark, data_dir))


def impute_set_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted slot lengths for played titles missing from the lookup."""
    src = _src(spark, data_dir)
    return estimates.impute_set_duration(src.playback, src.title_durations)


def slot_band_ad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Premium ad load per slot-length band."""
    return reports.slot_band_ad_load(jobs.build_enriched(_src(spark, data_dir)))


def pod_ad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Premium ad load per ad break position."""
    return reports.pod_ad_rates(jobs.build_enriched(_src(spark, data_dir)))


def viewer_ad_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the spread of ad minutes over Premium viewers."""
    return reports.viewer_ad_minutes(jobs.build_enriched(_src(spark, data_dir)))


def hourly_ad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium ad load per New York day and hour."""
    src = _src(spark, data_dir)
    return reports.hourly_ad_load(src.playback, src.entitlements)


def originals_launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience and ad load of each original per day since its launch."""
    src = _src(spark, data_dir)
    return reports.originals_launch_curve(src.playback, src.entitlements, src.originals)


def ad_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an ad load strays from its preceding four weeks."""
    return reports.ad_load_alerts(jobs.build_enriched(_src(spark, data_dir)))


def fill_entitlement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tier snapshots completed for days on which viewers played without one."""
    src = _src(spark, data_dir)
    return reports.fill_entitlement_gaps(src.playback, src.entitlements)


def score_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each Premium viewer is to change tier in the coming week."""
    src = _src(spark, data_dir)
    return churn.score_tier_changes(src.playback, src.entitlements)


def suggest_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup titles that played titles without a slot length probably mean."""
    src = _src(spark, data_dir)
    return title_matches.suggest_title_matches(src.playback, src.title_durations)


def explain_ad_load_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the viewing mix and the ad load within it did to each week's ad load."""
    return trends.explain_ad_load_change(jobs.build_enriched(_src(spark, data_dir)))


def ad_load_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which the ad load of a device class and content type kept one level."""
    return trends.ad_load_changepoints(jobs.build_enriched(_src(spark, data_dir)))


def estimate_incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final ad load of the days before 2025-05-20 16:00 UTC, estimated from what was known then."""
    src = _src(spark, data_dir)
    return trends.estimate_incomplete_days(src.playback, src.entitlements)
