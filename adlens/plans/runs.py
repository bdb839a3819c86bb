"""Scheduled runs: compute a job and publish its result.

Tables are published through ``adlens.sources.tables``: whole-table
results become a new version behind the table's view, day-level repairs
overwrite only the affected ``event_date`` partitions of the current version.
Every run can be repeated or restarted after a stop and ends with the same
tables.  Dates that a run is not given follow from today's date in New York.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources import schemas, tables
from ..sources.readers import Sources
from ..operators.enrich import as_date, run_date_at
from . import diagnostics, jobs

log = logging.getLogger(__name__)


def run_build_enriched(spark: SparkSession, src: Sources, table: str, start=None, end=None, as_of=None) -> DataFrame:
    """Replace the enriched table as a whole, partitioned by ``event_date``."""
    tables.publish_table(jobs.build_enriched(src, *jobs.reporting_window(start, end, as_of)), table, ["event_date"])
    return spark.table(table)


def run_refresh_dashboards(
    spark: SparkSession,
    src: Sources,
    enriched_table: str,
    daily_table: str,
    title_table: str,
    start=None,
    end=None,
    as_of=None,
) -> DataFrame:
    """Rebuild the enriched table and both dashboards from one set of inputs.

    The enriched rows are written once as a new version; both dashboards are
    computed from that stored version, and the three views switch together after
    all three versions are written.  A stop before the switch leaves readers
    on the previous release; a rerun writes fresh versions, so nothing doubles.
    """
    enriched_version = tables.write_version(jobs.build_enriched(src, *jobs.reporting_window(start, end, as_of)), enriched_table, ["event_date"])
    enriched = spark.table(enriched_version).select(*schemas.ENRICHED_COLUMNS)
    daily = jobs.daily_dashboard(enriched)
    title = jobs.title_dashboard(enriched)
    daily_version = tables.write_version(daily, daily_table, ["event_date"])
    title_version = tables.write_version(title, title_table, ["event_date"])
    tables.switch_views(
        spark,
        {
            enriched_table: (enriched_version, schemas.ENRICHED_COLUMNS),
            daily_table: (daily_version, daily.columns),
            title_table: (title_version, title.columns),
        },
    )
    return spark.table(daily_table)


def run_daily_dashboard(spark: SparkSession, enriched_table: str, table: str) -> DataFrame:
    """Replace the daily dashboard with the rollup of the stored enriched table."""
    tables.publish_table(jobs.daily_dashboard(spark.table(enriched_table)), table, ["event_date"])
    return spark.table(table)


def run_title_dashboard(spark: SparkSession, enriched_table: str, table: str) -> DataFrame:
    """Replace the per-title dashboard as a whole from the stored enriched table."""
    tables.publish_table(jobs.title_dashboard(spark.table(enriched_table)), table, ["event_date"])
    return spark.table(table)


def run_enrich_all_tiers(spark: SparkSession, src: Sources, table: str, start=None, end=None, as_of=None) -> DataFrame:
    """Replace the all-tier audit extract."""
    tables.publish_table(jobs.enrich_all_tiers(src, *jobs.reporting_window(start, end, as_of)), table, ["event_date"])
    return spark.table(table)


def run_ad_rates(spark: SparkSession, src: Sources, table: str, start=None, end=None, as_of=None, dedupe: bool = False) -> DataFrame:
    """Replace the ad-rates table; read it back newest day first."""
    tables.publish_table(jobs.ad_rates(src, *jobs.reporting_window(start, end, as_of), dedupe), table, ["event_date"])
    return spark.table(table).orderBy(F.desc("event_date"))


def run_backfill_append(spark: SparkSession, table: str, src: Sources, day, as_of=None) -> DataFrame:
    """Append one recomputed day to the stored dashboard as a new version."""
    tables.rewrite_table(spark, table, lambda current: jobs.backfill_day_append(current, src, day, as_of), ["event_date"])
    return spark.table(table)


def run_backfill_replace(
    spark: SparkSession, table: str, src: Sources, days, as_of=None, hours_basis: str = "no_ads"
) -> DataFrame:
    """Overwrite only ``days`` of the stored dashboard with recomputed rows.

    Works on a numeric or a banded (text ``set_duration``) dashboard: the new
    rows are brought to the stored column types before they are written.
    """
    days = sorted({as_date(d) for d in days})
    new_rows = jobs.backfill_rows(src, days, as_of, hours_basis)
    target = spark.table(table)
    if dict(target.dtypes).get("set_duration") == "string":
        new_rows = jobs.match_target_types(new_rows, target)
    tables.overwrite_days(spark, table, new_rows, days)
    return spark.table(table)


def run_backfill_missing_days(
    spark: SparkSession, table: str, src: Sources, start=None, end=None, as_of=None
) -> list[dt.date]:
    """List the days missing from the stored dashboard, then fill them in one write.

    Returns the days that received rows; a missing day without qualifying
    playback stays missing, and a rerun finds nothing left to add.
    """
    start, end, as_of = jobs.reporting_window(start, end, as_of)
    current = spark.table(table)
    missing = [r[0] for r in jobs.missing_days(current, start, end).collect()]
    log.info("days missing from %s: %s", table, missing)
    if not missing:
        return []
    ensure_checkpoint_dir(spark)
    new_rows = jobs.match_target_types(jobs.backfill_rows(src, missing, as_of), current).checkpoint()
    filled = sorted(r[0] for r in new_rows.select("event_date").distinct().collect())
    if filled:
        tables.overwrite_days(spark, table, new_rows, filled)
    return filled


def run_nightly_refresh(spark: SparkSession, table: str, src: Sources, since: dt.datetime, run_at: dt.datetime | None = None) -> list[dt.date]:
    """Recompute the days of the stored dashboard whose data changed since the last run; returns these days.

    ``since`` and ``run_at`` are instants with a time zone; without ``run_at`` the run takes the current one.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    as_of = run_date_at(run_at)
    counted = jobs.loaded_until(src, run_at)
    days = jobs.changed_days(counted, since, as_of)
    log.info("days changed since %s: %s", since, days)
    if days:
        run_backfill_replace(spark, table, counted, days, as_of, "with_ads")
    return days


def run_rewrite(spark: SparkSession, table: str, transform, partition_by=("event_date",)) -> DataFrame:
    """Publish ``transform`` of a stored table in place of its current version."""
    tables.rewrite_table(spark, table, transform, list(partition_by))
    return spark.table(table)


def run_relabel_content_types(spark: SparkSession, table: str) -> DataFrame:
    return run_rewrite(spark, table, jobs.relabel_content_types)


def run_repair_dashboard(spark: SparkSession, table: str, src: Sources, as_of=jobs.DEFAULT_AS_OF) -> DataFrame:
    """Publish the repaired dashboard in place of its current version, which stays readable until then."""
    return run_rewrite(spark, table, lambda current: jobs.repair_dashboard(current, src, as_of))


def run_correct_title_durations(spark: SparkSession, table: str) -> DataFrame:
    return run_rewrite(spark, table, jobs.correct_title_durations, ())


def run_migrate_duration_bands(spark: SparkSession, table: str) -> DataFrame:
    return run_rewrite(spark, table, jobs.migrate_duration_bands)


def run_relabel_history(spark: SparkSession, table: str) -> DataFrame:
    """Publish the enriched history with legacy content-type spellings rewritten."""
    return run_rewrite(spark, table, jobs.relabel_content_types)


def run_refresh_enriched_days(spark: SparkSession, table: str, src: Sources, days, as_of=None) -> DataFrame:
    """Overwrite only ``days`` of the stored enriched table with recomputed rows."""
    days = sorted({as_date(d) for d in days})
    tables.overwrite_days(spark, table, jobs.build_enriched_days(src, days, as_of), days)
    return spark.table(table)


def run_ingest_playback(spark: SparkSession, playback: DataFrame, table: str) -> DataFrame:
    """Store raw playback, redeliveries collapsed, partitioned by ``event_date``."""
    tables.publish_table(diagnostics.ingest_playback(playback), table, ["event_date"])
    return spark.table(table)
