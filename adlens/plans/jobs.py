"""The end-to-end ad-load jobs.

Each job is a pure function from source DataFrames to a result DataFrame; the
``run_*`` functions in ``plans.runs`` publish the results.  Dates and the run
date ``as_of`` are parameters; the defaults are the reporting windows the
dashboards are built for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..operators import enrich as E
from ..operators import maintenance as M
from ..operators import rollup as R
from ..sources import schemas
from ..sources.readers import Sources, SchemaMismatch, schema_differences

DEFAULT_START = dt.date(2025, 4, 1)
DEFAULT_END = dt.date(2025, 5, 31)
DEFAULT_AS_OF = dt.date(2025, 6, 1)


def reporting_window(start=None, end=None, as_of=None) -> tuple[dt.date, dt.date, dt.date]:
    """Start, end and run date of a scheduled run, each as given or else counted from today in New York.

    The window ends the day before the run date and starts with the month before that day's.
    """
    as_of = E.run_date(as_of)
    end = E.as_date(end) if end else as_of - dt.timedelta(days=1)
    month_before = end.replace(day=1) - dt.timedelta(days=1)
    return E.as_date(start) if start else month_before.replace(day=1), end, as_of


# ---------------------------------------------------------------- row level


def classify_playback(
    src: Sources, start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """On-demand playback of known viewers in the window, classified, with slot lengths."""
    return _classified(src, start, end, as_of).select(*schemas.CLASSIFIED_COLUMNS)


def _classified(src: Sources, start, end, as_of) -> DataFrame:
    return E.classify(
        src.playback, src.originals, src.title_durations, start, end, as_of
    )


def check_history_schema(history: DataFrame) -> None:
    """Raise ``SchemaMismatch`` unless the history has the enriched columns, order and types."""
    problems = schema_differences(history.schema, schemas.ENRICHED)
    if problems:
        raise SchemaMismatch("enriched history: " + "; ".join(problems))


def build_enriched(
    src: Sources,
    start=DEFAULT_START,
    end=DEFAULT_END,
    as_of=DEFAULT_AS_OF,
    include_history: bool = True,
    tv_categories=rules.TV_CATEGORIES,
) -> DataFrame:
    """Premium on-demand playback, classified, with content type and ad seconds.

    Viewers must hold the Premium tier on the day of playback (repeated
    snapshots count once).  The enriched history is appended unchanged when
    ``include_history`` is set and the source has one.
    """
    # Tier first: only Premium rows are looked up and classified, and rows that lookups multiply are not shuffled.
    premium = E.attach_tier_semi(E.select_on_demand(src.playback, start, end), src.entitlements, start, end)
    rows = E.classify_rows(premium, src.originals, src.title_durations, as_of).withColumn("entitlement", F.lit(rules.PREMIUM))
    current = E.finish_enriched(rows, legacy_labels=False, tv_categories=tv_categories)
    if include_history and src.enriched_history is not None:
        check_history_schema(src.enriched_history)
        return E.union_history(current, src.enriched_history)
    return current


def build_enriched_days(src: Sources, days: Iterable, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enriched rows (no history) for a set of days, computed in one pass."""
    days = sorted({E.as_date(d) for d in days})
    if not days:
        return src.playback.sparkSession.createDataFrame([], schemas.ENRICHED)
    restricted = Sources(
        playback=E.filter_days(src.playback, "event_date", days),
        entitlements=E.filter_days(src.entitlements, "report_date", days),
        title_durations=src.title_durations,
        originals=src.originals,
    )
    return build_enriched(restricted, days[0], days[-1], as_of, include_history=False)


def enrich_all_tiers(
    src: Sources, start=dt.date(2025, 4, 1), end=dt.date(2025, 4, 12), as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Audit extract of on-demand playback for every tier, legacy labels, no history.

    Rows of viewers with no snapshot keep a NULL tier; a viewer-day with
    several distinct tiers repeats its rows once per tier.
    """
    rows = E.attach_all_tiers(_classified(src, start, end, as_of), src.entitlements, start, end)
    return E.finish_enriched(rows, legacy_labels=True)


# ---------------------------------------------------------------- dashboards


def daily_dashboard(enriched: DataFrame, hours_basis: str = "with_ads") -> DataFrame:
    """Daily rollup on eight keys; the week is recomputed from the date."""
    return R.rollup_measures(enriched, R.daily_keys(week_from_date=True), hours_basis)


def build_daily_dashboard(src: Sources, start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    return daily_dashboard(build_enriched(src, start, end, as_of))


def title_sums(enriched: DataFrame) -> DataFrame:
    """Unrounded sums of rows with a title on the nine keys of the per-title dashboard.

    The lower-cased type, ``type_key``, stands for the label, which depends on it alone.
    """
    keys = [
        F.col("event_date"),
        F.col("entitlement"),
        F.col("week"),
        F.col("title"),
        F.col("set_duration"),
        F.col("device_class"),
        C.trim_whitespace("first_genre").alias("first_genre"),
        F.lower("content_type").alias("type_key"),
        F.col("ad_pod"),
    ]
    return enriched.where(F.col("title").isNotNull()).groupBy(*keys).agg(*R.measure_sums("with_ads"))


def dominant_title_rows(summed: DataFrame) -> DataFrame:
    """The per-title dashboard from ``title_sums``.

    Dominance is decided with two windows that share one shuffle on
    ``title``: the rounded hours of each (title, type) and the title's best
    hours.  A window partition holds a title's aggregated groups, never its
    raw rows, so a hot title cannot overload a task.
    """
    return title_rows(R.keep_dominant_types(summed, "title", "type_key", "_seconds"))


def title_rows(kept: DataFrame) -> DataFrame:
    """Dashboard rows of the ``title_sums`` of dominant types."""
    return kept.select(
        "event_date",
        "entitlement",
        "week",
        "title",
        "set_duration",
        "device_class",
        "first_genre",
        C.canonical_content_type("type_key").alias("content_type"),
        "ad_pod",
        *R.rounded_measures(),
    )


def title_dashboard(enriched: DataFrame) -> DataFrame:
    """Per-title daily dashboard restricted to each title's dominant content types."""
    return dominant_title_rows(title_sums(enriched))


def build_title_dashboard(src: Sources, start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    return title_dashboard(build_enriched(src, start, end, as_of))


def title_type_hours(src: Sources, start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.title_type_hours(build_enriched(src, start, end, as_of))


def rank_content_types(src: Sources, start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.rank_content_types(title_type_hours(src, start, end, as_of))


def dominant_content_types(src: Sources, start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.dominant_content_types(rank_content_types(src, start, end, as_of))


def with_rates(df: DataFrame) -> DataFrame:
    """Add ad units and ad minutes per hour, from the rounded measures."""
    return df.withColumns(
        {
            "ad_units_per_hour": C.per_hour_rate("ad_units", "hours_watched"),
            "ad_minutes_per_hour": C.per_hour_rate("ad_minutes", "hours_watched"),
        }
    )


def ad_rates(
    src: Sources,
    start=dt.date(2025, 4, 1),
    end=dt.date(2025, 4, 10),
    as_of=DEFAULT_AS_OF,
    dedupe: bool = False,
) -> DataFrame:
    """Daily Premium ad load by device, genre, content type, ad length and pod, with rates.

    Without ``dedupe`` every loaded copy of a Premium snapshot counts (the
    copies are counted per viewer-day and used as a weight); with it, each
    viewer-day counts once.  Hours are counted without ads.  Newest day first.
    """
    classified = E.classify(src.playback, src.originals, None, start, end, as_of)
    if dedupe:
        joined, weight = E.attach_tier_semi(classified, src.entitlements, start, end), None
    else:
        joined, weight = E.attach_tier_copies(classified, src.entitlements, start, end), "snapshot_copies"
    rows = joined.withColumns(
        {
            "content_type": C.content_type(
                "franchise", E.CATEGORY_KEY, "genre_class", legacy=True, category_lowered=True
            ),
            "ad_seconds": C.ad_seconds(),
        }
    )
    keys = [
        F.col("event_date"),
        F.col("entitlement"),
        C.report_week("event_date").alias("week"),
        F.col("device_class"),
        C.trim_whitespace("first_genre").alias("first_genre"),
        F.col("content_type"),
        F.col("ad_length_bucket"),
        F.col("ad_pod"),
    ]
    return with_rates(R.rollup_measures(rows, keys, "no_ads", weight)).orderBy(F.desc("event_date"))


def daily_dashboard_sports_news(
    src: Sources, start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Daily dashboard where sports and kids content of the Sports and News
    categories is labelled TV-Sports / TV-Kids instead of TV-Others."""
    enriched = build_enriched(src, start, end, as_of, tv_categories=rules.TV_SPORTS_NEWS_CATEGORIES)
    return daily_dashboard(enriched)


def title_dashboard_sports_news(
    src: Sources, start=DEFAULT_START, end=DEFAULT_END, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per-title dashboard under the same rule as ``daily_dashboard_sports_news``.

    Relabelling Sports and News rows can change which content type dominates
    a title, so dominance is decided on the relabelled rows.
    """
    enriched = build_enriched(src, start, end, as_of, tv_categories=rules.TV_SPORTS_NEWS_CATEGORIES)
    return title_dashboard(enriched)


# ---------------------------------------------------------------- repairs


def _days(days) -> list[dt.date]:
    return sorted({E.as_date(d) for d in days})


def backfill_rows(src: Sources, days, as_of=DEFAULT_AS_OF, hours_basis: str = "no_ads") -> DataFrame:
    """Dashboard rows recomputed from the sources for ``days`` (no history)."""
    return daily_dashboard(build_enriched_days(src, _days(days), as_of), hours_basis).select(
        *schemas.DASHBOARD_COLUMNS
    )


def _outside(days) -> "F.Column":
    d = F.col("event_date")
    return d.isNull() | ~d.isin(_days(days))


def backfill_day_append(dashboard: DataFrame, src: Sources, day=dt.date(2025, 4, 8), as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dashboard plus one day recomputed from the sources, appended as is.

    Existing rows of that day are kept, so appending twice holds the day twice.
    Hours are counted without ads, as the original backfill did.
    """
    return M.union_checked(backfill_rows(src, [day], as_of), dashboard.select(*schemas.DASHBOARD_COLUMNS))


def backfill_days_replace(
    dashboard: DataFrame,
    src: Sources,
    days=(dt.date(2025, 4, 8), dt.date(2025, 4, 9)),
    as_of=DEFAULT_AS_OF,
    hours_basis: str = "no_ads",
) -> DataFrame:
    """The dashboard with ``days`` replaced by rows recomputed from the sources (idempotent)."""
    kept = dashboard.where(_outside(days)).select(*schemas.DASHBOARD_COLUMNS)
    return kept.unionByName(backfill_rows(src, days, as_of, hours_basis))


def match_target_types(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Bring backfill rows to the target's column types (banded slot lengths) and order."""
    kinds = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    if kinds.get("set_duration") == "string":
        rows = rows.withColumn("set_duration", C.duration_band("set_duration"))
    elif kinds.get("set_duration") not in ("bigint", None):
        raise SchemaMismatch(f"unexpected set_duration type {kinds.get('set_duration')}")
    missing = [c for c in rows.columns if c not in kinds]
    if missing or len(kinds) != len(rows.columns):
        raise SchemaMismatch(f"target columns {list(kinds)} do not fit backfill columns {rows.columns}")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])


def backfill_banded_replace(
    banded: DataFrame,
    src: Sources,
    days=(dt.date(2025, 4, 8), dt.date(2025, 4, 9)),
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Replace days of a dashboard whose slot lengths are already text bands."""
    new_rows = match_target_types(backfill_rows(src, days, as_of), banded)
    return M.union_checked(new_rows, banded.where(_outside(days)))


def missing_days(dashboard: DataFrame, start, end) -> DataFrame:
    """Dates in [start, end] on which the dashboard has no row."""
    spark = dashboard.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(E.as_date(start)), F.lit(E.as_date(end)))).alias("event_date")
    )
    present = dashboard.select("event_date").where(
        F.col("event_date").between(F.lit(E.as_date(start)), F.lit(E.as_date(end)))
    ).distinct()
    return calendar.join(present, "event_date", "left_anti")


def backfill_missing_days(
    dashboard: DataFrame,
    src: Sources,
    start=dt.date(2025, 3, 1),
    end=DEFAULT_END,
    as_of=DEFAULT_AS_OF,
    hours_basis: str = "no_ads",
) -> DataFrame:
    """The dashboard plus recomputed rows (by default with hours without ads) for every missing day."""
    # At most one row per calendar day of [start, end]; as a list, the days reach both scans.
    days = [r[0] for r in missing_days(dashboard, start, end).collect()]
    stored = dashboard.select(*schemas.DASHBOARD_COLUMNS)
    return M.union_checked(stored, backfill_rows(src, days, as_of, hours_basis)) if days else stored


def loaded_until(src: Sources, run_at: dt.datetime) -> Sources:
    """The sources as a run at the instant ``run_at`` finds them: without rows that arrived later."""
    return replace(
        src,
        playback=src.playback.where(F.col("received_at") <= F.lit(run_at)),
        entitlements=src.entitlements.where(F.col("loaded_at") <= F.lit(run_at)),
    )


def changed_days(src: Sources, since: dt.datetime, as_of) -> list[dt.date]:
    """Days before ``as_of`` with playback or snapshots that arrived after ``since``: at most one per calendar day."""
    played = src.playback.where(F.col("received_at") > F.lit(since)).select("event_date")
    loaded = src.entitlements.where(F.col("loaded_at") > F.lit(since)).select(F.col("report_date").alias("event_date"))
    days = played.unionByName(loaded).where(F.col("event_date") < F.lit(E.as_date(as_of))).distinct()
    return _days(r[0] for r in days.collect())


def nightly_refresh(dashboard: DataFrame, src: Sources, since: dt.datetime, run_at: dt.datetime) -> DataFrame:
    """The dashboard with the days recomputed whose data changed between two runs; the run date is New York's at ``run_at``."""
    as_of = E.run_date_at(run_at)
    counted = loaded_until(src, run_at)
    return backfill_days_replace(dashboard, counted, changed_days(counted, since, as_of), as_of, "with_ads")


def relabel_content_types(table: DataFrame) -> DataFrame:
    """Rewrite the six legacy content-type spellings; every other value stays."""
    return M.remap_values(table, "content_type", rules.LEGACY_TO_CURRENT)


def correct_title_durations(
    lookup: DataFrame, wrong: int = rules.WRONG_DURATION, right: int = rules.CORRECT_DURATION
) -> DataFrame:
    """Replace the known wrong slot length with the right one; nothing else changes."""
    return M.update_where(lookup, F.col("set_duration") == wrong, {"set_duration": F.lit(right)})


def repair_dashboard(dashboard: DataFrame, src: Sources, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dashboard with doubled rows dropped, missing days filled, labels unified and rows of equal keys merged.

    Stored days keep their figures.  Days between the first and the last stored one that have no row are
    recomputed with hours that count ads.  A second repair changes nothing.
    """
    rows = dashboard.select(*schemas.DASHBOARD_COLUMNS).distinct()
    first, last = dashboard.agg(F.min("event_date"), F.max("event_date")).first()
    if first is not None:
        rows = backfill_missing_days(rows, src, first, last, as_of, "with_ads")
    rows = correct_title_durations(rows).withColumns(
        {
            "week": C.report_week("event_date"),
            "content_type": C.canonical_content_type("content_type"),
            "first_genre": C.trim_whitespace("first_genre"),
        }
    )
    merged = rows.groupBy(*schemas.DASHBOARD_KEYS).agg(*[F.sum(c).alias(c) for c in schemas.MEASURES])
    return merged.withColumn("hours_watched", F.round("hours_watched", 2)).select(*schemas.DASHBOARD_COLUMNS)


def migrate_duration_bands(dashboard: DataFrame) -> DataFrame:
    """Turn numeric ``set_duration`` into its text band, moved to the last column.

    Done as add-column, drop-column, rename; a table already banded is
    returned unchanged.
    """
    if dashboard.schema["set_duration"].dataType.simpleString() == "string":
        return dashboard
    banded = M.add_column(dashboard, "set_duration_band", C.duration_band("set_duration"))
    return M.rename_column(M.drop_column(banded, "set_duration"), "set_duration_band", "set_duration")


def per_hour_rates(dashboard: DataFrame) -> DataFrame:
    """Every dashboard row with ad units and ad minutes per hour added."""
    return with_rates(dashboard)


def refresh_enriched_days(
    enriched: DataFrame, src: Sources, days=(dt.date(2025, 4, 8), dt.date(2025, 4, 9)), as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Enriched rows with ``days`` recomputed from the sources (history rows of those days go)."""
    kept = enriched.where(_outside(days)).select(*schemas.ENRICHED_COLUMNS)
    return kept.unionByName(build_enriched_days(src, days, as_of))
