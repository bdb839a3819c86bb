"""Filtering, classification and tier joins that turn playback into enriched rows.

Plan shape on a large cluster:

* the playback scan is pruned to the needed columns and the date window is
  pushed into the Parquet reader;
* the title lookup and the recent-originals list are joined by broadcast only
  after their row count has been checked against a bound, otherwise the join
  is left to the planner (sort-merge with AQE skew splitting);
* the Premium tier join is a left-semi join on (viewer, day): the snapshot side
  needs no de-duplication and the join can never multiply playback rows;
  AQE splits a hot viewer-day (a shared service account) across tasks.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..sources import schemas

DateLike = dt.date | str

# Helper column with the category as the content-type rules compare it.
CATEGORY_KEY = "_category_key"

# Lookups beyond either bound are not broadcast: at most this many rows, and
# at most this many bytes of text in their string columns (the numbers and
# dates beside them take a few bytes per row), so a broadcast table stays
# well under 100 MB whatever the length of the hand-edited titles.
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_TEXT_BYTES = 32 * 1024 * 1024


def as_date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def run_date(as_of: DateLike | None = None, zone: str = rules.ORIGINALS_ZONE) -> dt.date:
    """The run date: ``as_of`` when given, else today's calendar date in ``zone``.

    Resolved once per job, so every row of a run is classified against the
    same list of recent originals.
    """
    if as_of is not None:
        return as_date(as_of)
    return run_date_at(dt.datetime.now(dt.timezone.utc), zone)


def run_date_at(instant: dt.datetime, zone: str = rules.ORIGINALS_ZONE) -> dt.date:
    """The calendar date in ``zone`` at an instant with a time zone."""
    return instant.astimezone(ZoneInfo(zone)).date()


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it is within the size bounds.

    ``small`` passes a bound already checked by ``within_bounds``; otherwise
    ``df`` is measured (one small job).  Beyond the bound the join is left
    to the planner, which picks a shuffle join.
    """
    if small is None:
        (small,) = within_bounds([df], max_rows)
    return F.broadcast(df) if small else df


def within_bounds(
    frames: list[DataFrame], max_rows: int = MAX_BROADCAST_ROWS, max_text_bytes: int = MAX_BROADCAST_TEXT_BYTES
) -> list[bool]:
    """Whether each small table has at most ``max_rows`` rows and ``max_text_bytes``
    bytes of text, measured in one aggregation per table."""
    out = []
    for df in frames:
        text = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if f.dataType.typeName() == "string"]
        size = F.sum(sum(text[1:], text[0])) if text else F.lit(0)
        (row,) = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(size, F.lit(0)).alias("text_bytes")).collect()
        out.append(row["rows"] <= max_rows and row["text_bytes"] <= max_text_bytes)
    return out


def filter_date_range(df: DataFrame, column: str, start: DateLike, end: DateLike) -> DataFrame:
    """Rows whose date column lies in [start, end]; pushed into the Parquet scan."""
    return df.where(F.col(column).between(F.lit(as_date(start)), F.lit(as_date(end))))


def filter_days(df: DataFrame, column: str, days) -> DataFrame:
    """Rows dated on one of ``days``; pushed into the scan as an IN list."""
    return df.where(F.col(column).isin([as_date(d) for d in days]))


def on_demand(consumption_type: str = "consumption_type") -> Column:
    """On-demand playback: the consumption type lower-cased is exactly 'vod'."""
    return F.lower(F.col(consumption_type)) == "vod"


def select_on_demand(playback: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Playback of known viewers, on demand, inside the window."""
    return filter_date_range(playback, "event_date", start, end).where(
        F.col("viewer_id").isNotNull() & on_demand()
    )


def originals_window(originals: DataFrame, as_of: DateLike | None) -> DataFrame:
    """Originals rows listed from ``as_of - 5`` to ``as_of - 1`` days (``None``: today in New York)."""
    day = run_date(as_of)
    first = day - dt.timedelta(days=rules.ORIGINALS_FIRST_DAY_BACK)
    last = day - dt.timedelta(days=rules.ORIGINALS_LAST_DAY_BACK)
    return filter_date_range(originals, "base_date", first, last)


def recent_originals(originals: DataFrame, as_of: DateLike | None) -> DataFrame:
    """Distinct lower-cased programmes listed from ``as_of - 5`` to ``as_of - 1`` days.

    ``as_of`` None means today in New York.
    """
    return originals_window(originals, as_of).select(F.lower("program").alias("program")).distinct()


def flag_recent_originals(
    facts: DataFrame, recent: DataFrame, out: str = "is_original", small: bool | None = None
) -> DataFrame:
    """Add a boolean ``out`` telling whether the lower-cased title is a recent original.

    An existence join: ``recent`` is distinct, so rows are neither dropped nor
    multiplied; NULL titles never match.  ``small`` is a checked size bound
    (see ``bounded_broadcast``).
    """
    flags = recent.where(F.col("program").isNotNull()).select(
        F.col("program").alias("_orig_program"), F.lit(True).alias("_orig_flag")
    )
    joined = facts.join(
        bounded_broadcast(flags, small=small), F.lower(facts["title"]) == F.col("_orig_program"), "left"
    )
    return joined.withColumn(out, F.coalesce(F.col("_orig_flag"), F.lit(False))).drop(
        "_orig_program", "_orig_flag"
    )


def join_title_durations(facts: DataFrame, lookup: DataFrame, small: bool | None = None) -> DataFrame:
    """Attach ``set_duration`` by case-insensitive title; duplicate lookup titles multiply rows."""
    lk = lookup.where(F.col("title").isNotNull()).select(
        F.lower("title").alias("_lookup_title"), F.col("set_duration")
    )
    return facts.join(
        bounded_broadcast(lk, small=small), F.lower(facts["title"]) == F.col("_lookup_title"), "left"
    ).drop("_lookup_title")


def known_on_demand(playback: DataFrame) -> DataFrame:
    """Playback of known viewers, on demand, of any date (for streams)."""
    return playback.where(F.col("viewer_id").isNotNull() & on_demand())


def classify_rows(
    rows: DataFrame,
    originals: DataFrame,
    title_durations: DataFrame | None,
    as_of: DateLike,
) -> DataFrame:
    """Classify already filtered playback rows into the 19 classified columns.

    A 20th column, ``CATEGORY_KEY``, carries the lower-cased category the
    content-type rules compare; ``finish_enriched`` consumes and drops it.

    With ``title_durations`` set to None the lookup is skipped, each playback
    row stays once and ``set_duration`` is NULL.
    """
    # The windowed originals rows bound the distinct programme list from
    # above, so counting them needs no de-duplication.
    lookups = [originals_window(originals, as_of)]
    if title_durations is not None:
        lookups.append(title_durations)
    small = within_bounds(lookups)
    rows = flag_recent_originals(rows, recent_originals(originals, as_of), small=small[0])
    if title_durations is not None:
        rows = join_title_durations(rows, title_durations, small=small[1])
    else:
        rows = rows.withColumn("set_duration", F.lit(None).cast("bigint"))
    return rows.select(
        "viewer_id",
        "event_date",
        C.report_week("event_date").alias("week"),
        C.device_class("device_name").alias("device_class"),
        C.title_case("category").alias("category"),
        C.first_genre("genre_list").alias("first_genre"),
        C.genre_class("genre_list", "is_original").alias("genre_class"),
        "views_started",
        "genre_list",
        "franchise",
        F.lower("title").alias("title"),
        "set_duration",
        "ads_viewed",
        "ads_served",
        "promo_length",
        C.ad_length_bucket("promo_length").alias("ad_length_bucket"),
        "ad_pod",
        "seconds_with_ads",
        "seconds_no_ads",
        C.category_key("category").alias(CATEGORY_KEY),
    )


def classify(
    playback: DataFrame,
    originals: DataFrame,
    title_durations: DataFrame | None,
    start: DateLike,
    end: DateLike,
    as_of: DateLike,
) -> DataFrame:
    """Filter and classify on-demand playback of known viewers in [start, end]."""
    return classify_rows(select_on_demand(playback, start, end), originals, title_durations, as_of)


def dedupe_entitlements(
    entitlements: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    tier: str | None = None,
) -> DataFrame:
    """Distinct (viewer_id, report_date, entitlement) snapshots, optionally windowed and tiered.

    Repeats are removed map-side first (partial aggregation), so a snapshot
    loaded many times never reaches one task as raw rows.
    """
    ent = entitlements
    if start is not None and end is not None:
        ent = filter_date_range(ent, "report_date", start, end)
    if tier is not None:
        ent = ent.where(F.col("entitlement") == tier)
    return ent.select("viewer_id", "report_date", "entitlement").dropDuplicates()


def attach_tier_semi(
    classified: DataFrame,
    entitlements: DataFrame,
    start: DateLike,
    end: DateLike,
    tier: str = rules.PREMIUM,
) -> DataFrame:
    """Keep rows whose viewer holds ``tier`` that day; add ``entitlement``.

    Equal to an inner join with the distinct snapshots of that tier, which are
    unique per (viewer, day), so it is planned as a left-semi join.
    """
    snaps = filter_date_range(entitlements, "report_date", start, end).where(
        F.col("entitlement") == tier
    ).select("viewer_id", F.col("report_date").alias("event_date"))
    return classified.join(snaps, ["viewer_id", "event_date"], "left_semi").withColumn(
        "entitlement", F.lit(tier)
    )


def join_viewer_days(facts: DataFrame, per_viewer_day: DataFrame, how: str) -> DataFrame:
    """Join an aggregate by viewer and day, with both in one key.

    An aggregate by the join's own columns is not shuffled again for the join, and then a hot viewer-day
    of the facts cannot be split among tasks.  With the pair as one key it is.
    """
    keys = ("viewer_id", "event_date")
    pair = F.struct(*keys)
    right = per_viewer_day.select(pair.alias("_viewer_day"), *(c for c in per_viewer_day.columns if c not in keys))
    return facts.withColumn("_viewer_day", pair).join(right, "_viewer_day", how).drop("_viewer_day")


def attach_tier_copies(
    classified: DataFrame,
    entitlements: DataFrame,
    start: DateLike,
    end: DateLike,
    tier: str = rules.PREMIUM,
    weight: str = "snapshot_copies",
) -> DataFrame:
    """Inner join with every snapshot row of ``tier``, repeats not removed.

    Instead of repeating a playback row once per loaded copy of its snapshot,
    the copies are counted per (viewer, day) before the join and carried as a
    ``weight`` column; rollups multiply the measures by it, which gives the
    same sums without materialising the repeated rows.
    """
    counts = (
        filter_date_range(entitlements, "report_date", start, end)
        .where(F.col("entitlement") == tier)
        .groupBy("viewer_id", F.col("report_date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias(weight))
    )
    return join_viewer_days(classified, counts, "inner").withColumn(
        "entitlement", F.lit(tier)
    )


def attach_all_tiers(
    classified: DataFrame, entitlements: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Left join with the distinct snapshots of every tier (NULL tier is a value).

    A row with no snapshot stays once with a NULL tier; k distinct tiers on a
    viewer-day repeat the row k times.  The tiers are first gathered into a
    set per viewer-day (a few values, merged map-side), so the join meets one
    row per viewer-day and the repetition happens after it, by ``explode``.
    """
    tiers = (
        filter_date_range(entitlements, "report_date", start, end)
        .groupBy("viewer_id", F.col("report_date").alias("event_date"))
        .agg(F.collect_set(F.struct(F.col("entitlement").alias("tier"))).alias("_tiers"))
    )
    joined = join_viewer_days(classified, tiers, "left")
    return joined.withColumn("_tier", F.explode_outer("_tiers")).select(
        *[c for c in classified.columns], F.col("_tier.tier").alias("entitlement")
    )


def finish_enriched(
    df: DataFrame,
    legacy_labels: bool = False,
    tv_categories=rules.TV_CATEGORIES,
) -> DataFrame:
    """Add ``content_type`` and ``ad_seconds`` and order the 22 enriched columns."""
    return df.withColumns(
        {
            "content_type": C.content_type(
                "franchise",
                CATEGORY_KEY,
                "genre_class",
                legacy=legacy_labels,
                tv_categories=tv_categories,
                category_lowered=True,
            ),
            "ad_seconds": C.ad_seconds(),
        }
    ).select(*schemas.ENRICHED_COLUMNS)


def union_history(current: DataFrame, history: DataFrame) -> DataFrame:
    """Append history rows unchanged (no filter, no de-duplication), binding by name.

    The history must already have the enriched columns and types; see
    ``plans.checks.check_history_schema``.
    """
    return current.unionByName(history.select(*schemas.ENRICHED_COLUMNS))
