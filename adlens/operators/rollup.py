"""Rollups of enriched rows into the four dashboard measures, and the
dominant-content-type ranking of the title dashboard.

Sums are taken unrounded (partial aggregation happens map-side, so a hot key
never reaches one reducer as raw rows) and rounded once at the end:

* ``content_starts`` = sum(views_started)
* ``ad_units``       = round(sum(ads_viewed), 0)
* ``ad_minutes``     = round(sum(ad_seconds) / 60, 0)
* ``hours_watched``  = round(sum(seconds_with_ads or seconds_no_ads) / 3600, 2)

Sums skip NULLs and are NULL for an all-NULL group; NULL keys form their own
groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C

HOURS_COLUMNS = {"with_ads": "seconds_with_ads", "no_ads": "seconds_no_ads"}

RAW_SUMS = ("_starts", "_ads_viewed", "_ad_seconds", "_seconds")


def _weighted(column: str, weight: str | None) -> Column:
    c = F.col(column)
    return c if weight is None else c * F.col(weight)


def measure_sums(hours_basis: str = "with_ads", weight: str | None = None) -> list[Column]:
    """Unrounded sums behind the four measures, optionally multiplied by a row weight."""
    seconds = HOURS_COLUMNS[hours_basis]
    return [
        F.sum(_weighted("views_started", weight)).alias("_starts"),
        F.sum(_weighted("ads_viewed", weight)).alias("_ads_viewed"),
        F.sum(_weighted("ad_seconds", weight)).alias("_ad_seconds"),
        F.sum(_weighted(seconds, weight)).alias("_seconds"),
    ]


def rounded_measures() -> list[Column]:
    """The four dashboard measures from the unrounded sums of ``measure_sums``."""
    return [
        F.col("_starts").cast("bigint").alias("content_starts"),
        F.round(F.col("_ads_viewed"), 0).cast("double").alias("ad_units"),
        C.rounded_quotient("_ad_seconds", 60, 0).alias("ad_minutes"),
        C.rounded_quotient("_seconds", 3600, 2).alias("hours_watched"),
    ]


def rollup_measures(
    df: DataFrame,
    keys: Sequence[Column | str],
    hours_basis: str = "with_ads",
    weight: str | None = None,
) -> DataFrame:
    """Group on ``keys`` and compute the four rounded measures."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    summed = df.groupBy(*key_cols).agg(*measure_sums(hours_basis, weight))
    key_names = [c for c in summed.columns if c not in RAW_SUMS]
    return summed.select(*key_names, *rounded_measures())


def daily_keys(week_from_date: bool = True) -> list[Column]:
    """The eight keys of the daily dashboard, with week recomputed and genre trimmed."""
    return [
        F.col("event_date"),
        F.col("entitlement"),
        (C.report_week("event_date") if week_from_date else F.col("week")).alias("week"),
        F.col("set_duration"),
        F.col("device_class"),
        C.trim_whitespace("first_genre").alias("first_genre"),
        F.col("content_type"),
        F.col("ad_pod"),
    ]


def title_type_hours(enriched: DataFrame) -> DataFrame:
    """Rounded with-ads hours per (title, lower-cased content type) across all dates."""
    return enriched.groupBy("title", F.lower("content_type").alias("content_type")).agg(
        C.rounded_quotient(F.sum("seconds_with_ads"), 3600, 2).alias("hours")
    )


def rank_content_types(hours: DataFrame) -> DataFrame:
    """Dense rank of each title's types by hours, highest first, NULL hours last.

    The window is partitioned by title over the already aggregated
    (title, type) rows, so each partition holds only a title's few types.
    """
    w = Window.partitionBy("title").orderBy(F.desc_nulls_last("hours"))
    return hours.withColumn("rank", F.dense_rank().over(w).cast("bigint"))


def mark_dominant_types(summed: DataFrame, title: str, type_key: str, seconds: str, out: str = "dominant") -> DataFrame:
    """Flag the aggregated rows of each title's dominant types in column ``out``.

    A type is dominant when its rounded hours (sum of ``seconds`` over all
    its rows / 3600, 2 places) equal the title's highest; NULL hours lose to
    numbers, and when all of a title's hours are NULL every type is dominant
    -- the rank-1 rows of ``rank_content_types``.  Both windows share one
    shuffle on ``title``.  NULL titles are never dominant.
    """
    by_type = Window.partitionBy(title, type_key)
    by_title = Window.partitionBy(title)
    hours = C.rounded_quotient(F.sum(seconds).over(by_type), 3600, 2)
    with_hours = summed.repartition(title).withColumn("_type_hours", hours)
    with_best = with_hours.withColumn("_best_hours", F.max("_type_hours").over(by_title))
    dominant = F.col(title).isNotNull() & F.col("_type_hours").eqNullSafe(F.col("_best_hours"))
    return with_best.withColumn(out, dominant).drop("_type_hours", "_best_hours")


def keep_dominant_types(summed: DataFrame, title: str, type_key: str, seconds: str) -> DataFrame:
    """Keep the aggregated rows of each title's dominant types (see ``mark_dominant_types``)."""
    marked = mark_dominant_types(summed, title, type_key, seconds, "_dominant")
    return marked.where(F.col("_dominant")).drop("_dominant")


def dominant_content_types(ranked: DataFrame) -> DataFrame:
    """Each title's top-ranked types, ties kept (rank 1)."""
    return ranked.where(F.col("rank") == 1).drop("rank")
