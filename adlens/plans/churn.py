"""Scores how likely Premium viewers are to change tier in the next week, learned from earlier weeks.

Viewers are described on several earlier days just as on the day of the scores, from what was known then, and
what happened in the week after each earlier day is counted for alike viewers.  A group's share is
drawn towards that of the larger group around it, the more so the fewer viewers it has.  Only whole numbers are summed, so equal input gives equal scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import enrich as E
from ..session import ensure_checkpoint_dir
from .audience import other_tier
from .reports import premium_plays

HISTORY_DAYS, WEEK = 28, 7
# What describes a viewer, from the widest group to the narrowest.
TRAITS = ("other_days", "snapshot_days", "play_days", "ad_load")


def viewer_traits(playback: DataFrame, entitlements: DataFrame, as_of: dt.date, weeks: int = 0) -> DataFrame:
    """Premium viewers as known before ``as_of`` and before the same weekday up to ``weeks`` weeks ``back``, with their traits in bands.

    ``changed`` says whether they had another tier in the week from that day on.  All spans that count are whole weeks
    before ``as_of``, so snapshots and plays are summed once per viewer and week and never dealt out to several days.
    """
    start = as_of - dt.timedelta(days=HISTORY_DAYS + WEEK * weeks)
    playback = playback.where(F.col("event_date").between(start, as_of - dt.timedelta(days=1)))
    entitlements = entitlements.where(F.col("report_date").between(start, as_of - dt.timedelta(days=1)))
    snapshots = entitlements.select(
        "viewer_id", F.col("report_date").alias("day"), (F.col("entitlement") == rules.PREMIUM).alias("premium"), other_tier().alias("other"), F.lit(True).alias("snapshot")
    )
    plays = premium_plays(playback, entitlements, "viewer_id", "event_date").select(
        "viewer_id", F.col("event_date").alias("day"), F.lit(True).alias("played"), F.col("ad_seconds").alias("ads"), F.col("seconds_with_ads").alias("seconds")
    )
    known = snapshots.unionByName(plays, allowMissingColumns=True).withColumn("ago", F.datediff(F.lit(as_of), "day") - 1)
    # The days of a week as bits, so that a day counts once however many rows it has.
    days = lambda flag: F.coalesce(F.bit_or(F.when(F.col(flag), F.expr(f"shiftleft(1, ago % {WEEK})"))), F.lit(0)).alias(flag)
    by_week = known.groupBy("viewer_id", F.expr(f"ago div {WEEK}").alias("back")).agg(
        F.bool_or("premium").alias("premium"), days("other"), days("snapshot"), days("played"), F.sum("ads").alias("ads"), F.sum("seconds").alias("seconds")
    )
    in_order = Window.partitionBy("viewer_id").orderBy("back")
    before, after = in_order.rangeBetween(0, HISTORY_DAYS // WEEK - 1), in_order.rangeBetween(-1, -1)
    count = lambda flag: F.sum(F.bit_count(flag)).over(before)
    viewers = by_week.select(
        "viewer_id", "back", "premium", F.coalesce(F.max(F.col("other") > 0).over(after), F.lit(False)).alias("changed"),
        count("other").alias("other_days"), count("snapshot").alias("snapshot_days"), count("played").alias("play_days"),
        *(F.sum(c).over(before).alias(c) for c in ("ads", "seconds")),
    )
    load = F.when(F.col("seconds") > 0, F.least(F.greatest(F.expr("ads * 12 div seconds"), F.lit(0)), F.lit(3))).otherwise(F.lit(-1))
    # Bands double in width: 0, 1, 2-3, 4-7 days and so on.
    band = lambda days: F.floor(F.log2(F.col(days) + 1)).cast("int").alias(days)
    return viewers.where(F.col("premium") & (F.col("back") <= weeks)).select(
        "back", "viewer_id", "changed", F.least("other_days", F.lit(3)).cast("int").alias("other_days"), band("snapshot_days"), band("play_days"), load.cast("int").alias("ad_load")
    )


def change_rates(groups: DataFrame, overall: Column, strength: float = 50.0) -> DataFrame:
    """(traits, rate): the smoothed share of ``changed0`` among the ``n0`` viewers of each group with equal traits."""
    rates = groups.select(*TRAITS, overall.alias("rate"))
    for depth in range(1, len(TRAITS) + 1):
        level = groups.groupBy(*TRAITS[:depth]).agg(F.sum("n0").alias("n"), F.sum("changed0").alias("c"))
        smoothed = (F.col("c") + strength * F.col("rate")) / (F.col("n") + strength)
        rates = rates.join(level, [*TRAITS[:depth]]).withColumn("rate", smoothed).select(*TRAITS, "rate")
    return rates


def score_tier_changes(playback: DataFrame, entitlements: DataFrame, as_of: E.DateLike = dt.date(2025, 5, 25), weeks: int = 4) -> DataFrame:
    """(viewer_id, score): for each viewer with a Premium snapshot in the week before ``as_of``, the probability of another tier in the week from then on.

    Learns from the ``weeks`` weeks before; nothing dated ``as_of`` or later is read.  Viewers unlike any earlier one get the overall share.
    """
    as_of = E.as_date(as_of)
    ensure_checkpoint_dir(playback.sparkSession)
    earlier = viewer_traits(playback, entitlements, as_of, weeks).where("back > 0")
    # There are at most a few hundred groups, whatever the number of viewers; they are kept, since every level of rates reads them.
    groups = earlier.groupBy(*TRAITS).agg(F.count("*").alias("n0"), F.count_if("changed").alias("changed0")).checkpoint()
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    overall = groups.agg((total("changed0") + 1) / (total("n0") + 20)).scalar()
    scored = viewer_traits(playback, entitlements, as_of).join(F.broadcast(change_rates(groups, overall)), [*TRAITS], "left")
    return scored.select("viewer_id", F.coalesce("rate", overall).alias("score"))
