"""How the ad load changes over time: what moved it, when it moved for good, and where recent days will end up."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions import rules
from ..operators import enrich as E
from .audience import week_start
from .reports import ad_load_alerts

DAY_MICROS = 86_400_000_000


def explain_ad_load_change(enriched: DataFrame) -> DataFrame:
    """Each week's change in ad minutes per hour, split into effects of the viewing mix and of the rates within it.

    The mix effect of a device class and content type is what its other share of the viewing did, the rate
    effect what its own ad load did; over a week they add up to the total change.  Rows lacking a time are left out.
    """
    segment = ["device_class", "content_type"]
    known = enriched.where("ad_seconds is not null and seconds_with_ads is not null")
    keys = [week_start("event_date").alias("week"), "device_class", C.canonical_content_type("content_type").alias("content_type")]
    sums = known.groupBy(*keys).agg(F.sum("ad_seconds").alias("ads"), F.sum("seconds_with_ads").alias("seconds")).where("seconds > 0")
    all_ads, all_seconds = (F.sum(name).over(Window.partitionBy("week")) for name in ("ads", "seconds"))
    own = F.struct((F.col("seconds") / all_seconds).alias("share"), (60 * F.col("ads") / F.col("seconds")).alias("rate"), (60 * all_ads / all_seconds).alias("total"))

    # Each week's figures serve twice: as its own and, seven days on, as those of the week before.
    shifted = sums.select("*", own.alias("own")).select("*", F.explode(F.array(F.lit(0), F.lit(7))).alias("shift"))
    pairs = shifted.groupBy(F.expr("date_add(week, shift)").alias("week_start"), *segment).agg(
        F.max(F.when(F.col("shift") == 0, F.col("own"))).alias("now"), F.max(F.when(F.col("shift") == 7, F.col("own"))).alias("before")
    )
    week = Window.partitionBy("week_start")
    both = pairs.select(
        "week_start", *segment,
        *(F.coalesce(f"{side}.share", F.lit(0.0)).alias(f"share_{side}") for side in ("now", "before")),
        F.coalesce("now.rate", "before.rate").alias("rate_now"), F.coalesce("before.rate", "now.rate").alias("rate_before"),
        *(F.max(f"{side}.total").over(week).alias(f"total_{side}") for side in ("now", "before")),
    ).where("total_now is not null and total_before is not null")
    return both.selectExpr(
        "week_start", *segment, "share_now as share", "rate_now as ad_rate",
        "(share_now - share_before) * (rate_now + rate_before - total_now - total_before) / 2 as mix_effect",
        "(rate_now - rate_before) * (share_now + share_before) / 2 as rate_effect",
        "total_now - total_before as total_change",
    )


def level_starts(values: list[float], min_days: int, strength: float) -> list[int]:
    """Where the segments of a series begin that fit it best, for a price of ``strength`` * ln(n) * noise each.

    A segment has at least ``min_days`` values and costs their squared distance from its mean.  Noise is half
    the mean squared step between neighbours.  Sums are exact, so ties are true ties: they go to fewer segments, then to earlier cuts.
    """
    n, exact = len(values), [Fraction(v) for v in values]
    steps = sum((b - a) ** 2 for a, b in pairwise(exact))
    if n < 2 * min_days or not steps:
        return [0]
    price = Fraction(strength * math.log(n)) * steps / (2 * (n - 1))
    sums, squares = [Fraction(0)], [Fraction(0)]
    for value in exact:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value**2)
    # best[end]: cost, number of segments and their starts for the first ``end`` values.
    best = {0: (Fraction(0), 0, ())}
    for end in range(min_days, n + 1):
        best[end] = min(
            (cost + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + price, segments + 1, (*starts, start))
            for start, (cost, segments, starts) in best.items()
            if end - start >= min_days
        )
    return list(best[n][2])


def ad_load_changepoints(enriched: DataFrame, min_days: int = 7, strength: float = 3.0) -> DataFrame:
    """The periods in which the ad minutes per hour of a device class and content type kept one level.

    A series has at most one value a day, however much is played, so one task can cut it at the best places.
    """

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("event_date")
        dates, rates = series["event_date"].tolist(), series["ad_rate"].tolist()
        starts = level_starts(rates, min_days, strength)
        ends = [*starts[1:], len(rates)]
        means = [math.fsum(rates[a:b]) / (b - a) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "device_class": series["device_class"].iloc[0], "content_type": series["content_type"].iloc[0],
            "start_date": [dates[a] for a in starts], "end_date": [dates[b - 1] for b in ends],
            "days": [b - a for a, b in zip(starts, ends)], "level": means, "change": [None, *(b - a for a, b in pairwise(means))],
        })

    rates = ad_load_alerts(enriched).where("ad_rate is not null").select("event_date", "device_class", "content_type", "ad_rate")
    schema = "device_class string, content_type string, start_date date, end_date date, days long, level double, change double"
    return rates.groupBy("device_class", "content_type").applyInPandas(levels, schema)


def estimate_incomplete_days(
    playback: DataFrame, entitlements: DataFrame, known_at: dt.datetime = dt.datetime(2025, 5, 20, 16, tzinfo=dt.timezone.utc), settle_days: int = 14
) -> DataFrame:
    """Premium ad load of the last ``settle_days`` days as it will be once all records and snapshots have come.

    What is known at ``known_at`` is divided by the share of older plays that were known after as long a wait.
    """
    now = (known_at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    today, clock = divmod(now, DAY_MICROS)
    premium = entitlements.where((F.col("entitlement") == rules.PREMIUM) & (F.col("loaded_at") <= F.lit(known_at)))
    loaded = premium.groupBy("viewer_id", F.col("report_date").alias("event_date")).agg(F.min("loaded_at").alias("loaded_at"))
    arrived = E.known_on_demand(playback).where(F.col("received_at") <= F.lit(known_at))
    arrived = arrived.select("playback_id", "viewer_id", "event_date", "received_at", "views_started", "seconds_with_ads", "seconds_no_ads").distinct()
    plays = E.join_viewer_days(arrived, loaded, "inner")

    # A play is known after ``wait`` days if it is by this time of day that many days after its own.
    age = F.lit(today) - F.unix_date("event_date")
    delay = F.unix_micros(F.greatest("received_at", "loaded_at")) - F.unix_date("event_date").cast("long") * DAY_MICROS
    wait = F.ceil((delay - clock) / F.lit(DAY_MICROS)).alias("wait")
    sums = {"content_starts": F.col("views_started"), "ad_minutes": C.ad_seconds(), "hours_watched": F.col("seconds_with_ads")}
    daily = plays.groupBy("event_date", age.alias("age"), wait).agg(F.count("*").alias("plays"), *(F.sum(column).alias(name) for name, column in sums.items()))

    settled = daily.where(F.col("age") > settle_days).groupBy("wait").agg(F.sum("plays").alias("plays"))
    waits = settled.agg(F.collect_list(F.struct("wait", "plays")).alias("waits")).scalar()
    recent = daily.where(F.col("age") <= settle_days).groupBy("event_date", "age").agg(*(F.sum(name).alias(name) for name in ("plays", *sums))).withColumn("waits", waits)
    total = lambda rows: F.aggregate(rows, F.lit(0).cast("long"), lambda so_far, row: so_far + row["plays"])
    share = F.try_divide(total(F.filter("waits", lambda row: row["wait"] <= F.col("age"))), total(F.col("waits")))
    units = {"content_starts": 1, "ad_minutes": 60, "hours_watched": 3600}
    return recent.withColumn("arrived_share", share).select(
        "event_date", "plays", "arrived_share", *(F.try_divide(F.col(name) / F.lit(unit), F.col("arrived_share")).alias(name) for name, unit in units.items())
    )
