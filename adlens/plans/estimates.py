"""Approximate reports, a sampled preview, a forecast and a lookup imputation.

* reach uses mergeable HyperLogLog sketches (``hll_sketch_agg``): a group
  keeps an exact list of hashed ids while it is small and switches to HLL
  registers when it grows, and partial sketches merge map-side, so a hot
  group never gathers its viewer ids in one task;
* quantiles use ``percentile_approx`` (a mergeable quantile summary);
* the preview samples enriched rows independently (Bernoulli) and scales the
  sums up by the sampling rate;
* the forecast fits a per-series linear trend plus day-of-week effects with
  closed-form least squares computed from grouped sums;
* the imputation predicts a title's slot length from the titles of the same
  profile (category and franchise) with back-off to coarser profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import enrich as E
from ..session import ensure_checkpoint_dir
from ..sources.readers import Sources
from . import jobs

# log2 of the HLL register count of the reach sketches: 2^14 registers give
# a relative standard error near 0.8%, so a 5% bound holds with a wide margin;
# small groups are counted from exact hash lists.
REACH_LG_K = 14
# Accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def reach(viewer: str = "viewer_id", lg_k: int = REACH_LG_K):
    """Estimated distinct non-NULL values of ``viewer`` as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(viewer, lg_k)).cast("double")


def approx_daily_reach(enriched: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """Approximate distinct viewers per day, device class and content type."""
    return enriched.groupBy("event_date", "device_class", "content_type").agg(reach("viewer_id", lg_k).alias("viewers"))


def approx_title_reach(enriched: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """Approximate distinct viewers per title over the whole window."""
    return enriched.groupBy("title").agg(reach("viewer_id", lg_k).alias("viewers"))


def approx_session_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of content seconds per day and content type."""
    q = F.percentile_approx("seconds_no_ads", [0.5, 0.9], accuracy)
    return (
        enriched.where(F.col("seconds_no_ads").isNotNull())
        .groupBy("event_date", "content_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "event_date",
            "content_type",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def sampled_daily_dashboard(
    src: Sources, fraction: float = 0.1, seed: int = 20250601, start=jobs.DEFAULT_START, end=jobs.DEFAULT_END, as_of=jobs.DEFAULT_AS_OF
) -> DataFrame:
    """Daily dashboard measures per day, device class and content type, estimated
    from a Bernoulli sample of the enriched rows.

    Rows are drawn after the lookups, which can repeat a row, and before the
    tier join, so that only the sample is shuffled.
    """
    drawn = E.classify(src.playback, src.originals, src.title_durations, start, end, as_of).sample(fraction, seed)
    sample = E.finish_enriched(E.attach_tier_semi(drawn, src.entitlements, start, end))
    if src.enriched_history is not None:
        jobs.check_history_schema(src.enriched_history)
        sample = E.union_history(sample, src.enriched_history.sample(fraction, seed + 1))
    return scaled_dashboard(sample, fraction)


def scaled_dashboard(sample: DataFrame, fraction: float) -> DataFrame:
    """The measures of all enriched rows, estimated from a ``sample`` that holds each with chance ``fraction``."""
    scale = F.lit(1.0 / fraction)
    sums = sample.groupBy("event_date", "device_class", "content_type").agg(
        (F.sum("views_started") * scale).alias("_starts"),
        (F.sum("ads_viewed") * scale).alias("_ads"),
        (F.sum("ad_seconds") * scale).alias("_ad_seconds"),
        (F.sum("seconds_with_ads") * scale).alias("_seconds"),
    )
    return sums.select(
        "event_date",
        "device_class",
        "content_type",
        F.round("_starts", 0).cast("bigint").alias("content_starts"),
        F.round("_ads", 0).cast("double").alias("ad_units"),
        F.round(F.col("_ad_seconds") / 60, 0).cast("double").alias("ad_minutes"),
        F.round(F.col("_seconds") / 3600, 2).cast("double").alias("hours_watched"),
    )


# ------------------------------------------------------------------ forecast


def daily_series(dashboard: DataFrame) -> DataFrame:
    """Ad minutes and hours per (day, device class, canonical content type).

    A day that was stored several times over, so that each of its rows is there as often, counts once.
    """
    rows = dashboard.groupBy(*dashboard.columns).agg(F.count("*").alias("_times"))
    once = F.col("_times") / F.min("_times").over(Window.partitionBy("event_date"))
    return rows.withColumn("_once", once).groupBy(
        "event_date", "device_class", C.canonical_content_type("content_type").alias("content_type")
    ).agg(*[F.sum(F.col(m) * F.col("_once")).alias(m) for m in ("ad_minutes", "hours_watched")])


def forecast_series(series: DataFrame, horizon: int = 7, measures=("ad_minutes", "hours_watched")) -> DataFrame:
    """Forecast each (device class, content type) series ``horizon`` days past the last date.

    Model per series and measure: y = c[day of week] + b * t, fitted by
    ordinary least squares.  The slope comes from values centred within each
    weekday (b = sum(t' y') / sum(t' t')), the weekday intercepts from the
    weekday means, so the fit needs only grouped sums.  A weekday absent from
    the history uses the series-wide intercept.  Forecasts are clipped at 0.
    Rows without a content type are a series of their own.
    """
    keys = ["device_class", "content_type"]
    # Days are counted from a fixed epoch: least squares does not depend on
    # where t starts, and no driver-side pass over the history is needed.
    epoch = F.lit("1970-01-01").cast("date")
    pts = series.withColumns({"t": F.datediff("event_date", epoch).cast("double"), "dow": F.dayofweek("event_date")})
    weekday = Window.partitionBy(*keys, "dow")
    means = {"mt": F.avg("t").over(weekday), **{f"my_{m}": F.avg(m).over(weekday) for m in measures}}
    centred = pts.withColumns(means).withColumns(
        {"tc": F.col("t") - F.col("mt"), **{f"yc_{m}": F.col(m) - F.col(f"my_{m}") for m in measures}}
    )
    fit = centred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("t").alias("mean_t"),
        F.sum(F.col("tc") * F.col("tc")).alias("stt"),
        *[F.avg(m).alias(f"mean_{m}") for m in measures],
        *[F.sum(F.col("tc") * F.col(f"yc_{m}")).alias(f"sty_{m}") for m in measures],
        F.map_from_entries(F.collect_set(F.struct("dow", F.struct(*means)))).alias("weekdays"),
    )
    fit = fit.withColumns(
        {f"b_{m}": F.when(F.col("stt") != 0, F.col(f"sty_{m}") / F.col("stt")).otherwise(0.0) for m in measures}
    )
    # Every series is forecast from the last day of the whole fitted history,
    # a global maximum taken once as a scalar subquery (partial maxima merge
    # map-side, so no rows are gathered in one task).
    fit = fit.withColumn("last", centred.agg(F.max("event_date")).scalar())
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ahead = ahead.withColumn("forecast_date", F.date_add(F.col("last"), F.col("step"))).withColumns(
        {"t": F.datediff("forecast_date", epoch).cast("double"), "dow": F.dayofweek("forecast_date")}
    )
    out = ahead.withColumn("own", F.try_element_at("weekdays", F.col("dow")))

    def predict(m: str):
        weekday = F.col(f"own.my_{m}") + F.col(f"b_{m}") * (F.col("t") - F.col("own.mt"))
        overall = F.col(f"mean_{m}") + F.col(f"b_{m}") * (F.col("t") - F.col("mean_t"))
        return F.greatest(F.lit(0.0), F.coalesce(weekday, overall)).alias(m)

    return out.select(
        "forecast_date", *keys, *[predict(m) for m in measures], F.col("n").cast("bigint").alias("history_days")
    )


def forecast_ad_minutes(src: Sources, horizon: int = 7, as_of=jobs.DEFAULT_AS_OF) -> DataFrame:
    """Forecast ad minutes and hours per device class and content type.

    The history is the stored daily dashboard with its missing days (and the
    days after it that playback covers) backfilled from the sources, with hours
    counted as in the stored days.
    """
    history = jobs.backfill_missing_days(src.dashboard_daily, src, as_of=as_of, hours_basis="with_ads")
    # The daily series is small (days x device classes x content types) and
    # is read three times by the fit; it is materialised once in the shared
    # checkpoint folder instead of recomputing the backfill each time.
    ensure_checkpoint_dir(history.sparkSession)
    return forecast_series(daily_series(history).checkpoint(), horizon)


# ------------------------------------------------------------------ imputation

# Profiles tried from the most to the least specific; a title matching none
# of them gets the most common slot length of all training titles.
IMPUTE_PROFILES = (("category", "franchise"), ("category",))
ALL_TITLES = "all_titles"


def title_profiles(playback: DataFrame) -> DataFrame:
    """Per played title (lower-cased): its most frequent category and franchise and row count."""
    return (
        playback.where(F.col("title").isNotNull())
        .groupBy(F.lower("title").alias("title"))
        .agg(
            F.mode(F.lower(F.trim("category")), deterministic=True).alias("category"),
            F.mode(F.lower(F.trim("franchise")), deterministic=True).alias("franchise"),
            F.count(F.lit(1)).alias("playback_rows"),
        )
    )


def title_labels(lookup: DataFrame) -> DataFrame:
    """Slot length per lower-cased lookup title (the most frequent when entries conflict)."""
    return (
        lookup.where(F.col("title").isNotNull() & F.col("set_duration").isNotNull())
        .groupBy(F.lower("title").alias("title"))
        .agg(F.mode("set_duration", deterministic=True).alias("set_duration"))
    )


def _profile_winners(training: DataFrame, profile: tuple[str, ...], level: int) -> DataFrame:
    counts = training.groupBy(*profile, "set_duration").agg(F.count(F.lit(1)).alias("support"))
    order = Window.partitionBy(*profile).orderBy(F.desc("support"), F.asc("set_duration"))
    ranked = counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return ranked.select(
        *profile,
        F.col("set_duration").alias(f"pred_{level}"),
        F.col("support").alias(f"support_{level}"),
    )


def _overall_winner(training: DataFrame):
    """The most common slot length of all training titles (smallest on ties)
    and its support, as a one-row scalar subquery evaluated once per query."""
    counts = training.groupBy("set_duration").agg(F.count(F.lit(1)).alias("support"))
    best = counts.orderBy(F.desc("support"), F.asc("set_duration")).limit(1)
    return best.select(F.struct("set_duration", "support").alias("w")).scalar()


def predict_set_duration(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Predict ``set_duration`` for ``targets`` from the most common slot length of
    training titles with the same profile, backing off to coarser profiles and
    finally to all training titles.

    The winners tables hold one row per profile value, far fewer than titles;
    the planner broadcasts them when adaptive execution measures them small
    and shuffles otherwise.  The overall winner is a scalar, not a join.
    """
    out = targets
    for level, profile in enumerate(IMPUTE_PROFILES):
        out = out.join(_profile_winners(training, profile, level), list(profile), "left")
    overall = _overall_winner(training)
    levels = range(len(IMPUTE_PROFILES))
    preds = [F.col(f"pred_{i}") for i in levels] + [overall["set_duration"]]
    supports = [F.col(f"support_{i}") for i in levels] + [overall["support"]]
    names = ["+".join(p) for p in IMPUTE_PROFILES] + [ALL_TITLES]
    basis = F.coalesce(*[F.when(p.isNotNull(), F.lit(n)) for p, n in zip(preds, names)])
    return out.select(
        "title",
        "category",
        "franchise",
        "playback_rows",
        F.coalesce(*preds).alias("predicted_duration"),
        basis.alias("basis"),
        F.coalesce(*supports).cast("bigint").alias("support"),
    )


def impute_set_duration(playback: DataFrame, lookup: DataFrame) -> DataFrame:
    """Predicted slot lengths for played titles missing from the title lookup.

    The hand-edited lookup is broadcast to the title profiles only after its
    row count is checked against the broadcast bound.  The profiles are read
    several times, so playback is reduced to them once.
    """
    (small,) = E.within_bounds([lookup])
    ensure_checkpoint_dir(playback.sparkSession)
    profiles = title_profiles(playback).checkpoint()
    labels = title_labels(lookup)
    training = profiles.join(F.broadcast(labels) if small else labels, "title")
    known = lookup.where(F.col("title").isNotNull()).select(F.lower("title").alias("title"))
    targets = profiles.join(F.broadcast(known) if small else known, "title", "left_anti")
    return predict_set_duration(training, targets)
