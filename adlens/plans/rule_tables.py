"""Rule tables: each classifier shown on the distinct raw values it meets.

Every report counts rows per distinct raw value first (partial aggregation
runs map-side, so a dominant value costs one row per task) and applies the
rule to the aggregated values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import enrich as E
from ..sources.readers import Sources
from . import jobs


def _counts(df: DataFrame, *cols) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def device_classes(playback: DataFrame) -> DataFrame:
    """Device class of each raw device name, with row counts."""
    return _counts(playback, "device_name").select(
        "device_name", C.device_class("device_name").alias("device_class"), "rows"
    )


def first_genres(playback: DataFrame) -> DataFrame:
    """First genre of each raw genre list, as stored and trimmed, with row counts."""
    return _counts(playback, "genre_list").select(
        "genre_list",
        C.first_genre("genre_list").alias("first_genre"),
        C.trim_whitespace(C.first_genre("genre_list")).alias("first_genre_trimmed"),
        "rows",
    )


def recent_originals(originals: DataFrame, as_of=jobs.DEFAULT_AS_OF) -> DataFrame:
    """Programmes counting as recent originals for the run date."""
    return E.recent_originals(originals, as_of)


def _classes(pairs: DataFrame, originals: DataFrame, as_of, out: str) -> DataFrame:
    flagged = E.flag_recent_originals(pairs, E.recent_originals(originals, as_of), out="_orig")
    return flagged.withColumn(out, C.genre_class("genre_list", "_orig")).drop("_orig")


def genre_classes(playback: DataFrame, originals: DataFrame, as_of=jobs.DEFAULT_AS_OF) -> DataFrame:
    """Genre class of each (genre list, title) pair, with row counts."""
    pairs = _counts(playback, "genre_list", "title")
    return _classes(pairs, originals, as_of, "genre_class").select("genre_list", "title", "genre_class", "rows")


def originals_rerun_drift(
    playback: DataFrame, originals: DataFrame, as_of_a=jobs.DEFAULT_AS_OF, as_of_b="2025-05-20"
) -> DataFrame:
    """(genre list, title) pairs whose genre class differs between two run dates."""
    pairs = _counts(playback, "genre_list", "title")
    both = _classes(_classes(pairs, originals, as_of_a, "class_a"), originals, as_of_b, "class_b")
    return both.where(F.col("class_a") != F.col("class_b")).select("genre_list", "title", "class_a", "class_b", "rows")


def ad_length_buckets(playback: DataFrame) -> DataFrame:
    """Reporting bucket of each ad creative length, with row counts."""
    return _counts(playback, "promo_length").select(
        "promo_length", C.ad_length_bucket("promo_length").alias("ad_length_bucket"), "rows"
    )


def content_type_labels(src: Sources, start=jobs.DEFAULT_START, end=jobs.DEFAULT_END, as_of=jobs.DEFAULT_AS_OF) -> DataFrame:
    """Current and legacy content type of each (franchise, category, genre class)."""
    triples = _counts(jobs.classify_playback(src, start, end, as_of), "franchise", "category", "genre_class")
    return triples.select(
        "franchise",
        "category",
        "genre_class",
        C.content_type("franchise", "category", "genre_class").alias("content_type"),
        C.content_type("franchise", "category", "genre_class", legacy=True).alias("legacy_type"),
        "rows",
    )


def canonical_content_types(dashboard: DataFrame) -> DataFrame:
    """Current spelling of every stored content-type label, with row counts."""
    return _counts(dashboard, "content_type").select(
        "content_type", C.canonical_content_type("content_type").alias("canonical"), "rows"
    )


def duration_bands(lookup: DataFrame) -> DataFrame:
    """Text band of each slot length in the title lookup, with row counts."""
    return _counts(lookup, "set_duration").select(
        "set_duration", C.duration_band("set_duration").alias("band"), "rows"
    )


def report_weeks(playback: DataFrame) -> DataFrame:
    """Sunday-based week number of each reporting day, with row counts."""
    return _counts(playback, "event_date").select("event_date", C.report_week("event_date").alias("week"), "rows")


def title_case_categories(playback: DataFrame) -> DataFrame:
    """Title-cased display form of each raw primary genre, with row counts."""
    return _counts(playback, "category").select(
        "category", C.title_case("category").alias("category_display"), "rows"
    )
