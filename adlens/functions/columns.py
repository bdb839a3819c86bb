"""Column expressions of the ad-load rules.

Every builder returns a native ``Column`` (no Python UDF), so the rules run
inside whole-stage code generation next to the scan that feeds them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_class(
    device_name: ColumnOrName,
    mobile: Sequence[str] = rules.MOBILE_DEVICES,
    web: Sequence[str] = rules.WEB_DEVICES,
) -> Column:
    """'Mobile', 'Web' or 'TV' by exact device name; NULL and unknown names are TV."""
    d = _col(device_name)
    return F.when(d.isin(*mobile), "Mobile").when(d.isin(*web), "Web").otherwise("TV")


def first_genre(genre_list: ColumnOrName) -> Column:
    """First run of characters other than ';', ',' and '&', lower-cased.

    Spaces inside and at the edges of the run are kept; the result is NULL
    when the list is NULL, empty or only separators.
    """
    return F.lower(F.regexp_substr(_col(genre_list), F.lit(rules.FIRST_GENRE_PATTERN)))


def trim_whitespace(c: ColumnOrName) -> Column:
    """Strip white space of any kind (tabs, no-break and other Unicode spaces) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


_WORD_START = "(?U)(?<=[\\s" + "".join("\\" + ch for ch in rules.TITLE_CASE_BREAKS) + "])"


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first character and each character after white space or a
    break character; lower-case every other character."""
    pieces = F.split(_col(c), _WORD_START, -1)
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(capitalised, "")


def category_key(category: ColumnOrName) -> Column:
    """Lower-cased title-cased category, the value the content-type rules compare.

    For ASCII text this is plain ``lower(category)``; the title-casing (a
    higher-order function outside code generation) runs only for other text.
    """
    c = _col(category)
    return F.when(c.rlike("^[\\x00-\\x7F]*$"), F.lower(c)).otherwise(F.lower(title_case(c)))


def report_week(date: ColumnOrName) -> Column:
    """Week of the year starting on Sunday, 0-53; days before the first Sunday are week 0."""
    d = _col(date)
    return ((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def genre_class(genre_list: ColumnOrName, is_original: ColumnOrName) -> Column:
    """Sports, Kids, WWE, recent original or Others, first rule wins; never NULL.

    ``is_original`` is a boolean column telling whether the lower-cased title is
    a recent original programme (see ``operators.enrich.flag_recent_originals``).
    """
    g = F.lower(_col(genre_list))
    sports = F.lit(False)
    for pattern in rules.GENRE_SPORTS_PATTERNS:
        sports = sports | g.like(pattern)
    return (
        F.when(sports, rules.GENRE_SPORTS)
        .when(g.like(rules.GENRE_KIDS_PATTERN), rules.GENRE_KIDS)
        .when(g.like(rules.GENRE_WWE_PATTERN), rules.GENRE_WWE)
        .when(F.coalesce(_col(is_original), F.lit(False)), rules.GENRE_ORIGINAL)
        .otherwise(rules.GENRE_OTHERS)
    )


def ad_length_bucket(promo_length: ColumnOrName) -> Column:
    """Reporting bucket of an ad creative length in seconds; NULL gives ''."""
    p = _col(promo_length)
    expr = F.when(p < 12, rules.AD_LENGTH_UNDER_12)
    for upper, label in rules.AD_LENGTH_BUCKETS:
        expr = expr.when(p <= upper, label)
    return expr.when(p > rules.AD_LENGTH_BUCKETS[-1][0], rules.AD_LENGTH_OVER_95).otherwise(
        rules.AD_LENGTH_UNKNOWN
    )


def content_type(
    franchise: ColumnOrName,
    category: ColumnOrName,
    genre_cls: ColumnOrName,
    legacy: bool = False,
    tv_categories: Iterable[str] = rules.TV_CATEGORIES,
    category_lowered: bool = False,
) -> Column:
    """Seven-way content type; the first matching rule wins and NULL never matches.

    ``category`` is compared lower-cased; pass ``category_key(raw)`` with
    ``category_lowered=True`` to skip a second lower-casing.
    """
    pick = 1 if legacy else 0
    labels = {k: v[pick] for k, v in rules.CONTENT_TYPES.items()}
    f = F.lower(_col(franchise))
    c = _col(category) if category_lowered else F.lower(_col(category))
    g = _col(genre_cls)
    is_tv = c.isin(*tuple(tv_categories))
    return (
        F.when(f == "wwe", labels["wwe"])
        .when(is_tv & (g == rules.GENRE_SPORTS), labels["tv_sports"])
        .when(is_tv & (g == rules.GENRE_KIDS), labels["tv_kids"])
        .when((c == "movies") & (g == rules.GENRE_KIDS), labels["movies_kids"])
        .when(g == rules.GENRE_ORIGINAL, labels["originals"])
        .when((c == "movies") & (g != rules.GENRE_KIDS), labels["movies"])
        .otherwise(labels["others"])
    )


def canonical_content_type(label: ColumnOrName) -> Column:
    """Current spelling of a content-type label in any letter case; other labels lower-cased."""
    low = F.lower(_col(label))
    expr = None
    for lowered, current in rules.CANONICAL_BY_LOWER.items():
        expr = (F.when(low == lowered, current) if expr is None else expr.when(low == lowered, current))
    return expr.otherwise(low)


def relabel_legacy(label: ColumnOrName) -> Column:
    """Exact, case-sensitive rewrite of the six legacy spellings; others pass through."""
    c = _col(label)
    expr = None
    for legacy, current in rules.LEGACY_TO_CURRENT.items():
        expr = F.when(c == legacy, current) if expr is None else expr.when(c == legacy, current)
    return expr.otherwise(c)


def duration_band(set_duration: ColumnOrName) -> Column:
    """Text band of an exact slot length; other values become their digits, NULL stays NULL."""
    d = _col(set_duration)
    expr = None
    for minutes, band in rules.DURATION_BANDS.items():
        expr = F.when(d == minutes, band) if expr is None else expr.when(d == minutes, band)
    return expr.otherwise(d.cast("string"))


def ad_seconds(with_ads: ColumnOrName = "seconds_with_ads", no_ads: ColumnOrName = "seconds_no_ads") -> Column:
    """Seconds of ads watched: with-ads minus no-ads seconds; NULL if either is NULL."""
    return _col(with_ads) - _col(no_ads)


def rounded_quotient(total: ColumnOrName, divisor: int, places: int) -> Column:
    """``total / divisor`` rounded half away from zero, as a double (NULL stays NULL)."""
    return F.round(_col(total) / F.lit(divisor), places).cast("double")


def per_hour_rate(numerator: ColumnOrName, hours: ColumnOrName) -> Column:
    """Rounded measure per rounded hour: exact quotient rounded to 9 places, then 2.

    Zero or NULL hours and a NULL numerator give 0.
    """
    num = _col(numerator).cast("decimal(20,2)")
    den = _col(hours).cast("decimal(20,2)")
    quotient = F.try_divide(num, den)
    return F.coalesce(F.round(F.round(quotient, 9), 2).cast("double"), F.lit(0.0))


def _wall_clock_micros(instant: ColumnOrName, zone: str) -> Column:
    """Microseconds from 1970-01-01 00:00 to what a clock in ``zone`` shows; the session time zone plays no part."""
    return F.unix_micros(F.from_utc_timestamp(_col(instant), zone))


def date_in_zone(instant: ColumnOrName, zone: str = rules.ORIGINALS_ZONE) -> Column:
    """The calendar date of an instant in a named time zone."""
    return F.date_from_unix_date(F.floor(_wall_clock_micros(instant, zone) / F.lit(86_400_000_000)).cast("int"))


def hour_in_zone(instant: ColumnOrName, zone: str = rules.ORIGINALS_ZONE) -> Column:
    """The clock hour (0 to 23) of an instant in a named time zone."""
    return F.pmod(F.floor(_wall_clock_micros(instant, zone) / F.lit(3_600_000_000)), F.lit(24))


def zone_midnight(date: ColumnOrName, zone: str = rules.ORIGINALS_ZONE) -> Column:
    """The instant at which a calendar day starts in a named time zone.

    Built with ``make_timestamp`` and an explicit zone, so the result does not
    depend on the session time zone.
    """
    d = _col(date)
    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(zone)
    )
