"""Boundary and NULL cases of each classifier, plus randomized comparisons with
plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions import columns as C


def one_column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def apply(spark, values, kind, expr):
    df = one_column(spark, values, kind)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_device_class(spark):
    got = apply(spark, ["Ios Mobile", "Amazon Fire Tablet", "Android Mobile", "Www", "www", " Www", "Roku Player", None], "string", C.device_class)
    assert got == ["Mobile", "Mobile", "Mobile", "Web", "TV", "TV", "TV", "TV"]


def test_first_genre(spark):
    got = apply(spark, ["Drama ; Crime", ";Comedy", "Kids & Family", ";;", "", None, " Action,Drama"], "string", C.first_genre)
    assert got == ["drama ", "comedy", "kids ", None, None, None, " action"]


def test_trim_any_white_space(spark):
    got = apply(spark, ["\t a ", "   ", "a b", None, " x\n"], "string", C.trim_whitespace)
    assert got == ["a", "", "a b", None, "x"]


def test_title_case(spark):
    got = apply(spark, ["sci-fi TV/news", "MOVIES", "", None, "o'neil x", "a.b(c)d"], "string", C.title_case)
    assert got == ["Sci-Fi Tv/News", "Movies", "", None, "O'neil X", "A.B(C)D"]


def test_report_week(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2025, 4, 1)]
    assert apply(spark, days, "date", C.report_week) == [1, 53, 0, 0, 1, 13]


def test_genre_class(spark):
    rows = [
        ("Kids Sports", False, "Sports"),
        ("Premier Soccer League", False, "Sports"),
        ("League Premier", False, "Others"),
        ("WWE", True, "WWE"),
        (None, True, "Tv-original"),
        (None, False, "Others"),
        ("KIDS & Family", False, "Kids"),
        ("Drama", None, "Others"),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "g string, o boolean")
    got = [r[0] for r in df.select(C.genre_class("g", "o")).collect()]
    assert got == [r[2] for r in rows]


def test_ad_length_bucket(spark):
    values = [11.9, 12.0, 20.0, 20.5, 40.0, 41.0, 65.0, 66.0, 80.0, 81.0, 95.0, 96.0, 0.0, None, -3.0]
    want = ["<12S", "15S", "15S", "30S", "30S", "60S", "60S", "75S", "75S", "90S", "90S", ">95", "<12S", "", "<12S"]
    assert apply(spark, values, "double", C.ad_length_bucket) == want


@pytest.mark.parametrize("legacy", [False, True])
def test_content_type(spark, legacy):
    rows = [
        ("WWE", "Movies", "Kids", "TV-Wwe", "Tv-WWE"),
        (None, "Tv", "Sports", "TV-Sports", "Tv-Sports"),
        (None, "Sports", "Sports", "TV-Others", "Tv-Others"),
        (None, "Tv", "Kids", "TV-Kids", "Tv-Kids"),
        (None, "Movies", "Kids", "Movies-Kids", "Movies-kids"),
        (None, "Movies", "Tv-original", "TV-Originals", "Tv-originals"),
        (None, "Movies", "Sports", "Movies", "Movies"),
        (None, "Tv", "WWE", "TV-Others", "Tv-Others"),
        (None, None, None, "TV-Others", "Tv-Others"),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "f string, c string, g string")
    got = [r[0] for r in df.select(C.content_type("f", "c", "g", legacy=legacy)).collect()]
    assert got == [r[4] if legacy else r[3] for r in rows]


def test_content_type_sports_news_option(spark):
    df = spark.createDataFrame([(None, "Sports", "Sports"), (None, "News", "Kids")], "f string, c string, g string")
    expr = C.content_type("f", "c", "g", tv_categories=("tv", "sports", "news"))
    assert [r[0] for r in df.select(expr).collect()] == ["TV-Sports", "TV-Kids"]


def test_canonical_content_type(spark):
    got = apply(spark, ["Tv-WWE", "MOVIES", "Shorts", None, "", "tv-originals"], "string", C.canonical_content_type)
    assert got == ["TV-Wwe", "Movies", "shorts", None, "", "TV-Originals"]


def test_relabel_legacy(spark):
    got = apply(spark, ["Tv-originals", "tv-originals", "Movies", "", None, "Tv-WWE", "TV-Wwe"], "string", C.relabel_legacy)
    assert got == ["TV-Originals", "tv-originals", "Movies", "", None, "TV-Wwe", "TV-Wwe"]


def test_duration_band(spark):
    got = apply(spark, [20, 240, 30, 150, 50, None, -5], "bigint", C.duration_band)
    assert got == ["20-39", "240-269", "30", "150", "50", None, "-5"]


def test_per_hour_rate(spark):
    df = spark.createDataFrame([(3.0, 1.26), (1.0, 200.01), (3.0, 0.0), (None, 1.0), (2.0, None), (-5.0, 1.93)], "a double, h double")
    got = [r[0] for r in df.select(C.per_hour_rate("a", "h")).collect()]
    assert got == [2.38, 0.0, 0.0, 0.0, 0.0, -2.59]


def test_rounded_quotient_half_away_from_zero(spark):
    df = spark.createDataFrame([(3618,), (18,), (17,), (-30,), (-18,), (None,)], "s bigint")
    hours = [r[0] for r in df.select(C.rounded_quotient("s", 3600, 2)).collect()]
    minutes = [r[0] for r in df.select(C.rounded_quotient("s", 60, 0)).collect()]
    assert hours == [1.01, 0.01, 0.0, -0.01, -0.01, None]
    assert minutes == [60.0, 0.0, 0.0, -1.0, 0.0, None]


# ------------------------------------------------------------ randomized

BREAKS = set(' []{}()/|\\<>!?@"^#$&~_,.:;*%+-\t')


def python_title_case(s: str) -> str:
    out = []
    for i, ch in enumerate(s):
        out.append(ch.upper() if i == 0 or s[i - 1] in BREAKS else ch.lower())
    return "".join(out)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ -/.'9é\t&", max_size=12), min_size=1, max_size=20))
def test_title_case_matches_python(spark, values):
    assert apply(spark, values, "string", C.title_case) == [python_title_case(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2060, 12, 31)), min_size=1, max_size=30))
def test_report_week_matches_strftime(spark, days):
    assert apply(spark, days, "date", C.report_week) == [int(d.strftime("%U")) for d in days]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab ;,&\t", max_size=10)), min_size=1, max_size=20))
def test_first_genre_matches_python(spark, values):
    def first(v):
        if v is None:
            return None
        run = ""
        for ch in v:
            if ch in ";,&":
                if run:
                    break
            else:
                run += ch
        return run.lower() or None

    assert apply(spark, values, "string", C.first_genre) == [first(v) for v in values]


def test_date_and_hour_in_a_zone_ignore_the_session_zone(spark):
    instants = [  # around the change to winter time, a New York midnight and the epoch
        dt.datetime(2025, 11, 2, 5, 30), dt.datetime(2025, 11, 2, 6, 30), dt.datetime(2025, 4, 8, 3, 59, 59, 999999),
        dt.datetime(2025, 4, 8, 4), dt.datetime(1969, 12, 31, 23, 59),
    ]
    rows = spark.createDataFrame([(int((i - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)),) for i in instants], "us long")
    want = [i.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/New_York")) for i in instants]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            at = F.timestamp_micros("us")
            got = rows.select(C.date_in_zone(at).alias("d"), C.hour_in_zone(at).alias("h")).collect()
            assert [(r["d"], r["h"]) for r in got] == [(w.date(), w.hour) for w in want]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
