"""The labelling rules in plain Python, for the SQL statements that the reports are compared with."""

from __future__ import annotations

import duckdb

MOBILE = {"Ios Mobile", "Amazon Fire Tablet", "Android Mobile"}
# Current and legacy spelling of each content type.
SPELLINGS = {
    "wwe": ("TV-Wwe", "Tv-WWE"), "sports": ("TV-Sports", "Tv-Sports"), "kids": ("TV-Kids", "Tv-Kids"),
    "kids movies": ("Movies-Kids", "Movies-kids"), "originals": ("TV-Originals", "Tv-originals"),
    "movies": ("Movies", "Movies"), "others": ("TV-Others", "Tv-Others"),
}
BANDS = {20: "20-39", 40: "40-59", 60: "60-89", 90: "90-119", 120: "120-149", 210: "210-239", 240: "240-269"}
# Longest creative, in seconds, of each bucket; 12 seconds open the second.
BUCKETS = {20: "15S", 40: "30S", 65: "60S", 80: "75S", 95: "90S"}


def device_class(device: str | None) -> str:
    return "Mobile" if device in MOBILE else "Web" if device == "Www" else "TV"


def genre_class(genres: str | None, original: bool | None) -> str:
    text = (genres or "").lower()
    league = "league" in text.partition("premier")[2]
    found = {"Sports": "sport" in text or league, "Kids": "kids" in text, "WWE": "wwe" in text, "Tv-original": bool(original)}
    return next((name for name, holds in found.items() if holds), "Others")


def ad_length_bucket(seconds: float | None) -> str:
    if seconds is None:
        return ""
    return "<12S" if seconds < 12 else next((name for most, name in BUCKETS.items() if seconds <= most), ">95")


def content_type(franchise: str | None, category: str | None, genre: str | None, spelling: str, tv_categories: str) -> str:
    category, tv = (category or "").lower(), tv_categories.split(",")
    if (franchise or "").lower() == "wwe":
        kind = "wwe"
    elif category in tv and genre in ("Sports", "Kids"):
        kind = genre.lower()
    elif category == "movies" and genre == "Kids":
        kind = "kids movies"
    elif genre == "Tv-original":
        kind = "originals"
    else:
        kind = "movies" if category == "movies" else "others"
    return SPELLINGS[kind][spelling == "legacy"]


def canonical_type(label: str | None) -> str | None:
    current = {new.lower(): new for new, _ in SPELLINGS.values()}
    return None if label is None else current.get(label.lower(), label.lower())


def current_spelling(label: str | None) -> str | None:
    return {old: new for new, old in SPELLINGS.values()}.get(label, label)


def duration_band(minutes: int | None) -> str | None:
    return None if minutes is None else BANDS.get(minutes, str(minutes))


SIGNATURES = {
    device_class: ["VARCHAR"], genre_class: ["VARCHAR", "BOOLEAN"], ad_length_bucket: ["DOUBLE"],
    content_type: ["VARCHAR"] * 5, canonical_type: ["VARCHAR"], current_spelling: ["VARCHAR"], duration_band: ["BIGINT"],
}


def register(con: duckdb.DuckDBPyConnection) -> None:
    """Make the rules callable from SQL under the names ``rule_<name>``."""
    for rule, kinds in SIGNATURES.items():
        con.create_function(f"rule_{rule.__name__}", rule, kinds, "VARCHAR", null_handling="special")
