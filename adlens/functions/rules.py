"""Business rules of the ad-load reports, kept as plain data.

The values are those the published dashboards were built with; jobs take them
as defaults and callers may pass other lists.
"""

from __future__ import annotations

# Device names reported as mobile and as web; every other name, in any
# spelling or NULL, is a TV device.  Matching is exact and case-sensitive.
MOBILE_DEVICES = ("Ios Mobile", "Amazon Fire Tablet", "Android Mobile")
WEB_DEVICES = ("Www",)

# Separators of the secondary-genre list; the first genre is the first run of
# other characters.
FIRST_GENRE_PATTERN = "[^;,&]+"

# Characters after which title case starts a new word (besides white space).
TITLE_CASE_BREAKS = '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'

# Genre classes, tested in this order on the lower-cased genre list.
GENRE_SPORTS_PATTERNS = ("%sport%", "%premier%league%")
GENRE_KIDS_PATTERN = "%kids%"
GENRE_WWE_PATTERN = "%wwe%"
GENRE_SPORTS = "Sports"
GENRE_KIDS = "Kids"
GENRE_WWE = "WWE"
GENRE_ORIGINAL = "Tv-original"
GENRE_OTHERS = "Others"

# Look-back of the "recent original" rule: programmes listed from as_of minus
# 5 days to as_of minus 1 day count as originals.
ORIGINALS_FIRST_DAY_BACK = 5
ORIGINALS_LAST_DAY_BACK = 1
ORIGINALS_ZONE = "America/New_York"

# Ad creative length buckets: (inclusive upper bound in seconds, label); a
# length under 12 seconds is "<12S", above 95 is ">95", NULL is "".
AD_LENGTH_UNDER_12 = "<12S"
AD_LENGTH_BUCKETS = ((20, "15S"), (40, "30S"), (65, "60S"), (80, "75S"), (95, "90S"))
AD_LENGTH_OVER_95 = ">95"
AD_LENGTH_UNKNOWN = ""

# Primary categories that count as TV for the sports and kids rules.  The
# dashboards match the lower-cased category against this list, so "sports"
# and "news" categories are not TV unless a caller adds them.
TV_CATEGORIES = ("tv",)
TV_SPORTS_NEWS_CATEGORIES = ("tv", "sports", "news")

# Content-type labels in rule order: current spelling and legacy spelling.
CONTENT_TYPES = {
    "wwe": ("TV-Wwe", "Tv-WWE"),
    "tv_sports": ("TV-Sports", "Tv-Sports"),
    "tv_kids": ("TV-Kids", "Tv-Kids"),
    "movies_kids": ("Movies-Kids", "Movies-kids"),
    "originals": ("TV-Originals", "Tv-originals"),
    "movies": ("Movies", "Movies"),
    "others": ("TV-Others", "Tv-Others"),
}
CURRENT_LABELS = tuple(v[0] for v in CONTENT_TYPES.values())
LEGACY_LABELS = tuple(v[1] for v in CONTENT_TYPES.values() if v[1] != v[0])

# Exact rewrites of the six legacy spellings to the current ones.
LEGACY_TO_CURRENT = {legacy: current for current, legacy in CONTENT_TYPES.values() if legacy != current}

# Current spelling of each label, keyed by its lower-cased form.
CANONICAL_BY_LOWER = {current.lower(): current for current in CURRENT_LABELS}

# Slot-length bands of the dashboard: only these exact minute values become
# ranges; any other value is written as its digits.
DURATION_BANDS = {
    20: "20-39",
    40: "40-59",
    60: "60-89",
    90: "90-119",
    120: "120-149",
    210: "210-239",
    240: "240-269",
}

# The known wrong slot length in the title lookup and its correction.
WRONG_DURATION = 50
CORRECT_DURATION = 40

# Tier kept by the Premium reports (exact, case-sensitive match).
PREMIUM = "Premium"
