"""Fixed values that define the meaning of the relations."""

from __future__ import annotations

# Local time of the forecast service: UTC+8 all year (no daylight saving).
LOCAL_UTC_OFFSET_HOURS = 8

# Condition categories: case-insensitive substring rules, first match wins.
# Keyword, category -- in rule order; anything else (null, empty) is OTHER.
CONDITION_RULES: tuple[tuple[str, str], ...] = (
    ("ribut petir", "Thunderstorms"),
    ("tiada hujan", "No rain"),
    ("hujan", "Rain"),
    ("berangin", "Windy"),
    ("mendung", "Cloudy"),
)
OTHER_CATEGORY = "Other"
CATEGORIES: tuple[str, ...] = tuple(c for _, c in CONDITION_RULES) + (OTHER_CATEGORY,)
WET_CATEGORIES: tuple[str, ...] = ("Rain", "Thunderstorms")

# Lead times the accuracy relation is expected to hold.
ACCEPTED_LEADS: tuple[int, ...] = (1, 2, 3, 4, 5, 6)

# Allowed part-of-day values of summary_when, compared exactly.
SUMMARY_WHEN_VALUES: tuple[str, ...] = ("Pagi", "Petang", "Malam", "Tiada", "Sepanjang hari")

# Plausible temperature bounds (inclusive), degrees Celsius.
MAX_TEMP_BOUNDS = (15, 45)
MIN_TEMP_BOUNDS = (10, 35)

# A day counts as hot at or above this maximum temperature.
HOT_DAY_MAX_TEMP = 35
