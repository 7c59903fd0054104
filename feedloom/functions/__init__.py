"""Column-level helpers: parsing feed text and conforming nested values."""

from feedloom.functions.parse import (
    clean_state,
    code_points,
    hours_between,
    iso_utc_text,
    parse_instant,
    parse_long,
    utc_date,
    utc_hour_start,
    utf8_bytes,
)
from feedloom.functions.paths import conform_value, require_keys

__all__ = [
    "clean_state",
    "code_points",
    "conform_value",
    "hours_between",
    "iso_utc_text",
    "parse_instant",
    "parse_long",
    "require_keys",
    "utc_date",
    "utc_hour_start",
    "utf8_bytes",
]
