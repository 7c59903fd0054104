"""Column expressions that read the feed's text values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none raises on bad input, which becomes null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time, an optional fraction of up to six
# digits and a zone that is either 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

# A base-10 integer, optionally signed, with white space allowed around it.
INTEGER_TEXT_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"

# Bounds of the relational TIMESTAMP type, in microseconds since the epoch.
TIMESTAMP_MIN_MICROS = 1 * 1_000_000  # 1970-01-01 00:00:01 UTC
TIMESTAMP_MAX_MICROS = 2_147_483_647 * 1_000_000  # 2038-01-19 03:14:07 UTC
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
TEXT_MAX_BYTES = 65_535


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """Text read as a signed 64-bit integer; anything else, or overflow, is null."""
    digits = F.regexp_extract(_c(c).cast("string"), INTEGER_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint")).cast("bigint")


def parse_instant(c: Column | str) -> Column:
    """An ISO-8601 instant with 'Z' or an offset, as a UTC timestamp.

    Text in another layout, an impossible date or time, or an offset beyond
    +-18:00 gives null. The zone is part of the text, so the result does not
    depend on the session time zone.
    """
    s = _c(c)
    return F.when(s.rlike(ISO_INSTANT_PATTERN), s.try_cast("timestamp")).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / 86_400_000_000).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / 3_600_000_000) * 3_600_000_000)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative if reversed)."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 3_600_000_000.0


def iso_utc_text(ts: Column | str) -> Column:
    """A timestamp as ISO-8601 UTC text ending in 'Z'.

    Whole seconds print as ``yyyy-MM-ddTHH:mm:ssZ``; otherwise six fraction
    digits follow. Built from epoch arithmetic, so the session time zone plays
    no part.
    """
    t = _c(ts)
    micros = F.unix_micros(t)
    secs = F.floor(micros / 1_000_000)
    frac = (micros - secs * 1_000_000).cast("bigint")
    day = F.date_from_unix_date(F.floor(secs / 86_400).cast("int"))
    sod = (secs - F.floor(secs / 86_400) * 86_400).cast("bigint")
    clock = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )
    year = F.year(day)
    date_text = F.format_string("%04d-%02d-%02d", year, F.month(day), F.dayofmonth(day))
    fraction = F.when(frac == 0, F.lit("")).otherwise(F.format_string(".%06d", frac))
    return F.when(t.isNotNull(), F.concat(date_text, F.lit("T"), clock, fraction, F.lit("Z")))


def code_points(c: Column | str) -> Column:
    """Number of Unicode code points (surrogate pairs count once)."""
    return F.char_length(_c(c))


def utf8_bytes(c: Column | str) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_c(c))


def clean_state(c: Column | str) -> Column:
    """Issue state trimmed of white space and lower-cased, for comparisons."""
    return F.lower(F.regexp_replace(_c(c), r"^\s+|\s+\z", ""))
