"""Date parsing without Python: RFC 2822 feed dates and ISO 8601 message dates.

Both keep the publisher's wall-clock time and drop any zone without
converting, which is what a zone-less timestamp column stores.  Spark's
datetime patterns cannot express an optional weekday, so the parts are
pulled out by regular expression and assembled with
``try_make_timestamp_ntz``; impossible dates such as 31 February give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and abbreviations, as accepted in RFC 2822 dates.
MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10,
    "november": 11, "december": 12,
}

# [weekday,] day month year HH:MM[:SS] [zone]; the zone is numeric, GMT, UT,
# UTC or a North American abbreviation, and is dropped.
RFC2822_PATTERN = (
    r"^\s*(?:(?i:mon|tue|wed|thu|fri|sat|sun)[a-zA-Z]*\s*,\s*|(?i:mon|tue|wed|thu|fri|sat|sun)\s+)?"
    r"(\d{1,2})\s+([A-Za-z]+)\s+(\d{4}|\d{2})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?"
    r"(?:\s+(?:[+-]\d{4}|(?i:GMT|UTC|UT|[AECMP][SD]T)))?\s*\z"
)

# YYYY-MM-DD, 'T' or space, HH:MM[:SS[.fraction]], optional Z or +-HH:MM.
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(?:Z|[+-]\d{2}:\d{2})?\z"
)


def _month_number(name: Column) -> Column:
    pairs = []
    for k, v in MONTHS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), F.lower(name))


def _part(parts: Column, i: int) -> Column:
    piece = F.element_at(parts, i)
    return F.when(piece != "", piece.try_cast("int"))


def _assemble(year, month, day, hour, minute, seconds) -> Column:
    # A seconds value of 60 would roll into the next minute; reject it instead.
    ok = (hour < 24) & (minute < 60) & (seconds < 60)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))


def rfc2822_parts(text: Column) -> Column:
    """``[day, month name, year, hour, minute, second]`` of a readable date, else NULL.

    Materialise this as a column before calling ``rfc2822_from_parts`` so the
    regular expressions run once per row.
    """
    canonical = F.regexp_replace(text, RFC2822_PATTERN, "$1 $2 $3 $4 $5 $6")
    return F.when(F.coalesce(text, F.lit("")).rlike(RFC2822_PATTERN), F.split(canonical, " "))


def rfc2822_from_parts(parts: Column) -> Column:
    year_text = F.element_at(parts, 3)
    raw_year = _part(parts, 3)
    year = (F.when(F.length(year_text) == 2,
                   F.when(raw_year < 69, raw_year + 2000).otherwise(raw_year + 1900))
            .otherwise(raw_year))
    seconds = F.coalesce(_part(parts, 6), F.lit(0)).cast("decimal(8,6)")
    month = _month_number(F.element_at(parts, 2))
    return F.when(parts.isNotNull(),
                  _assemble(year, month, _part(parts, 1), _part(parts, 4), _part(parts, 5), seconds))


def parse_rfc2822(text: Column) -> Column:
    """Wall-clock timestamp of an RFC 2822 date text, NULL when unreadable."""
    return rfc2822_from_parts(rfc2822_parts(text))


def iso_parts(text: Column) -> Column:
    """``[Y, M, D, h, m, s, fraction]`` of an ISO date text, else NULL (see ``rfc2822_parts``)."""
    canonical = F.regexp_replace(text, ISO_PATTERN, "$1 $2 $3 $4 $5 $6 $7")
    return F.when(F.coalesce(text, F.lit("")).rlike(ISO_PATTERN), F.split(canonical, " "))


def iso_from_parts(parts: Column) -> Column:
    fraction = F.rpad(F.substring(F.element_at(parts, 7), 1, 6), 6, "0")
    seconds = (F.coalesce(_part(parts, 6), F.lit(0)).cast("decimal(8,6)")
               + F.concat(F.lit("0."), fraction).cast("decimal(8,6)"))
    return F.when(parts.isNotNull(),
                  _assemble(_part(parts, 1), _part(parts, 2), _part(parts, 3), _part(parts, 4), _part(parts, 5),
                            seconds.cast("decimal(8,6)")))


def parse_iso(text: Column) -> Column:
    """Wall-clock timestamp of an ISO 8601 text with optional offset, NULL otherwise."""
    return iso_from_parts(iso_parts(text))


def iso_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text of a wall-clock timestamp, with the fraction only when non-zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), None).when(frac == "000000", base).otherwise(
        F.concat(base, F.lit("."), F.regexp_replace(frac, "0+$", "")))
