"""Repair of dirty date and time text, as built-in column expressions.

Source systems deliver dates as text in several shapes: ``2024-01-05``, ``05.01.2024``, unpadded
``2024-1-5``, a time after a space or a ``T``, fractions, zone suffixes, surrounding tabs and
newlines, and MySQL's ``0000-00-00`` zero date. The rules here decide which of those are dates:

* the text is stripped of surrounding white space and inner runs of white space read as one space;
  NULL or blank is NULL, and a ``0000-00-00`` prefix is NULL;
* a *date* is the first 10 characters as ``y-m-d`` or ``d.m.y``;
* a *timestamp* is the first 26 characters as ``y-m-d H:M:S`` with a space or ``T`` and an
  optional fraction of up to six digits (anything after 26 characters, such as further digits
  or a zone suffix, is cut off);
* numbers may be unpadded but not longer than two digits (four for the year), only real calendar
  values count, and year 0 does not exist.

Every parser is a ``try_to_timestamp``, so no value ever fails a job unless a strict check asks
for it. All of it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date shapes read from the first 10 characters.
DATE_FORMATS: tuple[str, ...] = ("yyyy-M-d", "d.M.yyyy")
# Date-and-time shapes read from the first 26 characters: space or 'T', optional fraction.
TIMESTAMP_FORMATS: tuple[str, ...] = ("yyyy-M-d H:m:s[.SSSSSS]", "yyyy-M-d'T'H:m:s[.SSSSSS]")
# Date-and-time shapes with a space only (used by the bad-date report for date columns).
SPACE_TIMESTAMP_FORMATS: tuple[str, ...] = ("yyyy-M-d H:m:s[.SSSSSS]",)
# The strict date shape and the zero-date spellings.
STRICT_DATE_FORMAT = "yyyy-M-d"
ZERO_DATE_PREFIX = "0000-00-00"
ZERO_DATE_STRINGS: tuple[str, ...] = ("0000-00-00", "0000-00-00 00:00:00", "0000-00-00 00:00:00.000000")

# White space as Python's str.split() knows it: Unicode white space plus the separators 1C-1F.
_WS = r"(?U)[\s\x{1c}-\x{1f}]"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (tabs, newlines and Unicode spaces included)."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Read every inner run of white space as one space."""
    return F.regexp_replace(c, f"{_WS}+", " ")


def clean_text(c: Column) -> Column:
    """Stripped, collapsed text; NULL for NULL, blank or a zero-date prefix."""
    s = collapse_ws(strip_ws(c.cast("string")))
    return F.when((s == "") | s.startswith(ZERO_DATE_PREFIX), F.lit(None).cast("string")).otherwise(s)


def _real(ts: Column) -> Column:
    """Drop parses that land in year 0, which the calendar does not have."""
    return F.when(F.year(ts) >= 1, ts)


def _shape(fmt: str) -> str:
    """Regular expression of the texts that ``fmt`` stands for; the parser alone also takes ``001`` for a month."""
    digits = {"yyyy": r"\d{4}", "[.SSSSSS]": r"(\.\d{1,6})?", "'T'": "T", ".": r"\."}
    return "^" + re.sub(r"\[.*]|'T'|yyyy|[MdHms.]", lambda part: digits.get(part[0], r"\d{1,2}"), fmt) + "$"


def _parse(text: Column, fmt: str) -> Column:
    return F.when(text.rlike(_shape(fmt)), _real(F.try_to_timestamp(text, F.lit(fmt))))


def _parse_any(text: Column, formats: tuple[str, ...]) -> Column:
    return F.coalesce(*[_parse(text, fmt) for fmt in formats])


def _first(text: Column, n: int) -> Column:
    return F.substring(text, 1, n)


def parse_date_prefix(text: Column) -> Column:
    """Timestamp at midnight of the first 10 characters as ``y-m-d`` or ``d.m.y``."""
    return _parse_any(_first(text, 10), DATE_FORMATS)


def parse_timestamp_prefix(text: Column) -> Column:
    """The first 26 characters as a date and time (space or ``T``, optional fraction)."""
    return _parse_any(_first(text, 26), TIMESTAMP_FORMATS)


def repair_date(c: Column) -> Column:
    """Dirty text to ``DATE``: a date prefix first, then a timestamp prefix, else NULL."""
    s = clean_text(c)
    return F.coalesce(parse_date_prefix(s), parse_timestamp_prefix(s)).cast("date")


def repair_timestamp(c: Column, date_fallback: bool = True) -> Column:
    """Dirty text to ``TIMESTAMP``: a timestamp prefix, then (optionally) a date at midnight.

    Without the fallback, date-only text is NULL.
    """
    s = clean_text(c)
    if date_fallback:
        return F.coalesce(parse_timestamp_prefix(s), parse_date_prefix(s))
    return parse_timestamp_prefix(s)


def to_whole_seconds(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, the wall clock read as UTC."""
    return F.unix_seconds(to_whole_seconds(ts))


def in_zone(ts: Column, zone: str) -> Column:
    """The wall-clock time of a UTC instant in ``zone`` (time-zone database rules)."""
    return F.from_utc_timestamp(ts, zone)


# ---------------------------------------------------------------- strict validation

def strict_date(c: Column) -> tuple[Column, Column]:
    """``(value, is_bad)`` for text that must be exactly ``y-m-d``; blank is a valid NULL."""
    s = collapse_ws(strip_ws(c.cast("string")))
    blank = c.isNull() | (s == "")
    parsed = _parse(s, STRICT_DATE_FORMAT).cast("date")
    return (F.when(~blank, parsed), ~blank & parsed.isNull())


def strict_timestamp(c: Column) -> tuple[Column, Column]:
    """``(value, is_bad)`` for text that must be exactly a date and time, at most 6 fraction
    digits and no zone; blank is a valid NULL."""
    s = collapse_ws(strip_ws(c.cast("string")))
    blank = c.isNull() | (s == "")
    parsed = _parse_any(s, TIMESTAMP_FORMATS)
    return (F.when(~blank, parsed), ~blank & parsed.isNull())


# ---------------------------------------------------------------- bad-date classification

def classify_temporal_text(c: Column, kind: str) -> Column:
    """``'zero'``, ``'parse_fail'``, ``'ok'`` or NULL (NULL or blank) for one text value.

    ``kind`` is ``'date'`` or ``'timestamp'``. The text is only stripped; the first 10 or 26
    characters are cut from it and inner white-space runs then read as one space.
    Date columns accept a date prefix or a space-separated date and time; a zero date is one of
    the three exact spellings. Timestamp columns accept only a date and time (space or ``T``);
    any zero-date prefix is zero.
    """
    s = strip_ws(c.cast("string"))
    if kind == "date":
        zero = s.isin(*ZERO_DATE_STRINGS)
        ok = F.coalesce(
            _parse_any(collapse_ws(_first(s, 10)), DATE_FORMATS),
            _parse_any(collapse_ws(_first(s, 26)), SPACE_TIMESTAMP_FORMATS),
        ).isNotNull()
    elif kind == "timestamp":
        zero = s.isin(*ZERO_DATE_STRINGS) | s.startswith(ZERO_DATE_PREFIX)
        ok = _parse_any(collapse_ws(_first(s, 26)), TIMESTAMP_FORMATS).isNotNull()
    else:
        raise ValueError(f"kind must be 'date' or 'timestamp', not {kind!r}")
    return (F.when(c.isNull() | (s == ""), F.lit(None).cast("string"))
            .when(zero, F.lit("zero"))
            .when(ok, F.lit("ok"))
            .otherwise(F.lit("parse_fail")))
