"""Column expressions for fixed-width weather observations.

Positions are 1-based characters of the line, as ``substring`` takes them:

* station: chars 5-10 and 11-15, joined with ``-``
* observation time ``yyyyMMddHHmm``: chars 16-27; year: chars 16-19
* air temperature in tenths of a degree: sign at 88, four digits at 89-92 (``9999`` = missing)
* quality code: char 93 (valid codes 0, 1, 4, 5, 9)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.parsing import integer_or_null

# Quality codes of a trustworthy reading, and the digits that mark a missing temperature.
VALID_QUALITY = ("0", "1", "4", "5", "9")
MISSING_DIGITS = "9999"


def fixed_field(line: Column, start: int, end: int) -> Column:
    """Characters ``start`` .. ``end`` (1-based, inclusive); shorter when the line is short."""
    return F.substring(line, start, end - start + 1)


def station_id(line: Column) -> Column:
    return F.concat(fixed_field(line, 5, 10), F.lit("-"), fixed_field(line, 11, 15))


def place_text(line: Column) -> Column:
    """Chars 29-41, latitude and longitude in signed thousandths of a degree; null if they are no place
    on earth (``+99999+999999`` means unknown)."""
    text = fixed_field(line, 29, 41)
    known = text.rlike(r"^[+-][0-9]{5}[+-][0-9]{6}\z") & (F.abs(latitude(text)) <= 90) & (F.abs(longitude(text)) <= 180)
    return F.when(known, text)


def latitude(place: Column) -> Column:
    """Degrees north of a `place_text`."""
    return F.substring(place, 1, 6).try_cast("int") / 1000.0


def longitude(place: Column) -> Column:
    """Degrees east of a `place_text`."""
    return F.substring(place, 7, 7).try_cast("int") / 1000.0


def year_text(line: Column) -> Column:
    return fixed_field(line, 16, 19)


def year(line: Column) -> Column:
    """Chars 16-19 when they are four digits, else null."""
    text = year_text(line)
    return F.when(text.rlike(r"^[0-9]{4}\z"), text.cast("int"))


def observed_text(line: Column) -> Column:
    return fixed_field(line, 16, 27)


def observation_time(line: Column) -> Column:
    """Chars 16-27 read as ``yyyyMMddHHmm``; null for short lines and impossible times.

    Built from its parts as a ``timestamp_ntz``, so the result does not depend on the
    session time zone; impossible dates and times give null.
    """
    text = observed_text(line)

    def part(start: int, length: int):
        return F.substring(text, start, length).cast("int")

    parsed = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0)
    )
    return F.when(text.rlike(r"^[0-9]{12}\z"), parsed)


def temp_tenths(line: Column, min_length: int = 92) -> Column:
    """Chars 88-92 as an integer with an optional sign (``00311`` reads as 311); null when
    not an integer or when the line is shorter than ``min_length``."""
    return F.when(F.length(line) >= min_length, integer_or_null(fixed_field(line, 88, 92)))


def quality(line: Column) -> Column:
    return F.when(F.length(line) >= 93, fixed_field(line, 93, 93))


def is_missing(line: Column) -> Column:
    return F.coalesce(fixed_field(line, 89, 92) == MISSING_DIGITS, F.lit(False))


def is_malformed(line: Column) -> Column:
    """Short line, no explicit sign, non-digit temperature, or no year."""
    bad = (
        (F.length(line) < 93)
        | ~fixed_field(line, 88, 88).isin("+", "-")
        | ~fixed_field(line, 89, 92).rlike(r"^[0-9]{4}\z")
        | year(line).isNull()
    )
    return F.coalesce(bad, F.lit(True))


def is_valid(line: Column, drop_missing: bool = True) -> Column:
    """Well-formed, of a trustworthy quality code and, with ``drop_missing``, not the
    ``9999`` sentinel.  ``drop_missing=False`` lets sentinel readings through as 999.9
    degrees, as a filter that compares the scaled value against 9999 would."""
    ok = ~is_malformed(line) & quality(line).isin(*VALID_QUALITY)
    return ok & ~is_missing(line) if drop_missing else ok
