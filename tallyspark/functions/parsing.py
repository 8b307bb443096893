"""Strict scalar parsing and predicates.

Spark's casts trim spaces and accept forms such as ``1e3`` for decimals, and in ANSI mode a
failed cast raises.  Raw text fields are therefore checked against an explicit pattern first
and converted with ``try_cast``, so unreadable text becomes null and never fails a job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal with an optional sign and at most two fractional digits.
DECIMAL2_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def is_integer_text(c: Column) -> Column:
    """True when the text is an optionally signed run of ASCII digits."""
    return F.coalesce(c.rlike(INTEGER_TEXT), F.lit(False))


def integer_or_null(c: Column, type_name: str = "int") -> Column:
    """Parse an optionally signed integer; anything else, or an overflow, gives null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def decimal_or_null(c: Column, precision: int = 12, scale: int = 2) -> Column:
    """Parse a plain decimal with at most ``scale`` fractional digits, else null."""
    pattern = r"^[+-]?[0-9]+(\.[0-9]{1," + str(scale) + r"})?\z"
    return F.when(c.rlike(pattern), c.try_cast(f"decimal({precision},{scale})"))


def matches_whole(c: Column, regex: str) -> Column:
    """Whole-string regular-expression match (a bare ``rlike`` finds substrings)."""
    return c.rlike(r"\A(?:" + regex + r")\z")


def starts_with_any(c: Column, prefixes: Iterable[str]) -> Column:
    """True when the value starts with one of the prefixes, compared exactly."""
    result = F.lit(False)
    for prefix in prefixes:
        result = result | c.startswith(prefix)
    return F.coalesce(result, F.lit(False))


def contains_all(c: Column, terms: Iterable[str]) -> Column:
    """True when every term occurs as a case-sensitive substring."""
    result = F.lit(True)
    for term in terms:
        result = result & c.contains(term)
    return F.coalesce(result, F.lit(False))


def scaled_number(c: Column, scale: float = 10.0) -> Column:
    """An optionally signed integer divided by ``scale`` (tenths to units by default)."""
    return integer_or_null(c) / F.lit(float(scale))
