"""Tokenizers with the splitting rules of ``String.split`` on the JVM.

A JVM ``split(regex)`` keeps a leading empty token when the string starts with a separator,
drops all trailing empty tokens, returns ``[""]`` for an empty string and ``[]`` for a string
made only of separators.  Spark's ``split`` keeps trailing empty tokens, so the trailing
separators are removed first and the two special cases are handled explicitly.  The rules
apply per line, so multi-line text must be split into lines before tokenizing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as the JVM regex class \s defines it: space, tab, LF, VT, FF, CR.
WHITESPACE = r"[ \t\n\x0B\f\r]"
# A single character that is not an ASCII letter, digit or underscore.  Java matches [^A-Za-z0-9_] too, but
# slows down with each core that does so at the same time.
NON_WORD = r"\W"
# All up to the last ASCII letter, digit or underscore, looked for from the end; no match if there is none.
UP_TO_LAST_WORD = r"(?s)\A.*\w"


def _jvm_split(c: Column, trimmed: Column, separator: str) -> Column:
    """``c.split(separator)`` with JVM semantics; ``trimmed`` is ``c`` without trailing separators."""
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, separator))
    )


def whitespace_tokens(c: Column) -> Column:
    """Split at runs of ASCII whitespace; punctuation stays attached to the words."""
    # Trimming a fixed set of characters looks at the end of a line only, a pattern at all its spaces.
    return _jvm_split(c, F.rtrim(c, F.lit(" \t\n\x0B\f\r")), WHITESPACE + "+")


def nonword_tokens(c: Column) -> Column:
    """Split at every single non-word character, so adjacent separators give empty tokens."""
    return _jvm_split(c, F.regexp_extract(c, UP_TO_LAST_WORD, 0), NON_WORD)


def delimited_tokens(c: Column, delimiters: Iterable[str] = ("\t", "|", "'", " ")) -> Column:
    """Maximal runs of characters outside the delimiter set; never yields empty tokens."""
    charset = "".join(_class_char(d) for d in delimiters)
    return F.regexp_extract_all(c, F.lit(f"[^{charset}]+"), 0)


def _class_char(ch: str) -> str:
    if ch == "\t":
        return r"\t"
    return "\\" + ch if ch in "\\]^-[" else ch


def characters(c: Column) -> Column:
    """One element per character; the empty string gives one empty element."""
    return F.split(c, "")


def first_field(c: Column, sep: str) -> Column:
    """Text before the first ``sep``, or the whole value when ``sep`` does not occur."""
    return F.substring_index(c, sep, 1)
