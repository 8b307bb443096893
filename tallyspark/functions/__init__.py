"""Column expressions shared by the jobs: tokenizers, strict parsers and fixed-width fields."""

from tallyspark.functions.tokens import (
    characters,
    delimited_tokens,
    first_field,
    nonword_tokens,
    whitespace_tokens,
)
from tallyspark.functions.parsing import (
    contains_all,
    decimal_or_null,
    integer_or_null,
    is_integer_text,
    matches_whole,
    starts_with_any,
)

__all__ = [
    "characters",
    "contains_all",
    "decimal_or_null",
    "delimited_tokens",
    "first_field",
    "integer_or_null",
    "is_integer_text",
    "matches_whole",
    "nonword_tokens",
    "starts_with_any",
    "whitespace_tokens",
]
