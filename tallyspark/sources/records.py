"""Delimited and CSV records, from files or from a column of raw record text.

Two readers give different answers on quoted data and both are needed:

* the *delimited* reader splits at every separator; quotes are ordinary characters, so a
  quoted title holding a comma spills into the next field;
* the *CSV* reader is quote-aware: a field starting with a double quote runs to its closing
  quote, a doubled quote stands for one quote, and separators and line breaks inside belong
  to the value.

Schemas are always declared.  A field that does not convert becomes null and the row
survives.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyspark.functions.parsing import decimal_or_null, integer_or_null

# Marker that never occurs in data: with it as null text, a quoted empty field reads as "".
_NO_NULL_MARKER = "\u0000\u0001"


def split_fields(c: Column, sep: str) -> Column:
    """Split at every occurrence of ``sep``, keeping empty fields (trailing ones too)."""
    return F.split(c, re.escape(sep), -1)


# One CSV field with the comma before it: a quoted field (doubled quotes inside; possessive, so
# long fields never backtrack) or a run of characters other than commas.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'


def csv_split(c: Column) -> Column:
    """Quote-aware split of one CSV record into its field texts, quotes removed.

    Unlike :func:`csv_fields` this keeps the difference between an empty field (``""``)
    and an absent one, so ``size`` gives the record's field count.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"') & (F.length(x) >= 2) & x.endswith('"'),
            F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def csv_fields(c: Column, n_fields: int, empty_as_null: bool = True) -> Column:
    """Quote-aware split of one CSV record into a struct ``_c0`` .. ``_c{n-1}`` of strings.

    Missing trailing fields are null and extra fields are ignored.  With ``empty_as_null``
    an empty unquoted field is null, otherwise it is the empty string.
    """
    if not empty_as_null:
        fields = csv_split(c)
        return F.struct(*[F.get(fields, F.lit(i)).alias(f"_c{i}") for i in range(n_fields)])
    ddl = ", ".join(f"_c{i} string" for i in range(n_fields))
    options = {
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }
    return F.from_csv(c, ddl, options)


def _convert(raw: Column, data_type: str) -> Column:
    """Raw field text to ``data_type`` (a type's simple string); unreadable text is null."""
    t = data_type.lower()
    if t in ("int", "bigint", "smallint", "tinyint"):
        return integer_or_null(raw, t)
    decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", t)
    if decimal:
        return decimal_or_null(raw, int(decimal.group(1)), int(decimal.group(2)))
    if t == "string":
        return raw
    return raw.try_cast(t)


def parse_delimited_records(
    df: DataFrame, column: str, schema: StructType, sep: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Typed rows from raw delimited text in ``column``; quotes are ordinary characters."""
    parts = split_fields(F.col(column), sep)
    cols = [F.col(k) for k in keep]
    for i, field in enumerate(schema.fields):
        cols.append(_convert(F.get(parts, i), field.dataType.simpleString()).alias(field.name))
    return df.select(*cols)


def parse_csv_records(
    df: DataFrame,
    column: str,
    schema: StructType,
    keep: Sequence[str] = (),
    empty_as_null: bool = True,
) -> DataFrame:
    """Typed rows from raw quote-aware CSV text in ``column`` (one record per row)."""
    rec = csv_fields(F.col(column), len(schema.fields), empty_as_null)
    cols = [F.col(k) for k in keep]
    for i, field in enumerate(schema.fields):
        cols.append(_convert(rec[f"_c{i}"], field.dataType.simpleString()).alias(field.name))
    return df.select(*cols)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = "\t",
    empty_as_null: bool = True, null_text: str | None = None,
) -> DataFrame:
    """Typed scan of separator-split text files; no quoting, bad fields become null.
    With ``empty_as_null=False`` an empty field reads as the empty string, and only a field
    that equals ``null_text`` is null."""
    if empty_as_null:
        return spark.read.schema(schema).options(sep=sep, quote="", mode="PERMISSIVE").csv(path)
    rows = parse_delimited_records(spark.read.option("lineSep", "\n").text(path), "value", schema, sep)
    if null_text is None:
        return rows
    return rows.select(*[F.nullif(F.col(f.name), F.lit(null_text)).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in schema.fields])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Quote-aware CSV scan.  ``multiline`` allows line breaks inside quoted fields but makes
    each file a single split, so it is opt-in."""
    return (
        spark.read.schema(schema)
        .options(
            header=str(header).lower(),
            multiLine=str(multiline).lower(),
            quote='"',
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            mode="PERMISSIVE",
            nullValue=_NO_NULL_MARKER,
        )
        .csv(path)
    )
