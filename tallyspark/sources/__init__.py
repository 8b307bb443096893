"""Readers: table folders, text lines, delimited and CSV records, Avro, JDBC and catalog tables."""

from tallyspark.sources.tables import read_table
from tallyspark.sources.lines import read_lines
from tallyspark.sources.records import (
    csv_fields,
    parse_csv_records,
    parse_delimited_records,
    read_csv,
    read_delimited,
    split_fields,
)

__all__ = [
    "csv_fields",
    "parse_csv_records",
    "parse_delimited_records",
    "read_csv",
    "read_delimited",
    "read_lines",
    "read_table",
    "split_fields",
]
