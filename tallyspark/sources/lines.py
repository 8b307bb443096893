"""Plain text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, whole_text: bool = False) -> DataFrame:
    """Scan a file or folder of text files as a ``line`` column (one row per line).

    Splittable: large files are read in parallel byte ranges.
    """
    return spark.read.text(path, wholetext=whole_text).withColumnRenamed("value", "line")
