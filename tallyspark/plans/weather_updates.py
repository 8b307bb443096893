"""Yearly mean temperatures that stay current while weather files arrive and corrected ones replace them.

Each delivery stores the count and exact sum of valid readings per file and year.  A file that is
delivered again replaces its own share, so no other file is read, and the means are sums over these
small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import weather as W
from tallyspark.sinks.changes import append_changes, change_records, merge_changes, read_current

# Deliveries after which their shares are merged into one set.
MERGE_AFTER = 50


def deliver_weather_files(lines: DataFrame, path: str) -> None:
    """Bring whole files (``source_file, line_no, line``) into the table at ``path``.

    Rows equal in file and line number are copies of one line.  A file without any valid reading
    counts for nothing from then on.
    """
    line = F.col("line")
    valid = W.is_valid(line)
    readings = lines.select(
        "source_file", "line_no", F.when(valid, W.year(line)).alias("year"), F.when(valid, W.temp_tenths(line, 93)).alias("tenths")
    ).dropDuplicates(["source_file", "line_no"])
    shares = readings.groupBy("source_file", "year").agg(F.count("tenths").alias("n"), F.sum("tenths").alias("total"))
    append_changes(shares, path)
    if len(change_records(lines.sparkSession, path)) > MERGE_AFTER:
        merge_changes(lines.sparkSession, path, ["source_file"])


def current_yearly_means(spark: SparkSession, path: str) -> DataFrame:
    """``year, n, mean`` over the valid readings of all files as they were last delivered."""
    shares = read_current(spark, path, ["source_file"]).where("n > 0")
    years = shares.groupBy("year").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return years.select("year", "n", (F.col("total") / 10.0 / F.col("n")).alias("mean"))
