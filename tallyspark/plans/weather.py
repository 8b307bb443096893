"""Fixed-width weather observations (``weather_records``: source_file, line_no, line).

Lines stay raw until a job parses them, because each job has its own acceptance rule:

* the yearly means use every line that parses (at least 92 characters, a year, an integer
  temperature) without checking quality or the ``9999`` sentinel;
* the reading jobs use *valid* readings: at least 93 characters, an explicit sign, four
  digits other than ``9999`` and a quality code of 0, 1, 4, 5 or 9.

Means are computed from exact 64-bit sums of integer tenths and divided once at the end,
so results do not depend on partitioning.  A station holding a large share of all rows only
costs one partial-aggregate row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import weather as W
from tallyspark.operators.relational import rank_within, scaled_mean_by
from tallyspark.session import fresh_path
from tallyspark.sinks.files import read_back_pairs, write_delimited, write_range_partitioned
from tallyspark.sources.avro import (
    read_avro,
    record_schema,
    sort_by_avro_schema,
    write_avro,
    write_avro_pairs,
)
from tallyspark.sources.tables import read_table


def _records(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "weather_records", list(columns) or None)


def parse_weather(records: DataFrame) -> DataFrame:
    """Typed readings with validity flags, one row per line (repeats kept)."""
    line = F.col("line")
    return records.select(
        "source_file",
        "line_no",
        W.station_id(line).alias("station_id"),
        W.observation_time(line).alias("observed_at"),
        W.year(line).alias("year"),
        W.temp_tenths(line).alias("temp_tenths"),
        (W.temp_tenths(line) / 10.0).alias("temperature"),
        W.quality(line).alias("quality"),
        W.is_missing(line).alias("is_missing"),
        W.is_malformed(line).alias("is_malformed"),
    )


def rejection_reason(line) -> "F.Column":
    """First failing rule: short, malformed, missing, bad_quality; null when accepted."""
    return (
        F.when(F.length(line) < 93, "short")
        .when(W.is_malformed(line), "malformed")
        .when(W.is_missing(line), "missing")
        .when(~W.quality(line).isin(*W.VALID_QUALITY), "bad_quality")
    )


def quality_status(line) -> "F.Column":
    """One status per line: malformed, missing, bad_quality or valid."""
    malformed = (
        (F.length(line) < 93)
        | ~W.fixed_field(line, 88, 88).isin("+", "-")
        | ~W.fixed_field(line, 89, 92).rlike(r"^[0-9]{4}\z")
    )
    return (
        F.when(malformed, "malformed")
        .when(W.is_missing(line), "missing")
        .when(~W.quality(line).isin(*W.VALID_QUALITY), "bad_quality")
        .otherwise("valid")
    )


def parseable_readings(records: DataFrame, on_error: str = "skip") -> DataFrame:
    """``(year, temp_tenths)`` of every line that parses; no quality or sentinel check.

    ``on_error="skip"`` leaves unparseable lines out; ``"fail"`` stops the job at the first
    one.  The check sits inside the values that are used, so column pruning cannot drop it.
    """
    line = F.col("line")
    year, tenths = W.year(line), W.temp_tenths(line)
    if on_error == "fail":
        bad = year.isNull() | tenths.isNull()
        message = F.concat(F.lit("unparseable weather line: "), F.coalesce(line, F.lit("null")))
        year = F.when(bad, F.raise_error(message).cast("int")).otherwise(year)
        tenths = F.when(bad, F.raise_error(message).cast("int")).otherwise(tenths)
        return records.select(year.alias("year"), tenths.alias("temp_tenths"))
    return records.select(year.alias("year"), tenths.alias("temp_tenths")).where(
        F.col("year").isNotNull() & F.col("temp_tenths").isNotNull()
    )


def valid_readings(records: DataFrame, drop_missing: bool = True) -> DataFrame:
    """Valid readings: station, observation text, year and signed tenths."""
    line = F.col("line")
    return records.where(W.is_valid(line, drop_missing)).select(
        "source_file",
        W.station_id(line).alias("station_id"),
        W.observed_text(line).alias("observed"),
        W.year(line).alias("year"),
        W.temp_tenths(line, 93).alias("temp_tenths"),
    )


def yearly_mean(records: DataFrame) -> DataFrame:
    """Mean in degrees per year: ``double(sum of tenths) / 10 / count``."""
    return scaled_mean_by(parseable_readings(records), "year", "temp_tenths", 10.0).select(
        "year", "mean"
    )


def yearly_mean_tenths(records: DataFrame) -> DataFrame:
    """Mean in tenths per year: ``double(sum of tenths) / count``."""
    return scaled_mean_by(
        parseable_readings(records), "year", "temp_tenths", 1.0, mean="mean_tenths"
    ).select("year", "mean_tenths")


def valid_yearly_mean(records: DataFrame) -> DataFrame:
    return scaled_mean_by(valid_readings(records), "year", "temp_tenths", 10.0).select(
        "year", "n", "mean"
    )


def station_yearly_summary(records: DataFrame) -> DataFrame:
    """Per station and year: count, minimum, maximum and mean of valid temperatures."""
    return (
        valid_readings(records)
        .groupBy("station_id", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("temp_tenths").alias("_min"),
            F.max("temp_tenths").alias("_max"),
            F.sum(F.col("temp_tenths").cast("bigint")).alias("_sum"),
        )
        .select(
            "station_id",
            "year",
            "n",
            (F.col("_min") / 10.0).alias("min_temperature"),
            (F.col("_max") / 10.0).alias("max_temperature"),
            (F.col("_sum").cast("double") / 10.0 / F.col("n")).alias("mean_temperature"),
        )
    )


def reading_quality_profile(records: DataFrame) -> DataFrame:
    line = F.col("line")
    return (
        records.select(W.year(line).alias("year"), quality_status(line).alias("status"))
        .groupBy("year", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def station_coverage(records: DataFrame) -> DataFrame:
    """Per station: readings, missing ones and their share, and the years with valid readings.

    A reading is a line with a signed temperature and a year, valid or not.  Equal lines count
    once, so a file that is delivered again changes nothing.
    """
    line = F.col("line")
    tenths, quality = line.substr(89, 4), line.substr(93, 1)
    readings = records.where(
        (F.length(line) >= 93) & line.substr(88, 1).isin("+", "-")
        & tenths.rlike(r"^[0-9]{4}\z") & line.substr(16, 4).rlike(r"^[0-9]{4}\z")
    ).select("line").distinct()
    missing = tenths == "9999"
    valid_year = F.when(~missing & quality.isin(*"01459"), line.substr(16, 4).cast("int"))
    return (
        readings.groupBy(F.concat_ws("-", line.substr(5, 6), line.substr(11, 5)).alias("station_id"))
        .agg(F.count("*").alias("n_readings"), F.count_if(missing).alias("n_missing"), F.sort_array(F.collect_set(valid_year)).alias("years"))
        .select("station_id", "n_readings", "n_missing", (F.col("n_missing") / F.col("n_readings")).alias("missing_share"), F.size("years").alias("n_years"), "years")
    )


def monthly_departures(records: DataFrame, first: int = 1961, last: int = 1990, min_years: int = 10) -> DataFrame:
    """``station, month, year, place, departure``: each monthly mean less the station's normal for the month.

    A normal is the mean of a station's monthly means over ``first``..``last``, when at least
    ``min_years`` of those years have one; without a normal the departure is null.  ``place`` is the smallest
    readable coordinates text of the month.  Equal lines count once.  All steps after the first work
    on one row per station and month.
    """
    line = F.col("line")
    month_text, place = W.fixed_field(line, 20, 21), W.place_text(line)
    monthly = (
        records.where(W.is_valid(line) & month_text.rlike(r"^(0[1-9]|1[0-2])\z"))
        .select("line").distinct()
        .groupBy(W.fixed_field(line, 5, 15).alias("station"), month_text.alias("month"), W.year(line).alias("year"))
        .agg((F.sum(W.temp_tenths(line, 93).cast("bigint")) / 10.0 / F.count(F.lit(1))).alias("mean"), F.min(place).alias("place"))
    )
    in_base = F.when(F.col("year").between(first, last), F.col("mean"))
    same_month = Window.partitionBy("station", "month")
    normal = F.when(F.count(in_base).over(same_month) >= min_years, F.avg(in_base).over(same_month))
    return monthly.select("station", "month", "year", "place", (F.col("mean") - normal).alias("departure"))


def temperature_anomalies(records: DataFrame, first: int = 1961, last: int = 1990, min_years: int = 10) -> DataFrame:
    """Per year the mean departure from each station's own monthly normals (see `monthly_departures`).
    Stations that come and go then don't bend the trend."""
    return monthly_departures(records, first, last, min_years).groupBy("year").agg(
        F.count_distinct(F.when(F.col("departure").isNotNull(), F.col("station"))).alias("n_stations"),
        F.count("departure").alias("n_anomalies"),
        F.avg("departure").alias("anomaly"),
    )


def duplicate_readings(records: DataFrame) -> DataFrame:
    """Valid observations found in more than one row, with the number of distinct files."""
    return (
        valid_readings(records)
        .groupBy("station_id", "observed", "temp_tenths")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
        .where(F.col("copies") > 1)
    )


def distinct_readings(records: DataFrame) -> DataFrame:
    """Distinct valid ``(stationId, temperature, year)``, temperature a float in degrees."""
    return (
        valid_readings(records)
        .select(
            F.col("station_id").alias("stationId"),
            (F.col("temp_tenths") / 10.0).cast("float").alias("temperature"),
            "year",
        )
        .distinct()
    )


def hottest_stations(records: DataFrame) -> DataFrame:
    """Each year's highest valid temperature with every reading row that reached it.

    The raw lines are parsed once; each task passes on only its own hottest rows of a year.
    """
    readings = valid_readings(records).select("year", "temp_tenths", "station_id")
    best = rank_within(readings, "year", [F.col("temp_tenths").desc()], 1)
    return best.select(
        "year", (F.col("temp_tenths") / 10.0).cast("float").alias("temperature"), "station_id"
    )


def temperature_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of valid temperatures per year.

    ``percentile_approx`` merges fixed-size summaries per task, so a year holding a third
    of all rows is never sorted in one task; rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx(F.col("temp_tenths"), [0.5, 0.9], accuracy)
    return (
        valid_readings(records)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "year",
            "n",
            (F.col("_q")[0] / 10.0).alias("p50"),
            (F.col("_q")[1] / 10.0).alias("p90"),
        )
    )


# --------------------------------------------------------------------------- runners


def run_parse_weather_records(spark: SparkSession, root: str) -> DataFrame:
    return parse_weather(_records(spark, root))


def run_observation_times(spark: SparkSession, root: str) -> DataFrame:
    records = _records(spark, root, "source_file", "line_no", "line")
    return records.select("source_file", "line_no", W.observation_time(F.col("line")).alias("observed_at"))


def run_quarantine_weather_records(spark: SparkSession, root: str, out: str | None = None,
                                   mode: str = "errorifexists") -> DataFrame:
    """Route every line in one pass to ``<out>/outcome=accepted`` (typed readings) or
    ``<out>/outcome=rejected`` (raw line and reason); returns the quarantine."""
    out = out or fresh_path(spark, "weather_quarantine")
    line = F.col("line")
    reason = rejection_reason(line)
    routed = _records(spark, root).select(
        "source_file",
        "line_no",
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("outcome"),
        F.when(reason.isNotNull(), line).alias("line"),
        reason.alias("reason"),
        W.station_id(line).alias("station_id"),
        W.observation_time(line).alias("observed_at"),
        W.year(line).alias("year"),
        W.temp_tenths(line, 93).alias("temp_tenths"),
        (W.temp_tenths(line, 93) / 10.0).alias("temperature"),
        W.quality(line).alias("quality"),
    )
    routed.write.mode(mode).partitionBy("outcome").parquet(out)
    return quarantine_table(spark, out)


def accepted_readings_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "accepted").select(
        "source_file", "line_no", "station_id", "observed_at", "year", "temp_tenths",
        "temperature", "quality",
    )


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "rejected").select(
        "source_file", "line_no", "line", "reason"
    )


def _write_yearly(spark: SparkSession, df: DataFrame, name: str, descending: bool,
                  out: str | None, mode: str) -> DataFrame:
    out = out or fresh_path(spark, name)
    order = F.col("year").desc() if descending else F.col("year").asc()
    write_delimited(df.orderBy(order), out, "\t", mode)
    back = read_back_pairs(spark, out, "year", "mean", value_type="double")
    return back.select(F.col("year").cast("int").alias("year"), "mean")


def run_yearly_mean_temperature(spark: SparkSession, root: str, out: str | None = None,
                                mode: str = "errorifexists") -> DataFrame:
    """``year<TAB>mean`` text, ascending by year."""
    return _write_yearly(spark, yearly_mean(_records(spark, root, "line")),
                         "yearly_mean", False, out, mode)


def run_yearly_mean_latest_first(spark: SparkSession, root: str, out: str | None = None,
                                 mode: str = "errorifexists") -> DataFrame:
    """``year<TAB>mean`` text, latest year first."""
    return _write_yearly(spark, yearly_mean(_records(spark, root, "line")),
                         "yearly_mean_desc", True, out, mode)


def run_yearly_mean_by_era(spark: SparkSession, root: str, boundary: int = 1930,
                           out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Yearly mean in tenths routed to ``bucket=0`` (before ``boundary``) and ``bucket=1``,
    each output sorted by year descending."""
    out = out or fresh_path(spark, "yearly_mean_by_era")
    means = yearly_mean_tenths(_records(spark, root, "line"))
    write_range_partitioned(means, out, "year", boundary, "bucket", True, mode)
    lines = spark.read.text(out)  # partition discovery adds the bucket column
    pattern = r"^([0-9]+)\t(.*)$"
    return lines.select(
        F.col("bucket").cast("int").alias("bucket"),
        F.regexp_extract("value", pattern, 1).cast("int").alias("year"),
        F.regexp_extract("value", pattern, 2).cast("double").alias("mean_tenths"),
    )


def run_valid_yearly_mean(spark: SparkSession, root: str) -> DataFrame:
    return valid_yearly_mean(_records(spark, root, "source_file", "line"))


def run_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return temperature_anomalies(_records(spark, root, "line"))


def run_station_yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    return station_yearly_summary(_records(spark, root, "source_file", "line"))


def run_reading_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return reading_quality_profile(_records(spark, root, "line"))


def run_station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return station_coverage(_records(spark, root, "line"))


def run_duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_readings(_records(spark, root, "source_file", "line"))


def run_approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return temperature_quantiles(_records(spark, root, "source_file", "line"))


# Avro layout of the distinct readings: station ascending, temperature descending, year
# ascending.
DISTINCT_READINGS_SCHEMA = record_schema(
    "Weather",
    [("stationId", "string", "ascending"), ("temperature", "float", "descending"),
     ("year", "int", "ascending")],
)

# Avro pair layout of the yearly maxima: key {year, temperature} both descending, value the
# station id.
HOTTEST_STATIONS_SCHEMA = {
    "type": "record",
    "name": "Pair",
    "fields": [
        {"name": "key", "type": record_schema(
            "YearTemperature",
            [("year", "int", "descending"), ("temperature", "float", "descending")])},
        {"name": "value", "type": "string"},
    ],
}


def run_distinct_readings_avro(spark: SparkSession, root: str, out: str | None = None,
                               mode: str = "errorifexists") -> DataFrame:
    """Distinct valid readings stored as sorted Avro records; returns the records read back."""
    out = out or fresh_path(spark, "distinct_readings")
    rows = sort_by_avro_schema(
        distinct_readings(_records(spark, root, "source_file", "line")), DISTINCT_READINGS_SCHEMA
    )
    write_avro(rows, out, DISTINCT_READINGS_SCHEMA, mode)
    return read_avro(spark, out)


def run_hottest_stations_by_year(spark: SparkSession, root: str, out: str | None = None,
                                 mode: str = "errorifexists") -> DataFrame:
    """Yearly maxima with their stations stored as Avro pairs, latest year first."""
    out = out or fresh_path(spark, "hottest_stations")
    best = hottest_stations(_records(spark, root, "source_file", "line"))
    ordered = best.orderBy(F.col("year").desc(), F.col("temperature").desc(), F.col("station_id"))
    write_avro_pairs(ordered, out, ["year", "temperature"], "station_id", HOTTEST_STATIONS_SCHEMA, mode)
    back = read_avro(spark, out)
    return back.select(
        F.col("key.year").alias("year"), F.col("key.temperature").alias("temperature"),
        F.col("value").alias("station_id"),
    )


# --------------------------------------------------------------------------- result SQL
# DuckDB statements over a view ``weather_records``.

_PARSED = r"""
p AS (
  SELECT source_file, line_no, line, length(line) AS len,
         substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station_id,
         CASE WHEN regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
              THEN CAST(substr(line, 16, 4) AS INTEGER) END AS year,
         substr(line, 16, 12) AS observed,
         CASE WHEN length(line) >= 92 AND regexp_full_match(substr(line, 88, 5), '[+-]?[0-9]+')
              THEN TRY_CAST(substr(line, 88, 5) AS INTEGER) END AS temp_tenths,
         substr(line, 88, 1) AS sign,
         substr(line, 89, 4) AS digits,
         CASE WHEN length(line) >= 93 THEN substr(line, 93, 1) END AS quality
  FROM weather_records),
v AS (
  SELECT * FROM p
  WHERE len >= 93 AND sign IN ('+', '-') AND regexp_full_match(digits, '[0-9]{4}')
    AND digits <> '9999' AND quality IN ('0', '1', '4', '5', '9') AND year IS NOT NULL)"""

PARSE_WEATHER_RECORDS_SQL = "WITH " + _PARSED + r"""
SELECT source_file, line_no, station_id,
       CASE WHEN regexp_full_match(observed, '[0-9]{12}')
            THEN try_strptime(observed, '%Y%m%d%H%M') END AS observed_at,
       year, temp_tenths, temp_tenths / 10.0 AS temperature, quality,
       coalesce(digits = '9999', false) AS is_missing,
       coalesce(len < 93 OR sign NOT IN ('+', '-') OR NOT regexp_full_match(digits, '[0-9]{4}')
                OR year IS NULL, true) AS is_malformed
FROM p"""

OBSERVATION_TIMES_SQL = r"""
SELECT source_file, line_no,
       CASE WHEN regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
            THEN try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') END AS observed_at
FROM weather_records"""

QUARANTINE_WEATHER_RECORDS_SQL = "WITH " + _PARSED + r""",
r AS (
  SELECT source_file, line_no, line,
         CASE WHEN len < 93 THEN 'short'
              WHEN sign NOT IN ('+', '-') OR NOT regexp_full_match(digits, '[0-9]{4}')
                   OR year IS NULL THEN 'malformed'
              WHEN digits = '9999' THEN 'missing'
              WHEN quality NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality' END AS reason
  FROM p)
SELECT * FROM r WHERE reason IS NOT NULL"""

YEARLY_MEAN_TEMPERATURE_SQL = "WITH " + _PARSED + r"""
SELECT year, CAST(sum(temp_tenths) AS BIGINT)::DOUBLE / 10 / count(*) AS mean
FROM p WHERE year IS NOT NULL AND temp_tenths IS NOT NULL GROUP BY year"""

YEARLY_MEAN_BY_ERA_SQL = "WITH " + _PARSED + r"""
SELECT CASE WHEN year < 1930 THEN 0 ELSE 1 END AS bucket, year,
       CAST(sum(temp_tenths) AS BIGINT)::DOUBLE / count(*) AS mean_tenths
FROM p WHERE year IS NOT NULL AND temp_tenths IS NOT NULL GROUP BY year"""

VALID_YEARLY_MEAN_SQL = "WITH " + _PARSED + r"""
SELECT year, count(*)::BIGINT AS n, CAST(sum(temp_tenths) AS BIGINT)::DOUBLE / 10 / count(*) AS mean
FROM v GROUP BY year"""

STATION_YEARLY_SUMMARY_SQL = "WITH " + _PARSED + r"""
SELECT station_id, year, count(*)::BIGINT AS n,
       min(temp_tenths) / 10.0 AS min_temperature, max(temp_tenths) / 10.0 AS max_temperature,
       CAST(sum(temp_tenths) AS BIGINT)::DOUBLE / 10 / count(*) AS mean_temperature
FROM v GROUP BY station_id, year"""

READING_QUALITY_PROFILE_SQL = "WITH " + _PARSED + r"""
SELECT year,
       CASE WHEN len < 93 OR sign NOT IN ('+', '-') OR NOT regexp_full_match(digits, '[0-9]{4}')
                 THEN 'malformed'
            WHEN digits = '9999' THEN 'missing'
            WHEN quality NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality'
            ELSE 'valid' END AS status,
       count(*)::BIGINT AS n
FROM p GROUP BY ALL"""

DUPLICATE_READINGS_SQL = "WITH " + _PARSED + r"""
SELECT station_id, observed, temp_tenths, count(*)::BIGINT AS copies,
       count(DISTINCT source_file)::BIGINT AS files
FROM v GROUP BY station_id, observed, temp_tenths HAVING count(*) > 1"""

DISTINCT_READINGS_SQL = "WITH " + _PARSED + r"""
SELECT DISTINCT station_id AS stationId, CAST(temp_tenths / 10.0 AS FLOAT) AS temperature, year
FROM v"""

HOTTEST_STATIONS_SQL = "WITH " + _PARSED + r"""
SELECT year, CAST(temp_tenths / 10.0 AS FLOAT) AS temperature, station_id
FROM v JOIN (SELECT year, max(temp_tenths) AS best FROM v GROUP BY year) m USING (year)
WHERE temp_tenths = best"""

TEMPERATURE_ANOMALIES_SQL = r"""
WITH readings AS (
  SELECT DISTINCT line FROM weather_records
  WHERE length(line) >= 93 AND regexp_full_match(line[88:93], '[+-][0-9]{4}[01459]') AND line[89:92] <> '9999'
    AND regexp_full_match(line[16:21], '[0-9]{4}(0[1-9]|1[0-2])')),
monthly AS (
  SELECT line[5:15] AS station, line[20:21] AS month, line[16:19]::INT AS year,
         avg(line[88:92]::INT / 10.0::DOUBLE) AS mean
  FROM readings GROUP BY ALL),
normals AS (
  SELECT station, month, avg(mean) AS normal FROM monthly
  WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL HAVING count(*) >= 10)
SELECT year, (count(DISTINCT station) FILTER (normal IS NOT NULL))::BIGINT AS n_stations,
       count(normal)::BIGINT AS n_anomalies, avg(mean - normal) AS anomaly
FROM monthly LEFT JOIN normals USING (station, month) GROUP BY year"""

STATION_COVERAGE_SQL = r"""
WITH readings AS (
  SELECT DISTINCT line FROM weather_records
  WHERE length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}') AND regexp_full_match(substr(line, 16, 4), '[0-9]{4}')),
parts AS (
  SELECT substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station_id, substr(line, 89, 4) = '9999' AS missing,
         substr(line, 93, 1) IN ('0', '1', '4', '5', '9') AS good, substr(line, 16, 4)::INT AS year
  FROM readings),
stations AS (
  SELECT station_id, count(*)::BIGINT AS n_readings, (count(*) FILTER (missing))::BIGINT AS n_missing,
         coalesce(list_sort(list(DISTINCT year) FILTER (good AND NOT missing)), []) AS years
  FROM parts GROUP BY station_id)
SELECT station_id, n_readings, n_missing, n_missing::DOUBLE / n_readings AS missing_share, len(years)::INT AS n_years, years
FROM stations"""
