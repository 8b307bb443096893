"""What weather stations tell about each other: breaks in a station's record and estimates for missing readings.

Readings are first reduced to a row per station and year, or grouped by hour.  A group then holds at most
the stations of the world, a few tens of thousands, and is compared with NumPy in blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import weather as W
from tallyspark.plans.weather import monthly_departures
from tallyspark.session import materialize
from tallyspark.sources.tables import read_table

# Executors get the functions of this module with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances held at a time, in a few arrays of 2 MB, whatever the number of stations.
BLOCK_CELLS = 1 << 18


def _on_sphere(place: Column) -> list[Column]:
    """``x, y, z`` of a `W.place_text` on the unit sphere, where straight distances rank like great-circle ones."""
    north, east = F.radians(W.latitude(place)), F.radians(W.longitude(place))
    return [(F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z")]


def _distances(a: pa.Table, b: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Squared distances of blocks of rows of ``a`` to all rows of ``b``, rounded so that equal ones tie."""
    step = max(1, BLOCK_CELLS // max(1, len(b)))
    for at in range(0, len(a), step):
        rows = slice(at, min(at + step, len(a)))
        total = sum((a[c].to_numpy()[rows, None] - b[c].to_numpy()[None]) ** 2 for c in "xyz")
        yield rows, total.round(13)


def neighbour_differences(values: DataFrame, neighbours: int = 3) -> DataFrame:
    """``station_id, year, d``: each of ``values`` (``station_id, year, x, y, z, a``) less the mean of the nearest
    other stations of its year; ties go to the smaller id.  Years with fewer stations give nothing."""

    def compare(year: pa.Table) -> pa.Table:
        year = year.sort_by("station_id").slice(0, len(year) if len(year) > neighbours else 0)
        a, near = year["a"].to_numpy(), np.zeros(len(year))
        for rows, distance in _distances(year, year):
            row = np.arange(len(distance))
            distance[row, row + rows.start] = np.inf
            for _ in range(neighbours):
                nearest = distance.argmin(1)
                near[rows] += a[nearest]
                distance[row, nearest] = np.inf
        return year.select(["station_id", "year"]).append_column("d", pa.array(a - near / neighbours))

    return values.groupBy("year").applyInArrow(compare, "station_id string, year int, d double")


def strongest_breaks(series: DataFrame, shortest: int = 20, edge: int = 5) -> DataFrame:
    """For each station of ``series`` (``station_id, year, d``) the year that best splits it into two levels.

    The standard normal homogeneity test: with ``z`` the standardised values, the ``statistic`` is the greatest
    ``k * mean(first k)^2 + (n - k) * mean(others)^2`` with at least ``edge`` years on either side.  ``break_year``
    is the first year of the new level (the earliest of equal ones) and ``shift`` the change of the mean ``d``.
    Stations with fewer than ``shortest`` years or without any variation are left out.
    """
    station = Window.partitionBy("station_id")
    so_far = station.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    n, k = F.count("*").over(station), F.count("*").over(so_far)
    mean, spread = F.avg("d").over(station), F.stddev_pop("d").over(station)
    split = series.select(
        "station_id", "year", n.alias("n"), k.alias("k"), mean.alias("mean"), spread.alias("spread"),
        F.avg("d").over(so_far).alias("before"), F.avg("d").over(station.orderBy("year").rowsBetween(0, Window.unboundedFollowing)).alias("after"),
        (F.min("d").over(station) < F.max("d").over(station)).alias("varies"),
    ).where((F.col("n") >= shortest) & F.col("varies") & F.col("k").between(edge, F.col("n") - edge))
    first, other = ((F.col(c) - F.col("mean")) / F.col("spread") for c in ("before", "after"))
    statistic = F.col("k") * first * first + (F.col("n") - F.col("k")) * other * other
    best = split.withColumn("statistic", statistic).groupBy("station_id").agg(
        F.max(F.struct("statistic", (-F.col("year")).alias("less"), "n", (F.col("after") - F.col("before")).alias("shift"))).alias("best")
    )
    return best.select("station_id", F.col("best.n").cast("int").alias("n"), (-F.col("best.less")).alias("break_year"), "best.statistic", "best.shift")


def station_breaks(records: DataFrame) -> DataFrame:
    """``station_id, n, break_year, statistic, shift``: where each station shifts most against its neighbours.

    The yearly means of its monthly departures are compared with those of the three nearest stations, so a
    change that all stations share is no break.  Stations without a known place are left out.
    """
    yearly = monthly_departures(records).groupBy("station", "year").agg(F.avg("departure").alias("a"), F.min("place").alias("place"))
    yearly = materialize(yearly, "yearly-departures")
    places = yearly.where("place is not null").groupBy("station").agg(F.min("place").alias("place"))
    name = F.concat(F.substring("station", 1, 6), F.lit("-"), F.substring("station", 7, 5)).alias("station_id")
    values = yearly.where("a is not null").drop("place").join(places, "station").select(name, "year", *_on_sphere(F.col("place")), "a")
    return strongest_breaks(materialize(neighbour_differences(values), "neighbour-differences"))


def _whole_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by ``slot``, in tables that don't cut a slot."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        slot = batch.column("slot").to_numpy()
        if len(slot) and held and held[-1].column("slot")[-1].as_py() != slot[-1]:
            cut = int(np.searchsorted(slot, slot[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held += [batch] if len(batch) else []
    if held:
        yield pa.Table.from_batches(held)


def fill_missing_temperatures(records: DataFrame, minutes: int = 60) -> DataFrame:
    """An estimate for each station and time with a missing and no valid temperature.

    It is the temperature of the nearest other station with a valid one at that time or up to ``minutes`` earlier;
    of equally near ones the latest, then the smallest station id, then the lowest temperature.  Returns
    ``station_id, observed_at, source_station, source_time, temperature``, the last three null if no station
    reported.  Lines without a known place, a possible time or four temperature digits are left out.
    """
    line, text = F.col("line"), F.col("place")
    digits = W.fixed_field(line, 88, 92).rlike(r"^[+-][0-9]{4}\z") & (F.length(line) >= 93)
    missing = W.is_missing(line)
    readings = records.where(digits).select(
        W.station_id(line).alias("station_id"), W.observation_time(line).alias("observed_at"), W.place_text(line).alias("place"),
        missing.alias("missing"), F.when(~missing & W.quality(line).isin(*W.VALID_QUALITY), W.temp_tenths(line, 93)).alias("tenths"),
    ).where("observed_at is not null and place is not null")
    gaps = readings.groupBy("station_id", "observed_at").agg(
        F.min("place").alias("place"), F.count("tenths").alias("valid"), F.max("missing").alias("missing")
    ).where("valid = 0 and missing")
    minute = (F.unix_timestamp(F.col("observed_at").cast("timestamp")) / 60).cast("long")
    slot = F.floor(F.col("minute") / minutes)
    gaps = gaps.withColumn("minute", minute).select("station_id", "minute", F.lit(None).cast("int").alias("tenths"), *_on_sphere(text), slot.alias("slot"))
    gaps = materialize(gaps, "missing-temperatures")
    reports = readings.where("tenths is not null").withColumn("minute", minute).groupBy("station_id", "minute", "place").agg(F.min("tenths").alias("tenths"))
    # A reading can serve the gaps of its own slot of time and of the next one.
    reports = reports.select("station_id", "minute", "tenths", *_on_sphere(text), F.explode(F.array(slot, slot + 1)).alias("slot"))
    reports = reports.join(gaps.select("slot").distinct(), "slot", "left_semi").select(gaps.columns)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_slots(batches):
            is_gap = pc.is_null(rows["tenths"])
            gaps, reports = rows.filter(is_gap), rows.filter(pc.invert(is_gap))
            reports = reports.sort_by([("minute", "descending"), ("station_id", "ascending"), ("tenths", "ascending")])
            code = np.unique(np.r_[gaps["station_id"].to_numpy(), reports["station_id"].to_numpy()], return_inverse=True)[1]
            source = np.full(len(gaps), -1)
            for some, distance in _distances(gaps, reports) if len(reports) else ():
                age = gaps["minute"].to_numpy()[some, None] - reports["minute"].to_numpy()[None]
                distance[(age < 0) | (age > minutes) | (code[:len(gaps)][some, None] == code[None, len(gaps):])] = np.inf
                source[some] = np.where(np.isfinite(distance.min(1)), distance.argmin(1), -1)
            found = reports.take(pa.array(source, mask=source < 0)).select(["station_id", "minute", "tenths"])
            yield from pa.table([*gaps.select(["station_id", "minute"]).columns, *found.columns], names).to_batches()

    names = ["station_id", "minute", "source_station", "source_minute", "tenths"]
    ordered = gaps.unionByName(reports).repartition("slot").sortWithinPartitions("slot")
    filled = ordered.mapInArrow(estimate, "station_id string, minute long, source_station string, source_minute long, tenths int")

    def time(column: str) -> Column:
        return F.timestamp_seconds(F.col(column) * 60).cast("timestamp_ntz")

    return filled.select(
        "station_id", time("minute").alias("observed_at"), "source_station", time("source_minute").alias("source_time"),
        (F.col("tenths") / 10.0).alias("temperature"),
    )


# --------------------------------------------------------------------------- runners


def run_station_breaks(spark: SparkSession, root: str) -> DataFrame:
    return station_breaks(read_table(spark, root, "weather_records", ["line"]))


def run_fill_missing_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return fill_missing_temperatures(read_table(spark, root, "weather_records", ["line"]))


# --------------------------------------------------------------------------- result SQL
# DuckDB statements over a view ``weather_records``; they compare all pairs of stations.

STATION_BREAKS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT line FROM weather_records
  WHERE length(line) >= 93 AND regexp_full_match(line[88:92], '[+-][0-9]{4}') AND line[89:92] <> '9999'
        AND line[93] IN ('0', '1', '4', '5', '9') AND regexp_full_match(line[16:21], '[0-9]{4}(0[1-9]|1[0-2])')),
monthly AS (
  SELECT line[5:15] AS s, line[20:21] AS month, line[16:19]::INT AS year, sum(line[88:92]::INT)::DOUBLE / 10 / count(*) AS m
  FROM lines GROUP BY ALL),
normal AS (SELECT s, month, avg(m) AS normal FROM monthly WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL HAVING count(*) >= 10),
places AS (
  SELECT line[5:15] AS s, min(line[29:41]) AS p FROM lines WHERE regexp_full_match(line[29:41], '[+-][0-9]{5}[+-][0-9]{6}') GROUP BY ALL),
yearly AS (
  SELECT s, year, avg(m - normal) AS a, radians(any_value(p)[1:6]::INT / 1000) AS lat, radians(any_value(p)[7:13]::INT / 1000) AS lon
  FROM monthly JOIN normal USING (s, month) JOIN places USING (s) GROUP BY ALL),
pairs AS (
  SELECT x.s, x.year, x.a, y.a AS other,
         row_number() OVER (PARTITION BY x.s, x.year ORDER BY round(sin((x.lat - y.lat) / 2) ** 2 + cos(x.lat) * cos(y.lat) * sin((x.lon - y.lon) / 2) ** 2, 13), y.s) AS nth
  FROM yearly x JOIN yearly y ON x.year = y.year AND x.s <> y.s),
diffs AS (SELECT s, year, any_value(a) - avg(other) AS d FROM pairs WHERE nth <= 3 GROUP BY ALL HAVING count(*) = 3),
split AS (
  SELECT s, year, count(*) OVER t AS n, count(*) OVER b AS k, avg(d) OVER b AS before, avg(d) OVER (o ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS after,
         avg(d) OVER t AS mean, stddev_pop(d) OVER t AS sd
  FROM diffs WINDOW t AS (PARTITION BY s), o AS (PARTITION BY s ORDER BY year), b AS (PARTITION BY s ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
tested AS (
  SELECT *, k * ((before - mean) / sd) ** 2 + (n - k) * ((after - mean) / sd) ** 2 AS t FROM split WHERE n >= 20 AND k BETWEEN 5 AND n - 5 AND sd > 0)
SELECT s[1:6] || '-' || s[7:11] AS station_id, any_value(n)::INT AS n, arg_max(year, (t, -year)) AS break_year, max(t) AS statistic,
       arg_max(after - before, (t, -year)) AS shift
FROM tested GROUP BY s"""

FILL_MISSING_TEMPERATURES_SQL = r"""
WITH readings AS (
  SELECT line[5:10] || '-' || line[11:15] AS s, try_strptime(line[16:27], '%Y%m%d%H%M') AS t, line[29:41] AS p, line[89:92] = '9999' AS missing,
         line[93] IN ('0', '1', '4', '5', '9') AS good, line[88:92]::INT AS tenths
  FROM weather_records
  WHERE length(line) >= 93 AND regexp_full_match(line[88:92], '[+-][0-9]{4}') AND regexp_full_match(line[16:27], '[0-9]{12}')
        AND regexp_full_match(line[29:41], '[+-][0-9]{5}[+-][0-9]{6}')),
placed AS (SELECT *, radians(p[1:6]::INT / 1000) AS lat, radians(p[7:13]::INT / 1000) AS lon FROM readings WHERE t IS NOT NULL),
gaps AS (
  SELECT s, t, arg_min(lat, p) AS lat, arg_min(lon, p) AS lon FROM placed GROUP BY ALL
  HAVING bool_or(missing) AND NOT bool_or(good AND NOT missing)),
found AS (
  SELECT g.s, g.t, r.s AS source, r.t AS source_time, r.tenths,
         row_number() OVER (PARTITION BY g.s, g.t ORDER BY round(sin((g.lat - r.lat) / 2) ** 2 + cos(g.lat) * cos(r.lat) * sin((g.lon - r.lon) / 2) ** 2, 13), r.t DESC, r.s, r.tenths) AS nth
  FROM gaps g LEFT JOIN (SELECT * FROM placed WHERE good AND NOT missing) r ON r.s <> g.s AND r.t <= g.t AND r.t >= g.t - INTERVAL 60 MINUTE)
SELECT s AS station_id, t AS observed_at, source AS source_station, source_time, tenths / 10 AS temperature FROM found WHERE nth = 1"""
