"""Weather parsing, validity rules, ties and routing on invented fixed-width lines."""

import os

from pyspark.sql import functions as F

from tallyspark.plans import weather


def line(station="722950", wban="23174", when="193001011200", temp="+0031", quality="1",
         length=105):
    """A made-up fixed-width observation with fields at their 1-based positions."""
    head = "0000" + station + wban + when
    body = head.ljust(87, "x") + temp + quality
    return body.ljust(length, "y")[:length] if length >= len(body) else body[:length]


def _records(spark, lines):
    rows = [("wx/a.txt", i + 1, l) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_parse_flags(spark):
    recs = _records(spark, [
        line(temp="-0022"), line(temp="00311"), line(temp="+9999", quality="1"),
        line(quality="3"), line(length=92), line(length=90), line(when="19a0a1011200"),
        line(when="193013011200"),
    ])
    rows = weather.parse_weather(recs).orderBy("line_no").collect()
    assert rows[0].temp_tenths == -22 and rows[0].temperature == -2.2 and not rows[0].is_malformed
    assert rows[1].temp_tenths == 311 and rows[1].is_malformed
    assert rows[2].is_missing and not rows[2].is_malformed and rows[2].temp_tenths == 9999
    assert rows[3].quality == "3" and not rows[3].is_malformed
    assert rows[4].quality is None and rows[4].temp_tenths == 31 and rows[4].is_malformed
    assert rows[5].temp_tenths is None and rows[5].is_malformed
    assert rows[6].year is None and rows[6].is_malformed and rows[6].observed_at is None
    assert rows[7].year == 1930 and rows[7].observed_at is None
    assert str(rows[0].observed_at) == "1930-01-01 12:00:00"


def test_yearly_mean_uses_integer_sums_and_no_quality_check(spark):
    recs = _records(spark, [line(temp="+0010"), line(temp="00020", quality="7"),
                            line(temp="+9999"), line(length=91)])
    got = weather.yearly_mean(recs).first()
    assert got.year == 1930 and got.mean == (10 + 20 + 9999) / 10 / 3


def test_hottest_keeps_ties_and_repeats(spark):
    recs = _records(spark, [
        line(station="000001", temp="+0050"), line(station="000002", temp="+0050"),
        line(station="000002", temp="+0050"), line(station="000003", temp="+0040"),
        line(station="000004", temp="+9999"), line(station="000005", temp="+0090", quality="2"),
    ])
    got = sorted(r.station_id for r in weather.hottest_stations(recs).collect())
    assert got == ["000001-23174", "000002-23174", "000002-23174"]


def test_valid_readings_reject_missing_bad_quality_unsigned_and_short(spark):
    recs = _records(spark, [line(), line(temp="+9999"), line(quality="A"), line(temp="00031"),
                            line(length=92)])
    assert weather.valid_readings(recs).count() == 1
    reasons = {r.line_no: r.reason for r in recs.select(
        "line_no", weather.rejection_reason(F.col("line")).alias("reason")).collect()}
    assert reasons == {1: None, 2: "missing", 3: "bad_quality", 4: "malformed", 5: "short"}


def test_era_routing_writes_sorted_buckets(spark, scratch_dir, monkeypatch):
    recs = _records(spark, [line(when=f"{y}01011200") for y in (1928, 1929, 1930, 1931)])
    out = os.path.join(scratch_dir, "era")
    monkeypatch.setattr(weather, "_records", lambda s, r, *c: recs)
    rows = weather.run_yearly_mean_by_era(spark, "unused", 1930, out).collect()
    assert sorted((r.bucket, r.year) for r in rows) == [(0, 1928), (0, 1929), (1, 1930), (1, 1931)]
    for bucket, years in (("0", [1929, 1928]), ("1", [1931, 1930])):
        folder = os.path.join(out, f"bucket={bucket}")
        parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
        written = [int(l.split("\t")[0]) for p in parts for l in open(os.path.join(folder, p))]
        assert written == years


def test_distinct_readings_avro_schema_and_order(spark, scratch_dir, monkeypatch):
    recs = _records(spark, [line(station="000002", temp="+0010"), line(station="000001", temp="+0010"),
                            line(station="000001", temp="+0020"), line(station="000001", temp="+0020")])
    monkeypatch.setattr(weather, "_records", lambda s, r, *c: recs)
    out = os.path.join(scratch_dir, "avro")
    rows = weather.run_distinct_readings_avro(spark, "unused", out).collect()
    assert [(r.stationId, r.temperature) for r in rows] == [
        ("000001-23174", 2.0), ("000001-23174", 1.0), ("000002-23174", 1.0)]
    back = weather.read_avro(spark, out)
    assert [f.name for f in back.schema.fields] == ["stationId", "temperature", "year"]
    assert back.schema["temperature"].dataType.simpleString() == "float"


def test_missing_sentinel_passes_only_when_asked(spark):
    recs = _records(spark, [line(temp="+9999"), line(temp="+0100")])
    assert weather.valid_readings(recs).count() == 1
    kept = weather.valid_readings(recs, drop_missing=False).orderBy("temp_tenths").collect()
    assert [r.temp_tenths for r in kept] == [100, 9999]


def test_fail_mode_stops_on_unparseable_line(spark):
    import pytest

    recs = _records(spark, [line(), line(length=60)])
    assert weather.parseable_readings(recs).count() == 1
    with pytest.raises(Exception, match="unparseable weather line"):
        weather.parseable_readings(recs, on_error="fail").select("year").collect()


def test_sort_by_avro_schema_uses_order_attributes(spark):
    from tallyspark.sources.avro import sort_by_avro_schema

    df = spark.createDataFrame([("b", 1.0, 2000), ("a", 1.0, 2001), ("a", 2.0, 1999), ("a", 2.0, 1990)],
                               "stationId string, temperature double, year int")
    got = [tuple(r) for r in sort_by_avro_schema(df, weather.DISTINCT_READINGS_SCHEMA).collect()]
    assert got == [("a", 2.0, 1990), ("a", 2.0, 1999), ("a", 1.0, 2001), ("b", 1.0, 2000)]


def test_hottest_pairs_written_with_record_key(spark, scratch_dir, monkeypatch):
    recs = _records(spark, [line(when="192901011200", temp="+0050"), line(when="193001011200", temp="+0070"),
                            line(station="000009", when="193001011200", temp="+0070")])
    monkeypatch.setattr(weather, "_records", lambda s, r, *c: recs)
    out = os.path.join(scratch_dir, "pairs")
    rows = weather.run_hottest_stations_by_year(spark, "unused", out).collect()
    assert [r.year for r in rows] == [1930, 1930, 1929]
    schema = weather.read_avro(spark, out).schema
    assert schema["key"].dataType.simpleString() == "struct<year:int,temperature:float>"
    assert schema["value"].dataType.simpleString() == "string"


def test_scaled_number(spark):
    from pyspark.sql import functions as F

    from tallyspark.functions.parsing import scaled_number

    rows = spark.createDataFrame([("+0031",), ("-0120",), ("00311",), ("+ 31",)], "t string")
    got = [r.v for r in rows.select(scaled_number(F.col("t")).alias("v")).collect()]
    assert got == [3.1, -12.0, 31.1, None]
