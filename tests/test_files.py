"""Writers: modes, sorted shards, CSV quoting round trips."""

import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType
from tallyspark.sources.records import csv_split


def test_csv_split_counts_empty_and_absent_fields(spark):
    rows = spark.createDataFrame([('"A,  B",x,,',), ('a,"q""q"',), ("",)], "r string")
    from pyspark.sql import functions as F

    got = [r.f for r in rows.select(csv_split(F.col("r")).alias("f")).collect()]
    assert got == [["A,  B", "x", "", ""], ["a", 'q"q'], [""]]


def test_read_lines_and_typed_record_parsing(spark, scratch_dir):
    from pyspark.sql.types import DecimalType, IntegerType, LongType

    from tallyspark.sources.lines import read_lines
    from tallyspark.sources.records import parse_csv_records, parse_delimited_records

    folder = os.path.join(scratch_dir, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("1|07|x\n\n2x| 3|y|extra\n3\n")
    lines = read_lines(spark, folder)
    assert [r.line for r in lines.collect()] == ["1|07|x", "", "2x| 3|y|extra", "3"]
    schema = StructType([StructField("id", LongType()), StructField("age", IntegerType()),
                         StructField("tag", StringType())])
    got = [tuple(r) for r in parse_delimited_records(lines, "line", schema, "|").collect()]
    assert got == [(1, 7, "x"), (None, None, None), (None, None, "y"), (3, None, None)]
    records = spark.createDataFrame([('"A, B",12.50,x',), ("C,$5,",), ("D,1.234,z",)], "r string")
    money = StructType([StructField("name", StringType()), StructField("pay", DecimalType(12, 2)),
                        StructField("tag", StringType())])
    got = [tuple(r) for r in parse_csv_records(records, "r", money).collect()]
    assert [g[0] for g in got] == ["A, B", "C", "D"]
    assert [None if g[1] is None else str(g[1]) for g in got] == ["12.50", None, None]
    assert got[1][2] is None
