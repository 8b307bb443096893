"""Field edges that readers, writers and parsers must keep: empty, unusual and hostile text."""

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tallyspark.functions.parsing import integer_or_null
from tallyspark.functions.tokens import whitespace_tokens
from tallyspark.operators.graph import connected_components
from tallyspark.plans.text import approx_frequent_words, word_count
from tallyspark.sources.records import csv_fields, csv_split

PAIR = StructType([StructField("id", LongType()), StructField("name", StringType())])


def test_csv_split_keeps_an_empty_first_field(spark):
    df = spark.createDataFrame([(",Title,Drama",), ('"",a',), ("",), ('"x, ""y""",,',)], ["r"])
    assert [r[0] for r in df.select(csv_split(F.col("r"))).collect()] == [["", "Title", "Drama"], ["", "a"], [""], ['x, "y"', "", ""]]
    row = df.select(csv_fields(F.col("r"), 3, empty_as_null=False).alias("f")).first().f
    assert tuple(row) == ("", "Title", "Drama")


def test_numbers_do_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], ["t"])
    assert [r[0] for r in df.select(integer_or_null(F.col("t"))).collect()] == [12, None, None]


def test_long_separator_runs_take_linear_time(spark):
    df = spark.createDataFrame([("a" + " " * 100_000 + "b",)], ["t"])
    df.select(whitespace_tokens(F.col("t"))).collect()
    began = time.perf_counter()
    assert df.select(whitespace_tokens(F.col("t"))).first()[0] == ["a", "b"]
    assert time.perf_counter() - began < 5


def test_unfinished_components_are_an_error(spark):
    path = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    with pytest.raises(RuntimeError):
        connected_components(path, max_rounds=1)


def test_small_shares_keep_their_bounds(spark):
    # 20,000 different words once each, and one word just above the share.
    lines = spark.range(20_000).select(F.concat(F.lit("w"), F.col("id").cast("string"), F.when(F.col("id") < 5, " hot").otherwise("")).alias("line"))
    assert {r.word for r in approx_frequent_words(lines, 0.0001).collect()} == {"hot"}
