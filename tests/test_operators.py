"""Relational operators: ties, duplicates and null keys."""

from pyspark.sql import functions as F

from tallyspark.operators.relational import (
    arg_max, count_by, count_rows, having_count, join_back, number_rows, rank_within, scaled_mean_by,
    semi_join, top_k, top_per_group, where_equal, without,
)


def _df(spark, rows, schema="k string, v int"):
    return spark.createDataFrame(rows, schema)


def test_without_keeps_duplicates_of_remaining_rows(spark):
    left = _df(spark, [("a", 1), ("a", 1), ("b", 1), ("b", 1), (None, 1)])
    right = _df(spark, [("b", 0)])
    assert sorted((r.k or "", r.v) for r in without(left, right, "k").collect()) == [("", 1), ("a", 1), ("a", 1)]


def test_semi_join_keeps_each_left_row_once(spark):
    left = _df(spark, [("a", 1), ("b", 2)])
    keys = _df(spark, [("a", 0), ("a", 0), (None, 0)])
    assert [tuple(r) for r in semi_join(left, keys, "k").collect()] == [("a", 1)]


def test_top_per_group_keeps_ties_and_repeats(spark):
    df = _df(spark, [("x", 5), ("x", 5), ("x", 3), ("y", 1), ("y", None), ("z", None)])
    got = sorted(tuple(r) for r in top_per_group(df, "k", "v").collect())
    assert got == [("x", 5), ("x", 5), ("y", 1)]


def test_number_rows_follows_the_order(spark):
    df = spark.range(1000).repartition(7).selectExpr("id * 3 AS v", "'x' AS c")
    got = number_rows(df, [F.col("v").desc()], "place")
    assert got.columns == ["v", "c", "place"]
    assert sorted((r.place, r.v) for r in got.collect()) == [(i + 1, 2997 - 3 * i) for i in range(1000)]
    assert number_rows(df.limit(0), ["v"], "place").count() == 0


def test_rank_within_shares_ranks(spark):
    df = _df(spark, [("x", 5), ("x", 5), ("x", 4), ("x", 3)])
    got = sorted(r.v for r in rank_within(df, "k", [F.col("v").desc()], 2).collect())
    assert got == [5, 5]
    assert rank_within(df, "k", [F.col("v").desc()], 3).count() == 3


def test_arg_max_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([(1, 9), (2, 40), (3, 40), (4, None)], "id bigint, age int")
    assert arg_max(df, "age", "id").first().id == 2
    assert arg_max(df.limit(0), "age", "id").count() == 0


def test_counts_and_thresholds(spark):
    df = _df(spark, [("a", 1), ("a", None), (None, 1)])
    assert sorted((r.k or "", r.n) for r in count_by(df, "k").collect()) == [("", 1), ("a", 2)]
    assert count_rows(df, counted="v").first().n == 2
    assert count_rows(df.limit(0)).first().n == 0
    counts = count_by(df, "k")
    assert having_count(counts, 2, ">=").count() == 1 and having_count(counts, 2, ">").count() == 0
    assert where_equal(df, {"k": "a", "v": 1}).count() == 1


def test_scaled_mean_is_exact_integer_sum_divided_once(spark):
    df = spark.createDataFrame([("y", 2147483647), ("y", 2147483647), ("y", 1)], "k string, t int")
    got = scaled_mean_by(df, "k", "t", 10.0).first()
    assert got.total == 4294967295 and got.mean == 4294967295 / 10 / 3


def test_top_k_and_join_back(spark):
    df = _df(spark, [("a", 3), ("b", 3), ("c", 2), ("d", 1)])
    top = top_k(df, [F.col("v").desc(), F.col("k")], 2)
    assert [r.k for r in top.collect()] == ["a", "b"]
    details = spark.createDataFrame([("a", "x"), ("a", "y"), ("c", "z")], "k string, d string")
    assert sorted(r.d for r in join_back(top.select("k"), details, "k").collect()) == ["x", "y"]


def test_scale_settings_size_partitions_from_input():
    from tallyspark.session import scale_settings

    big = scale_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    small = scale_settings(10 * 1024**2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_command_line_runs_a_job(spark, scratch_dir):
    import os

    from tallyspark import cli
    from tests.conftest import table_dir

    assert "word_count" in cli.batch_jobs() and "late_spool_files" in cli.batch_jobs()
    out = os.path.join(scratch_dir, "cli")
    assert cli.main(["frequent_words", "--tables", table_dir("sf0.001"), "--result", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_materialize_writes_once_under_the_work_folder(spark):
    from tallyspark.session import materialize, work_dir

    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    back = materialize(df, "unit")
    assert sorted(map(tuple, back.collect())) == [("a", 1), ("b", 2)]
    files = back.inputFiles()
    assert files and all(f"{work_dir(spark).removeprefix('file:')}/outputs/unit-" in f for f in files)
