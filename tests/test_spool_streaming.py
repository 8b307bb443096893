"""Spool-directory streams: restarts, fan-out, running counts and late lines."""

import os
import time

from pyspark.sql import functions as F

from tallyspark.streaming import spool


def _drop(folder, name, lines, arrived):
    """Write a made-up log file into the spool folder with the given arrival time."""
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path, (arrived, arrived))


def test_ingest_restart_loses_and_repeats_nothing(spark, scratch_dir):
    src = os.path.join(scratch_dir, "spool")
    os.makedirs(src)
    out = os.path.join(scratch_dir, "out")
    ckpt = os.path.join(scratch_dir, "ckpt")
    _drop(src, "a.log", ["2024-03-01T00:00:00Z h INFO one", "", "2024-03-01T00:01:00Z h WARN two"], 1000)
    spool.await_all(spool.ingest_spool(spark, src, out, ckpt))
    _drop(src, "b.log", ["2024-03-01T00:02:00Z h INFO three"], 2000)
    spool.await_all(spool.ingest_spool(spark, src, out, ckpt))
    lines = sorted(r.value for r in spark.read.text(f"{out}/events").collect())
    assert lines == sorted(["2024-03-01T00:00:00Z h INFO one", "", "2024-03-01T00:01:00Z h WARN two",
                            "2024-03-01T00:02:00Z h INFO three"])
    logged = spark.read.json(f"{out}/log")
    assert logged.count() == 4
    assert sorted(os.listdir(src)) == ["a.log", "b.log"]


def test_running_word_count_resumes_without_double_counting(spark, scratch_dir):
    src = os.path.join(scratch_dir, "spool")
    os.makedirs(src)
    result, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")
    _drop(src, "a.log", ["Error error", "x"], 1000)
    spool.stream_word_count(spark, src, result, ckpt).awaitTermination()
    _drop(src, "b.log", ["ERROR y"], 2000)
    spool.stream_word_count(spark, src, result, ckpt).awaitTermination()
    got = {r.word: r.n for r in spool.read_word_counts(spark, result).collect()}
    assert got == {"error": 3, "x": 1, "y": 1}


def test_level_windows_drop_lines_below_watermark(spark, scratch_dir):
    src = os.path.join(scratch_dir, "spool")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    base = int(time.time()) - 10_000
    _drop(src, "1.log", ["2024-03-01T05:00:00Z h INFO a", "2024-03-01T01:00:00Z h INFO b"], base)
    _drop(src, "2.log", ["2024-03-01T03:59:59Z h INFO late", "2024-03-01T04:00:00Z h WARN edge",
                         "garbage line", ""], base + 10)
    _drop(src, "3.log", ["2024-03-01T05:05:00Z h INFO c"], base + 20)
    spool.level_window_counts(spark, src, out, ckpt, max_files=2).awaitTermination()
    got = sorted((str(r.window_start), r.level, r.n) for r in spool.read_level_window_counts(spark, out).collect())
    assert got == [("2024-03-01 01:00:00", "INFO", 1), ("2024-03-01 04:00:00", "WARN", 1),
                   ("2024-03-01 05:00:00", "INFO", 2)]
    assert spool.late_line_count(spark, out) == 1
    final = spark.read.parquet(f"{out}/final")
    assert final.where(F.col("window_start") == "2024-03-01 05:00:00").count() == 0
    _drop(src, "4.log", ["2024-03-01T06:00:00Z h INFO d"], base + 30)
    spool.level_window_counts(spark, src, out, ckpt, max_files=2).awaitTermination()
    closed = [(str(r.window_start), r.level, r.n, r.place, os.path.basename(r.closed_by))
              for r in spool.read_final_windows(spark, out).orderBy("window_start").collect()]
    assert closed == [("2024-03-01 01:00:00", "INFO", 1, 1, "1.log"), ("2024-03-01 04:00:00", "WARN", 1, 4, "4.log")]


def test_level_windows_survive_a_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "spool")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    base = int(time.time()) - 10_000
    _drop(src, "1.log", ["2024-03-01T10:00:00Z h INFO a"], base)
    spool.level_window_counts(spark, src, out, ckpt).awaitTermination()
    _drop(src, "2.log", ["2024-03-01T08:59:00Z h INFO late", "2024-03-01T09:00:00Z h ERROR kept"], base + 10)
    spool.level_window_counts(spark, src, out, ckpt).awaitTermination()
    got = sorted((str(r.window_start), r.level, r.n) for r in spool.read_level_window_counts(spark, out).collect())
    assert got == [("2024-03-01 09:00:00", "ERROR", 1), ("2024-03-01 10:00:00", "INFO", 1)]
    assert spool.late_line_count(spark, out) == 1


def test_durable_sink_rolls_files_by_record_count(spark, scratch_dir):
    src = os.path.join(scratch_dir, "spool")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _drop(src, "a.log", [f"2024-03-01T00:00:0{i}Z h INFO line {i}" for i in range(5)], 1000)
    spool.await_all(spool.ingest_spool(spark, src, out, ckpt, max_records=2))
    parts = [p for p in os.listdir(f"{out}/events") if p.startswith("part-")]
    sizes = sorted(sum(1 for _ in open(os.path.join(out, "events", p))) for p in parts)
    assert sum(sizes) == 5 and max(sizes) <= 2


def test_ingest_on_a_processing_time_trigger(spark, scratch_dir):
    src = os.path.join(scratch_dir, "spool")
    os.makedirs(src)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _drop(src, "a.log", ["2024-03-01T00:00:00Z h INFO one"], 1000)
    queries = spool.ingest_spool(spark, src, out, ckpt, interval="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert [r.value for r in spark.read.text(f"{out}/events").collect()] == ["2024-03-01T00:00:00Z h INFO one"]


def test_word_count_snapshots_give_the_same_table(spark, scratch_dir):
    src = os.path.join(scratch_dir, "spool")
    os.makedirs(src)
    result, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")
    for i, lines in enumerate([["a b"], ["b c"], ["a"], ["c c d"], ["e"]]):
        _drop(src, f"{i}.log", lines, 1000 + i)
    spool.stream_word_count(spark, src, result, ckpt, max_files=1, snapshot_every=2).awaitTermination()
    assert sorted(os.listdir(os.path.join(result, "snapshot"))) == ["upto=1", "upto=3"]
    got = {r.word: r.n for r in spool.read_word_counts(spark, result).collect()}
    assert got == {"a": 2, "b": 2, "c": 3, "d": 1, "e": 1}


def test_many_files_are_looked_up_in_few_tasks(spark, scratch_dir):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.unset(name)
    spool.stream_lines(spark, scratch_dir)
    assert spark.conf.get(name) == "32"
    spark.conf.set(name, "5")  # a setting of the session's own stays
    spool.stream_lines(spark, scratch_dir)
    assert spark.conf.get(name) == "5"
    spark.conf.unset(name)


def test_level_windows_read_the_files_of_a_batch_once(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "spool"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    for i in range(2):
        _drop(src, f"{i}.log", [f"2024-03-01T0{i}:00:00Z h INFO a", "no event"], int(time.time()) - 100 + i)
    query = spool.level_window_counts(spark, src, out, f"{out}/checkpoint")
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 4
