"""Command-line launcher for the batch jobs.

    spark-submit tallyspark/cli.py word_count --tables /data/tables --result /data/out/wc
    python -m tallyspark.cli word_count --text /data/books --set out=/data/out/wc --set mode=overwrite
    python -m tallyspark.cli ingest_spool --set spool_dir=/data/spool --set out=/data/out --set checkpoint_root=/data/ckpt
    python -m tallyspark.cli --list

Each job reads its input tables from ``--tables`` (``<table>.parquet`` per table).  Text jobs
also take ``--text``, a file or folder of text files.  ``--set`` passes the job's own parameters,
such as its output path, write mode or threshold.  The
result rows are written as Parquet to ``--result`` (failing if it exists unless
``--replace``), or shown when no result path is given.  Jobs with their own file outputs
write them below the session's checkpoint folder.
"""

from __future__ import annotations

import argparse
import ast
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans import employees, members, movies, recommend, stocks, text, visits, weather
from tallyspark.session import build_session, fresh_path, scale_settings
from tallyspark.streaming import spool


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that needs only the folder of input tables."""
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (text, weather, members, movies, recommend, visits, employees, stocks, spool):
        for name in dir(module):
            if name.startswith("run_"):
                jobs[name[len("run_"):]] = getattr(module, name)
    return jobs


def ingest_spool(spark: SparkSession, **settings: object) -> None:
    """Ingest a spool folder; returns when the streams end."""
    spool.await_all(spool.ingest_spool(spark, **settings))


# Jobs that bring data in and take all they need from ``--set``.
FEEDS = {"ingest_spool": ingest_spool, "import_table": stocks.import_table}


def lines_of_files(spark: SparkSession, path: str) -> str:
    """The lines of the text files at ``path`` as a ``text_lines`` table; returns its folder."""
    folder = fresh_path(spark, "text")
    lines = spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("doc_id"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    lines.write.parquet(f"{folder}/text_lines.parquet")
    return folder


def parameters(settings: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` settings; values that read as Python literals become such."""
    found: dict[str, object] = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        try:
            found[name] = ast.literal_eval(value)
        except (ValueError, SyntaxError):
            found[name] = value
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(description="Run a tallyspark job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs | FEEDS))
    parser.add_argument("--input-gib", type=int, help="size of the input, to set the size of partitions")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--text", help="text files to use as the text_lines table")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--result", help="write the result rows here as Parquet")
    parser.add_argument("--replace", action="store_true", help="replace an existing result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs | FEEDS)))
        return 0
    if args.job not in FEEDS and not (args.tables or args.text):
        parser.error("--tables or --text is required")
    spark = build_session(app_name=f"tallyspark-{args.job}")
    if args.input_gib:
        for name, value in scale_settings(args.input_gib << 30, spark.sparkContext.defaultParallelism).items():
            spark.conf.set(name, value)
    if args.job in FEEDS:
        result = FEEDS[args.job](spark, **parameters(args.set))
    else:
        result = jobs[args.job](spark, args.tables or lines_of_files(spark, args.text), **parameters(args.set))
    if result is None:
        return 0
    if args.result:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.result)
    else:
        result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
