"""Log files dropped into a spool directory.

Each file is one unit of arrival: its identity is its path and its arrival time is its
modification time.  The file stream source delivers every file once, in modification-time
order, and ``maxFilesPerTrigger`` bounds a micro-batch.  Every query keeps its own
checkpoint, so a restart neither loses nor repeats a file.

Log lines look like ``<yyyy-MM-ddTHH:mm:ssZ> <host> <LEVEL> <message>``.
"""

from __future__ import annotations

import logging
from datetime import timedelta
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyspark.functions.tokens import whitespace_tokens
from tallyspark.session import list_in_few_tasks

LOG = logging.getLogger(__name__)

_EVENT_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z\z"


def event_time(line: Column) -> Column:
    """The first space-separated field read as a UTC ``timestamp_ntz``; null when it is not
    ``yyyy-MM-ddTHH:mm:ssZ`` or not a valid time."""
    first = F.substring_index(line, " ", 1)

    def part(i: int) -> Column:
        return F.regexp_extract(first, _EVENT_TIME, i).cast("int")

    parsed = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(first.rlike(_EVENT_TIME), parsed)


def level(line: Column) -> Column:
    """Third space-separated field of the line."""
    return F.get(F.split(line, " ", -1), 2)


# --------------------------------------------------------------------------- batch report


def late_spool_files(events: DataFrame, allowed_lag_seconds: int = 3600) -> DataFrame:
    """Files whose earliest event time is more than the allowed lag before their arrival."""
    timed = events.select("file_name", "arrived_at", event_time(F.col("line")).alias("ts")).where(
        F.col("ts").isNotNull()
    )
    per_file = timed.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("ts").alias("earliest_event"),
        F.max("ts").alias("latest_event"),
    )
    allowed = F.make_dt_interval(secs=F.lit(allowed_lag_seconds))
    return per_file.where(F.col("earliest_event") + allowed < F.col("arrived_at")).select(
        "file_name", "arrived_at", "n_lines", "earliest_event", "latest_event"
    )


def run_late_spool_files(spark: SparkSession, root: str) -> DataFrame:
    from tallyspark.sources.tables import read_table

    return late_spool_files(read_table(spark, root, "spool_events", ["file_name", "arrived_at", "line"]))


# --------------------------------------------------------------------------- sources and sinks


def stream_lines(spark: SparkSession, directory: str, max_files: int | None = None) -> DataFrame:
    """Every new file of ``directory`` (recursively) as lines, with its path and arrival.  Only a line
    feed ends a line; a carriage return is text."""
    list_in_few_tasks(spark)
    # Older than any file can be: the source skips files that are this much older than the newest.
    reader = spark.readStream.format("text").options(maxFileAge="36500d", lineSep="\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(directory).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def batch_done(spark: SparkSession, path: str) -> bool:
    """True when a batch folder was completely written by an earlier attempt (its commit
    marker exists).  Replayed batches carry the same input, so they are skipped; a folder
    left incomplete by a failed attempt is rewritten."""
    fs, marker = _fs_and_path(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(marker))


def start(writer: DataStreamWriter, interval: str | None) -> StreamingQuery:
    """Start a stream on that trigger interval, or for the files that are there now."""
    trigger = {"availableNow": True} if interval is None else {"processingTime": interval}
    return writer.trigger(**trigger).start()


def stream_to_files(stream: DataFrame, path: str, checkpoint: str, interval: str | None = None,
                    max_records: int = 100_000, name: str | None = None) -> StreamingQuery:
    """Durable plain-text sink: a new set of files per trigger interval, each holding at
    most ``max_records`` lines.  The sink's log plus the checkpoint give exactly-once files."""
    writer = (
        stream.select("line").writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", str(max_records))
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    return start(writer, interval)


def stream_to_log(stream: DataFrame, path: str, checkpoint: str, interval: str | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Best-effort monitoring sink: every line is appended to a JSON log with its batch id,
    and the batch size is logged.  A replayed batch may be appended twice."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.lit(batch_id).alias("batch_id"), "file_path", "line").write.mode(
            "append"
        ).json(path)
        LOG.info("spool batch %s delivered", batch_id)

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return start(writer, interval)


def fan_out(stream: DataFrame, sinks: Sequence[Callable[[DataFrame], StreamingQuery]]) -> list[StreamingQuery]:
    """Deliver every event to every sink independently: one query and checkpoint per sink."""
    return [start(stream) for start in sinks]


def ingest_spool(spark: SparkSession, spool_dir: str, out: str, checkpoint_root: str,
                 interval: str | None = None, max_files: int | None = None,
                 max_records: int = 100_000) -> list[StreamingQuery]:
    """Spool directory to a durable ``<out>/events`` text sink and a ``<out>/log`` monitoring
    sink.  Source files are left in place.  Without ``interval`` the queries process what is
    available and stop; with it they keep running on that trigger."""
    stream = stream_lines(spark, spool_dir, max_files)
    return fan_out(
        stream,
        [
            lambda s: stream_to_files(s, f"{out}/events", f"{checkpoint_root}/events", interval,
                                      max_records),
            lambda s: stream_to_log(s, f"{out}/log", f"{checkpoint_root}/log", interval),
        ],
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# --------------------------------------------------------------------------- running word count


def stream_word_count(spark: SparkSession, spool_dir: str, result: str, checkpoint: str,
                      interval: str | None = None, max_files: int | None = None,
                      snapshot_every: int = 50) -> StreamingQuery:
    """Running counts of lower-cased non-empty whitespace tokens.

    The aggregation state lives in the checkpoint; after every batch the changed counts are
    written to ``<result>/batch_id=N``.  A replayed batch finds its folder complete and is
    skipped, so a restart never double counts.  Every ``snapshot_every`` batches the full
    table is written to ``<result>/snapshot/upto=N``, so readers need the latest snapshot
    and the batch folders after it only.  :func:`read_word_counts` gives the current table.
    """
    stream = stream_lines(spark, spool_dir, max_files)
    counts = (
        stream.select(F.explode(whitespace_tokens(F.lower(F.col("line")))).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = f"{result}/batch_id={batch_id}"
        if not batch_done(session, path):
            batch.write.mode("overwrite").parquet(path)
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            snapshot_word_counts(session, result, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, interval)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``N`` of the complete ``<prefix>N`` sub-folders of ``path`` (folder names
    only; no data files are listed)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    numbers = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                numbers.append(int(name[len(prefix):]))
    return sorted(numbers)


def _latest_counts(spark: SparkSession, result: str, upto: int | None) -> DataFrame | None:
    """The latest published count of every word from the newest snapshot at or before
    ``upto`` plus the batch folders after it (up to ``upto``)."""
    snapshots = [n for n in _numbered_folders(spark, f"{result}/snapshot", "upto=")
                 if upto is None or n <= upto]
    base = snapshots[-1] if snapshots else -1
    batches = [n for n in _numbered_folders(spark, result, "batch_id=")
               if n > base and (upto is None or n <= upto)]
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(f"{result}/snapshot/upto={base}")
                     .select("word", "n", F.lit(base).alias("batch_id")))
    if batches:
        paths = [f"{result}/batch_id={n}" for n in batches]
        parts.append(spark.read.option("basePath", result).parquet(*paths).select("word", "n", "batch_id"))
    if not parts:
        return None
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return log.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def snapshot_word_counts(spark: SparkSession, result: str, upto: int) -> None:
    """Write the full table as of batch ``upto`` to a new ``snapshot/upto=<upto>`` folder
    (skipped when that snapshot is already complete)."""
    path = f"{result}/snapshot/upto={upto}"
    if batch_done(spark, path):
        return
    table = _latest_counts(spark, result, upto)
    if table is not None:
        table.write.mode("overwrite").parquet(path)


def read_word_counts(spark: SparkSession, result: str) -> DataFrame:
    """Current running counts: the latest published value of every word."""
    table = _latest_counts(spark, result, None)
    if table is None:
        return spark.createDataFrame([], "word string, n bigint")
    return table


# --------------------------------------------------------------------------- event-time windows


def _ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _window_start(ts: Column, seconds: int) -> Column:
    """Start of the fixed ``seconds``-long window holding ``ts`` (epoch-aligned, so ten-minute
    windows start on the hour)."""
    return F.window(ts, f"{seconds} seconds").start


FINAL_WINDOWS = "window_start timestamp_ntz, level string, n bigint, place bigint, closed_by string"


def level_window_counts(spark: SparkSession, spool_dir: str, out: str, checkpoint: str,
                        window_seconds: int = 600, lateness_seconds: int = 3600,
                        interval: str | None = None, max_files: int = 64) -> StreamingQuery:
    """Lines per level in event-time windows aligned to the hour, dropping late lines.

    Files are taken in arrival order (modification time, then path).  The watermark of a file
    is the largest event time of all earlier files minus ``lateness_seconds``; its lines
    below the watermark are late and dropped.  Several files may share a micro-batch: the
    watermark of each is computed from the running maximum over the batch's files (a table
    of at most ``max_files`` rows) and the maximum of all earlier batches, which is read
    from the job's own progress records.

    Per batch the job writes, under ``out`` and overwriting on replay:

    * ``partials/window_day=D/batch_id=N``: kept-line counts per window and level, so that
      finalising windows lists and reads only the days that can close;
    * ``files/batch_id=N``: place among all files and watermark before and after each file;
    * ``progress/batch_id=N``: the largest event time and the number of files so far, and the
      batch's late-line count;
    * ``final/batch_id=N``: windows that became final in this batch (their end is at or
      below the new watermark), with their complete counts and the file that closed them.

    ``final`` is written last, so a replayed batch whose ``final`` folder is complete is
    skipped; otherwise its folders are rewritten from the same input.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_done(session, f"{out}/final/batch_id={batch_id}"):
            return
        # Kept for this batch, so that its many small files are read once only.
        lines = batch.select(
            "file_path", "arrived_at",
            event_time(F.col("line")).alias("ts"), level(F.col("line")).alias("level"),
        ).persist()
        previous, n_files = _progress(session, out, batch_id)
        order = Window.orderBy("arrived_at", "file_path")
        known = F.lit(None).cast("timestamp_ntz") if previous is None else _ntz(previous)

        def watermark(last: int) -> Column:
            seen = F.max("file_max").over(order.rowsBetween(Window.unboundedPreceding, last))
            return F.greatest(seen, known) - F.make_dt_interval(secs=F.lit(lateness_seconds))

        lines.groupBy("file_path", "arrived_at").agg(F.max("ts").alias("file_max")).select(
            "file_path", (F.row_number().over(order) + F.lit(n_files)).alias("place"),
            watermark(-1).alias("before"), watermark(0).alias("after"),
        ).write.mode("overwrite").parquet(f"{out}/files/batch_id={batch_id}")
        files = session.read.parquet(f"{out}/files/batch_id={batch_id}")
        judged = lines.where(F.col("ts").isNotNull()).join(F.broadcast(files), "file_path").withColumn(
            "late", F.coalesce(F.col("ts") < F.col("before"), F.lit(False))
        )
        (
            judged.where(~F.col("late"))
            .groupBy(_window_start(F.col("ts"), window_seconds).alias("window_start"), "level")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("window_day", F.to_date("window_start"))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("window_day", "batch_id")
            .parquet(f"{out}/partials")
        )
        batch_max = F.max("ts")
        running = batch_max if previous is None else F.greatest(batch_max, _ntz(previous))
        summary = judged.agg(
            running.alias("max_event"), F.count(F.when(F.col("late"), 1)).alias("late_lines"),
            F.lit(n_files + files.count()).alias("n_files"),
        )
        summary.write.mode("overwrite").parquet(f"{out}/progress/batch_id={batch_id}")
        late = session.read.parquet(f"{out}/progress/batch_id={batch_id}").first().late_lines
        LOG.info("window counts batch %s: %s late lines dropped", batch_id, late)
        lines.unpersist()
        _emit_final(session, out, batch_id, previous, window_seconds, lateness_seconds)

    stream = stream_lines(spark, spool_dir, max_files)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return start(writer, interval)


def _progress(spark: SparkSession, out: str, batch_id: int) -> tuple:
    """Largest event time and number of files of all batches before ``batch_id``: each progress
    record holds running values, so only the previous batch's one-row record is read."""
    if batch_id == 0:
        return None, 0
    row = spark.read.parquet(f"{out}/progress/batch_id={batch_id - 1}").first()
    return row.max_event, row.n_files


def _emit_final(spark: SparkSession, out: str, batch_id: int, previous, window_seconds: int,
                lateness_seconds: int) -> None:
    current, _ = _progress(spark, out, batch_id + 1)
    if current is None:
        return
    new_mark = _ntz(current) - F.make_dt_interval(secs=F.lit(lateness_seconds))
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(window_seconds))
    closing = end <= new_mark
    if previous is not None:
        old_mark = _ntz(previous) - F.make_dt_interval(secs=F.lit(lateness_seconds))
        closing = closing & (end > old_mark)
    if previous is None:
        partials = spark.read.parquet(f"{out}/partials").where(F.to_date("window_start") <= F.to_date(new_mark))
    else:
        # Only the day folders that can hold a closing window are listed and read.
        first = (previous - timedelta(seconds=lateness_seconds)).date() - timedelta(days=1)
        last = (current - timedelta(seconds=lateness_seconds)).date()
        days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
        paths = [f"{out}/partials/window_day={d.isoformat()}" for d in days]
        paths = [p for p in paths if _exists(spark, p)]
        if not paths:
            spark.createDataFrame([], FINAL_WINDOWS).write.mode("overwrite").parquet(f"{out}/final/batch_id={batch_id}")
            return
        partials = spark.read.option("basePath", f"{out}/partials").parquet(*paths)
    closed = partials.where((F.col("batch_id") <= batch_id) & closing).groupBy("window_start", "level").agg(
        F.sum("n").alias("n")
    )
    # The closing file is the one that moved the watermark past the end of the window.
    files = F.broadcast(spark.read.parquet(f"{out}/files/batch_id={batch_id}"))
    passed = (end <= F.col("after")) & (F.col("before").isNull() | (end > F.col("before")))
    closed.join(files, passed).select(
        "window_start", "level", "n", F.col("place").cast("bigint").alias("place"), F.col("file_path").alias("closed_by")
    ).write.mode("overwrite").parquet(f"{out}/final/batch_id={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def read_level_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """All windows after the stream has processed every file (final or not yet final)."""
    return spark.read.parquet(f"{out}/partials").groupBy("window_start", "level").agg(
        F.sum("n").alias("n")
    )


def read_final_windows(spark: SparkSession, out: str) -> DataFrame:
    """The windows that are final, each with the path of the file that closed it and the place
    of this file among all files, from 1."""
    return spark.read.schema(FINAL_WINDOWS).parquet(f"{out}/final")


def late_line_count(spark: SparkSession, out: str) -> int:
    """Number of late lines dropped so far."""
    return spark.read.parquet(f"{out}/progress").agg(F.sum("late_lines")).first()[0] or 0


# --------------------------------------------------------------------------- result SQL
# DuckDB statement over a view ``spool_events``.

LATE_SPOOL_FILES_SQL = r"""
WITH timed AS (
  SELECT file_name, arrived_at,
         CASE WHEN regexp_full_match(split_part(line, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(split_part(line, ' ', 1), '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM spool_events),
per_file AS (
  SELECT file_name, min(arrived_at) AS arrived_at, count(*)::BIGINT AS n_lines,
         min(ts) AS earliest_event, max(ts) AS latest_event
  FROM timed WHERE ts IS NOT NULL GROUP BY file_name)
SELECT * FROM per_file WHERE earliest_event < arrived_at - INTERVAL 1 HOUR"""
