"""A typed event table fed by log files that arrive in a spool directory.

An event is a line ``<yyyy-MM-ddTHH:mm:ssZ> <host> <level> <message>``.  The table holds every
event once, however often and however late the files that hold it are dropped again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.streaming.spool import batch_done, event_time, start, stream_lines

EVENT = r"(?s)\A[^ ]+ ([^ ]+) ([^ ]+)(?: (.*))?\z"
KEY = ["event_time", "host", "level", "message"]
STORED = "event_time timestamp_ntz, host string, level string, message string, file_path string, batch_id int, event_day date"


def parse_events(lines: DataFrame) -> DataFrame:
    """The events among ``line, file_path, arrived_at`` rows; other lines are left out."""
    line = F.col("line")
    return lines.where(line.rlike(EVENT)).select(
        event_time(line).alias("event_time"),
        *[F.regexp_extract(line, EVENT, i).alias(name) for i, name in enumerate(KEY[1:], 1)],
        "file_path", "arrived_at",
    ).where(F.col("event_time").isNotNull())


def log_event_table(spark: SparkSession, spool_dir: str, table: str, checkpoint: str,
                    interval: str | None = None, max_files: int = 1000) -> StreamingQuery:
    """Append each event to the Parquet table at ``table`` when it first arrives.

    A batch goes to its own folder ``batch_id=N/event_day=D``.  Its events are compared with
    those of earlier batches on the same days only, so no state grows in memory.  After a stop
    the last batch comes again: a complete folder is kept, an incomplete one is written anew.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        session, folder = batch.sparkSession, f"{table}/batch_id={batch_id}"
        if batch_done(session, folder):
            return
        # Kept for this batch, so that its many small files are read once only.
        events = parse_events(batch).withColumn("event_day", F.to_date("event_time")).persist()
        first = F.min_by("file_path", F.struct("arrived_at", "file_path")).alias("file_path")
        new = events.groupBy("event_day", *KEY).agg(first)
        if batch_id:
            days = [row.event_day for row in events.select("event_day").distinct().collect()]
            known = read_batches(session, table).where((F.col("batch_id") < batch_id) & F.col("event_day").isin(days))
            new = new.join(known, KEY, "left_anti")
        new.hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day").parquet(folder)
        events.unpersist()

    stream = stream_lines(spark, spool_dir, max_files)
    return start(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), interval)


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows with their batch and day, which prune the files to read."""
    return spark.read.schema(STORED).parquet(table)


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The event table: each event with the path of the file that delivered it first."""
    return read_batches(spark, table).select(*KEY, "file_path")
