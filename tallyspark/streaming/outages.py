"""Alarms for hosts whose log falls silent, while log files keep arriving in a spool directory.

The watermark after a file is the largest event time so far minus the allowed lateness; events below
the watermark that held when their file arrived are late and dropped.  A host's event is its last one
before an outage if none follows within the allowed silence.  That is certain once the watermark is past
the end of this time, and the file that moved it there raises the alarm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.streaming.spool import batch_done, event_time, start, stream_lines

ALARM = "host string, last_seen timestamp_ntz, alarmed_by string"
STATE = "host string, ts timestamp_ntz, watermark timestamp_ntz"


def _seconds(n: int) -> Column:
    return F.make_dt_interval(secs=F.lit(n))


def _largest(rows: DataFrame, column: str) -> Column:
    """The largest time in ``column`` as a literal, null if there is none."""
    return F.lit(rows.agg(F.max(column).cast("string")).first()[0]).cast("timestamp_ntz")


def outage_alarms(spark: SparkSession, spool_dir: str, out: str, checkpoint: str, silence_seconds: int = 3600,
                  lateness_seconds: int = 3600, interval: str | None = None, max_files: int = 1000) -> StreamingQuery:
    """Write each outage once below ``out``; `read_alarms` gives them.

    A batch takes up to ``max_files`` files in the order of their arrival, then path, with the result that
    one file at a time would have.  Between batches it keeps, for each host, the events whose silence may
    still last and those that a late event could precede: a table ``state/batch_id=N`` that grows with the
    hosts and not with the log.  A batch writes its state, then its alarms.  After a stop the last batch
    comes again with the same files; it is skipped if its alarms are complete and else written anew from the
    state before it, so no alarm is lost or repeated.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        alarms, state = f"{out}/alarms/batch_id={batch_id}", f"{out}/state/batch_id={batch_id}"
        if batch_done(session, alarms):
            return
        before = session.read.schema(STATE).parquet(f"{out}/state/batch_id={batch_id - 1}") if batch_id else session.createDataFrame([], STATE)
        known = _largest(before, "watermark")
        line = F.col("line")
        events = batch.select("file_path", "arrived_at", event_time(line).alias("ts"), F.get(F.split(line, " ", 3), 1).alias("host"))
        # Kept for this batch, so that its many small files are read once only.
        events = events.where("ts is not null and host != ''").persist()

        # One row for each file of the batch: the watermarks before and after it.
        order = Window.orderBy("arrived_at", "file_path")

        def watermark(last: int) -> Column:
            seen = F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, last))
            return F.greatest(known, seen - _seconds(lateness_seconds))

        events.groupBy("file_path", "arrived_at").agg(F.max("ts").alias("latest"), F.min("ts").alias("earliest")).select(
            "file_path", "earliest", watermark(-1).alias("before"), watermark(0).alias("after")
        ).write.mode("overwrite").parquet(f"{out}/files/batch_id={batch_id}")
        files = session.read.parquet(f"{out}/files/batch_id={batch_id}")
        now = F.greatest(_largest(files, "after"), known)

        kept = events.join(F.broadcast(files), "file_path").where("before is null or ts >= before")
        seen = kept.select("host", "ts").unionByName(before.where("host is not null").select("host", "ts")).distinct()
        silent_from = F.col("ts") + _seconds(silence_seconds)
        following = F.lead("ts").over(Window.partitionBy("host").orderBy("ts"))
        judged = seen.withColumn("silent", F.coalesce(following > silent_from, F.lit(True)))
        undecided = (F.col("silent") & (silent_from >= now)) | (F.col("ts") >= now)
        mark = session.range(1).select(F.lit(None).cast("string").alias("host"), F.lit(None).cast("timestamp_ntz").alias("ts"))
        judged.where(undecided).select("host", "ts").unionByName(mark).withColumn("watermark", now).write.mode("overwrite").parquet(state)

        passed = (F.col("after") > silent_from) & (F.col("before").isNull() | (F.col("before") <= silent_from))
        # By the days that each file's watermark passes, so that an outage meets the files of one day only.
        first = F.coalesce("before", F.col("earliest") + _seconds(silence_seconds))
        days = F.sequence(F.to_date(F.least(first, "after")), F.to_date("after"))
        moved = files.where("before is null or after > before").withColumn("day", F.explode(days))
        silent = judged.where(F.col("silent") & (silent_from < now)).withColumn("day", F.to_date(silent_from))
        silent.join(F.broadcast(moved), (silent["day"] == moved["day"]) & passed).select(
            "host", F.col("ts").alias("last_seen"), F.col("file_path").alias("alarmed_by")
        ).write.mode("overwrite").parquet(alarms)
        events.unpersist()

    stream = stream_lines(spark, spool_dir, max_files)
    return start(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), interval)


def read_alarms(spark: SparkSession, out: str) -> DataFrame:
    """``host, last_seen, alarmed_by`` of every outage so far; the last is the path of a file."""
    return spark.read.schema(ALARM).parquet(f"{out}/alarms").select("host", "last_seen", "alarmed_by")
