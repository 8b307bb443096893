"""The event table over log files dropped one after the other (all lines are made up)."""

import os

from tallyspark.streaming.events import log_event_table, read_events

LINES = {
    "a.log": ["2024-03-01T10:00:00Z web-1 INFO started", "2024-03-01T10:00:00Z web-1 INFO started", "no event", "", "2024-03-01T10:00:01Z web-1 WARN"],
    "b.log": ["2024-03-01T10:00:00Z web-1 INFO started", "2024-03-02T10:00:00Z web-2 INFO  two  spaces ", "2024-13-01T10:00:00Z web-1 INFO x"],
    "c.log": ["2024-03-02T10:00:00Z  INFO no host", "2024-03-01T10:00:01Z web-1 WARN ", "2024-03-01T10:00:00Z web-1 INFO Started"],
}


def drop(folder, name, lines, at):
    path = os.path.join(folder, name)
    with open(path + ".tmp", "w") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path + ".tmp", (at, at))
    os.rename(path + ".tmp", path)


def test_each_event_is_stored_once(spark, scratch_dir):
    spool, table, checkpoint = (os.path.join(scratch_dir, n) for n in ("spool", "table", "checkpoint"))
    os.mkdir(spool)

    def run():
        log_event_table(spark, spool, table, checkpoint, max_files=1).awaitTermination()
        return sorted((str(r.event_time), r.host, r.level, r.message, os.path.basename(r.file_path)) for r in read_events(spark, table).collect())

    for i, name in enumerate(["a.log", "b.log"]):
        drop(spool, name, LINES[name], 1_700_000_000 + i)
    run()
    drop(spool, "c.log", LINES["c.log"], 1_700_000_100)
    found = run()
    assert found == [
        ("2024-03-01 10:00:00", "web-1", "INFO", "Started", "c.log"),
        ("2024-03-01 10:00:00", "web-1", "INFO", "started", "a.log"),
        ("2024-03-01 10:00:01", "web-1", "WARN", "", "a.log"),
        ("2024-03-02 10:00:00", "web-2", "INFO", " two  spaces ", "b.log"),
    ]
    for i, name in enumerate(LINES):
        drop(spool, f"again-{name}", LINES[name], 1_700_000_200 + i)
    assert run() == found


def test_a_batch_reads_its_files_once(spark, scratch_dir):
    spool, table, checkpoint = (os.path.join(scratch_dir, n) for n in ("spool", "table", "checkpoint"))
    os.mkdir(spool)
    for i, name in enumerate(LINES):
        drop(spool, name, LINES[name], 1_700_000_000 + i)
    query = log_event_table(spark, spool, table, checkpoint, max_files=1)
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == sum(map(len, LINES.values()))
