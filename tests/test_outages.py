"""Outage alarms against a file-by-file replay, and unchanged lines in the spool (all lines are made up)."""

import os
import random
from datetime import datetime, timedelta

import pytest

from tallyspark.streaming import outages, spool
from tests.test_event_table import drop

HOUR = timedelta(hours=1)


def replay(files):
    """Hosts' outages when one file after the other is read."""
    kept, alarms, mark, latest = {}, {}, None, None
    for name, events in files:
        for host, ts in events:
            if mark is None or ts >= mark:
                kept.setdefault(host, set()).add(ts)
        latest = max([ts for _, ts in events] + ([latest] if latest else []), default=None)
        mark = latest - HOUR if latest else None
        for host, times in kept.items():
            for ts in times:
                if mark > ts + HOUR and not any(ts < t <= ts + HOUR for t in times):
                    alarms.setdefault((host, ts), name)
    return {(host, ts, name) for (host, ts), name in alarms.items()}


@pytest.mark.parametrize("max_files", [1, 4])
def test_alarms_equal_a_replay_also_after_restarts(spark, scratch_dir, max_files):
    pick, start, files = random.Random(max_files), datetime(2024, 3, 1), []
    folder, out = os.path.join(scratch_dir, "spool"), os.path.join(scratch_dir, "out")
    os.mkdir(folder)
    for i in range(12):
        times = [start + timedelta(minutes=40 * i + 10 * pick.randint(-14, 4)) for _ in range(pick.randint(0, 6))]
        files.append((f"{i:02}.log", [(pick.choice("abc"), t) for t in times]))
        lines = [f"{t:%Y-%m-%dT%H:%M:%SZ} {host} INFO up" for host, t in files[-1][1]] + ["", "no event", "2024-03-09T00:00:00Z"]
        drop(folder, files[-1][0], lines + lines[:1], 1_700_000_000 + i)
        if i in (5, 8, 11):
            outages.outage_alarms(spark, folder, out, f"{out}/checkpoint", max_files=max_files).awaitTermination()
    rows = [(r.host, r.last_seen, os.path.basename(r.alarmed_by)) for r in outages.read_alarms(spark, out).collect()]
    assert len(rows) == len(set(rows)) > 5 and set(rows) == replay(files)


def test_carriage_returns_stay_in_their_lines(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "spool"), os.path.join(scratch_dir, "out")
    os.mkdir(folder)
    lines = ["a\rb", "ends\r", "", "\r"]
    with open(os.path.join(folder, "x.log"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    spool.await_all(spool.ingest_spool(spark, folder, out, f"{out}/checkpoints"))
    assert sorted(r.value for r in spark.read.option("lineSep", "\n").text(f"{out}/events").collect()) == sorted(lines)


def test_a_batch_reads_its_files_once(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "spool"), os.path.join(scratch_dir, "out")
    os.mkdir(folder)
    for i in range(4):
        drop(folder, f"{i}.log", [f"2024-03-01T{5 * i:02}:00:00Z web-{i} INFO up", "no event"], 1_700_000_000 + i)
    query = outages.outage_alarms(spark, folder, out, f"{out}/checkpoint", max_files=2)
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 8
