"""Session construction and shared work folders.

Every job that writes files takes an explicit output path.  Runners that are called without
one put their output under the session's shared work folder, which is the cluster's
``spark.checkpoint.dir``.  Only when that setting is absent (a laptop or a test run) is a
private temporary folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


MIB = 1 << 20


def scale_settings(input_bytes: int, total_cores: int, partition_mib: int = 256) -> dict[str, str]:
    """Partition sizing for an input of ``input_bytes`` on ``total_cores`` executor cores.

    Scan splits and shuffle partitions target ``partition_mib`` each (so a task's share fits
    in executor memory with room for hash tables), never fewer than two waves of tasks;
    adaptive execution then coalesces small shuffle partitions and splits skewed ones at
    run time, so the static count only needs to be large enough.
    """
    target = partition_mib * MIB
    shuffle = max(2 * total_cores, -(-input_bytes // target))
    return {
        "spark.sql.files.maxPartitionBytes": f"{partition_mib}m",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_mib}m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * partition_mib}m",
    }


def build_session(
    master: str | None = None,
    app_name: str = "tallyspark",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time (timestamp parsing and ``timestamp_ntz`` conversion), adaptive query
    execution with partition coalescing and skew-join splitting, and no web UI.  For large
    inputs pass ``extra=scale_settings(input_bytes, cores)``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def list_in_few_tasks(spark: SparkSession, tasks: int = 32) -> None:
    """Let ``tasks`` tasks look up the files of an input, from now on in this session.

    By default Spark takes a task for each of up to 10,000 files or folders, which costs more than reading
    small files.  A session that has a setting of its own keeps it.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(tasks))


@contextmanager
def small_files_together(spark: SparkSession, open_cost: str = "2m") -> Iterator[None]:
    """Let a task read many small files, for the jobs that run inside the ``with`` block.

    By default Spark counts 4 MB for opening a file, so a task gets a few small files only and costs more than
    reading them.  Tasks still get no more than ``spark.sql.files.maxPartitionBytes``, and every core gets files.
    A lower cost saves more tasks, but each then needs more memory for what it gathers from its files.
    A session that has a setting of its own keeps it.
    """
    name = "spark.sql.files.openCostInBytes"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, open_cost)
    try:
        yield
    finally:
        spark.conf.unset(name)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or a checkpoint directory already set on the context).
    When neither exists, creates a private temporary folder and sets it as the checkpoint
    directory; on a cluster that is an error, as executors would not see each other's files.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id in _LOCAL_WORK_DIRS:
        return _LOCAL_WORK_DIRS[app_id]
    current = spark.sparkContext.getCheckpointDir()
    if current:
        base = current.rstrip("/").rsplit("/", 1)[0]
    elif not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        base = tempfile.mkdtemp(prefix="tallyspark-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    _LOCAL_WORK_DIRS[app_id] = base
    return base


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused output path under the work folder."""
    return f"{work_dir(spark)}/outputs/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable, shared target."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/checkpoints")


def materialize(df, name: str):
    """Write ``df`` once as Parquet to a new folder under the shared work folder and return
    it read back: the result is computed a single time, holds no executor memory, survives
    lost executors, and later plans start from the files instead of the whole lineage."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
