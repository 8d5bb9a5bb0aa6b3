"""Session settings and the shared storage folder used to cut lineage."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock for zone-less timestamps, adaptive
# execution with skew splitting, and no web interface.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "verdant") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and call ``DataFrame.checkpoint`` there, so
    it must be storage every executor can reach. A session without it is refused,
    unless it runs in one process: then a new temporary folder takes its place.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="verdant-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call SparkContext.setCheckpointDir) before running the jobs"
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared folder for one intermediate table."""
    return f"{shared_folder(spark)}/verdant-{label}-{uuid.uuid4().hex}"


_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_PER_PARTITION = 4 << 20
# What one task reads of stored files, and of a shuffle whose partitions are joined.
_TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def target_partitions(spark: SparkSession) -> int:
    """Partition count for range-partitioned steps: the session's shuffle width."""
    return max(1, int(spark.conf.get(_FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions", "200")))


def fit_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Let shuffles start with a partition for every 4 MB of stored input, if the session has fewer.

    So a task's share stays small enough to be sorted in memory however large the input is. Adaptive execution joins
    partitions that turn out small. Stored tables pack several million rows into Spark's usual 128 MB of a file, more
    than a task can group or shuffle without spilling, so tasks read less at once unless the session says how much.
    """
    for key, size in _TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    wanted = input_bytes // _INPUT_PER_PARTITION
    if wanted > target_partitions(spark):
        spark.conf.set(_FIRST_PARTITIONS, str(wanted))
