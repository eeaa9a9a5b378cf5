"""Session settings and shared storage locations.

The settings matter at scale: adaptive execution re-plans joins from runtime
sizes (broadcasting only sides that turn out small), coalesces tiny shuffle
partitions and splits skewed ones, which is what keeps the hot product of the
order lines from landing in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Compressed bytes for one task. Order lines take about ten bytes each on disk and in a
# shuffle, and up to several hundred in a task's sorts and aggregations.
STORED_BYTES_PER_PARTITION = 4 * 1024 * 1024
SHUFFLED_BYTES_PER_TASK = 8 * 1024 * 1024
SCANNED_BYTES_PER_TASK = 16 * 1024 * 1024


def size_shuffles(spark: SparkSession, stored: int) -> None:
    """Set up the session so that tasks stay small over a table of ``stored`` bytes.

    With a fixed number of shuffle partitions, or with small ones merged up to Spark's
    usual 64 MB, the memory of a task grows with the table. The number of partitions is
    only ever raised; adaptive execution merges those that turn out small. A table
    that fits one partition leaves the session as it is.
    """
    partitions = -(-stored // STORED_BYTES_PER_PARTITION)
    if partitions <= 1:
        return
    spark.conf.set("spark.sql.files.maxPartitionBytes", f"{SCANNED_BYTES_PER_TASK}b")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{SHUFFLED_BYTES_PER_TASK}b")
    if partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep streaming state put it below this folder.
    A session without one is a configuration error: a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every node can read"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tillroll/{purpose}-{uuid.uuid4().hex}"
