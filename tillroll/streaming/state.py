"""Shared pieces of the streaming jobs: sources, runs, and per-batch versioned state.

The streaming jobs keep their state as ordinary Parquet tables written from
``foreachBatch``. Batch ``N`` reads what batches before ``N`` wrote and writes
only its own folder. A micro-batch replayed after a failure reads the same
input files and so computes the same rows: if an attempt of it was already
committed (Spark's ``_SUCCESS`` marker is there) the write is skipped, otherwise
a new attempt folder is written. Readers only see committed attempts, so what a
failed attempt left behind counts for nothing. Together
with the query checkpoint, which records the committed batches, every change
is applied exactly once and none is skipped; nothing is ever deleted, and no
unbounded state lives in executor memory.

Why not the built-in state store: a re-sent line may arrive arbitrarily late,
so no watermark can ever expire a seen key, and ``dropDuplicates`` would keep
every line id of the whole history in the state store, checkpointed with
every batch. Distinct orders per product would also need a second stateful
operator after the de-duplication, which update mode does not allow. The
logs below hold the same information as ordinary tables, partitioned so that
a batch reads only the key buckets it touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.sources.paths import is_dir, matching
from tillroll.sources.tables import table_path


def stream_table(
    spark: SparkSession, root: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table under ``root`` read as a stream of arriving Parquet files.

    A table stored as a folder is watched as it is; a table stored as one file
    is watched through its parent folder, filtered to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def committed_attempts(spark: SparkSession, base: str, column: str) -> dict[int, str]:
    """The committed attempt folder of each batch under ``base/<column>=<batch>/attempt=<id>``, found by name."""
    found: dict[int, str] = {}
    for marker in sorted(matching(spark, f"{base}/{column}=*/attempt=*/_SUCCESS")):
        folder = marker.rsplit("/", 1)[0]
        found.setdefault(int(folder.rsplit("/", 2)[1].split("=")[1]), folder)
    return found


def write_once(df: DataFrame, base: str, column: str, batch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a new attempt of ``batch`` unless an earlier attempt already committed."""
    if matching(df.sparkSession, f"{base}/{column}={batch}/attempt=*/_SUCCESS"):
        return
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{base}/{column}={batch}/attempt={uuid.uuid4().hex}")


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_continuously(
    stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Keep processing new files every ``every``; returns the running query.

    The same batch function and checkpoint as ``run_to_end`` apply, so a job
    can be caught up with ``run_to_end`` and then left running, or the other
    way round.
    """
    return (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


class VersionedTable:
    """A table with one complete version per micro-batch under ``base/v=<batch>``."""

    def __init__(self, spark: SparkSession, base: str, schema: StructType):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, version: int) -> None:
        write_once(df, self.base, "v", version)

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (before batch ``before`` if given), or None when there is none."""
        versions = committed_attempts(self.spark, self.base, "v")
        newest = max((v for v in versions if before is None or v < before), default=None)
        return None if newest is None else self.spark.read.schema(self.schema).parquet(versions[newest])


class BatchLog:
    """An append-only table partitioned by batch: rows that batch ``N`` added live in ``batch=N``.

    ``schema`` is the schema of the rows written, partition columns included;
    reads use it (plus ``batch``), so a log whose batches were all empty still
    reads as an empty table.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.read_schema = StructType([*schema.fields, StructField("batch", LongType())])

    def _rows(self, wanted: Callable[[int], bool]) -> DataFrame | None:
        batches = committed_attempts(self.spark, self.base, "batch")
        paths = [path for batch, path in batches.items() if wanted(batch)]
        if not paths:
            return None
        return self.spark.read.schema(self.read_schema).option("basePath", self.base).parquet(*paths).drop("attempt")

    def before(self, batch_id: int) -> DataFrame | None:
        """Everything batches before ``batch_id`` added (None before the first write)."""
        return self._rows(lambda batch: batch < batch_id)

    def all(self) -> DataFrame | None:
        return self._rows(lambda batch: True)

    def of_batch(self, batch_id: int) -> DataFrame:
        """The rows batch ``batch_id`` wrote (read back, so they are not computed twice)."""
        return self._rows(lambda batch: batch == batch_id)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write this batch's rows under ``batch=<batch_id>``, once."""
        write_once(df, self.base, "batch", batch_id, self.partition_by)
