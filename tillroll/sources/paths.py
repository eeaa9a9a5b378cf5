"""Path checks on the cluster's file system (HDFS, object stores or local), through Hadoop's FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files below a folder."""
    hpath, fs = _filesystem(spark, path)
    return fs.getContentSummary(hpath).getLength()


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, such as a marker."""
    hpath, fs = _filesystem(spark, path)
    fs.create(hpath).close()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    hpath, fs = _filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, from one listing."""
    hpath, fs = _filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hpath) or []]
