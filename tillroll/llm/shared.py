"""What the corpus operators share: reading documents, cutting lineage and hashing words."""

from __future__ import annotations

import tempfile
from contextlib import contextmanager

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Queries planned within remove their shuffle files as soon as they end."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later reads neither recompute it nor depend on the executors that made it,
    so the files shuffled on the way are removed at once.
    A local session without a checkpoint folder gets one of its own.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that every node can read")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoints-"))
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()


def id_remainder(column: str, divisor: int):
    """``crc32`` of the id written as text, modulo ``divisor``; a null id counts as the empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def text_bytes(value: str | None) -> bytes:
    return b"" if value is None else value.encode("utf-8", "surrogatepass")


def split_words(value: str | None) -> list[bytes]:
    """The words of a text: maximal runs without ASCII white space (space, tab to carriage return)."""
    return text_bytes(value).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
