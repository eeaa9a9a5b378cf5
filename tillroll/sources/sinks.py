"""Persisting tables: every write goes to a new folder, never over its input.

Parquet has no in-place update, so a changed table is written whole to a
fresh location; the previous snapshot stays readable until the caller switches
to the new one. Spark's commit protocol makes a folder visible to readers only
once its job has committed, so a failed write leaves no partial table behind
the reader's back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.schema import RETAIL_TABLES
from tillroll.sources.paths import child_names, create_empty, exists, matching
from tillroll.sources.tables import RetailTables, scan_table, table_path


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to ``path``, which must not exist yet; return ``path``."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new location and return the table read back from it."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_each(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> dict[str, DataFrame]:
    """Write each table under ``base/<name>`` and return them read back."""
    return {name: write_snapshot(spark, df, f"{base}/{name}") for name, df in tables.items()}


RUN_COMPLETE = "_COMPLETE"


def publish_run(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> str:
    """Write ``tables`` below a new folder ``base/run=<n>`` and return it; any job can read it as its root.

    The run counts once its last table is complete, so readers that ask
    ``latest_run`` take all tables of a run or none. One writer is assumed.
    """
    numbers = [int(name.removeprefix("run=")) for name in child_names(spark, base) if name.startswith("run=")]
    path = f"{base}/run={max(numbers, default=-1) + 1}"
    for name, df in tables.items():
        write_table(df, table_path(path, name))
    create_empty(spark, f"{path}/{RUN_COMPLETE}")
    return path


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest complete run below ``base``, or None."""
    complete = [path.rsplit("/", 1)[0] for path in matching(spark, f"{base}/run=*/{RUN_COMPLETE}")]
    return max(complete, key=lambda path: int(path.rsplit("=", 1)[1]), default=None)


class SnapshotStore:
    """Tables kept as numbered versions below ``base/<name>``; readers see the newest committed state.

    ``v=<n>`` holds a whole table, ``add=<n>`` rows added to the version before
    it, so adding a few rows does not rewrite the table. No write touches an
    older folder. A folder counts only once Spark's ``_SUCCESS`` marker is in it,
    so a write that fails half-way changes nothing for readers. One writer per
    table is assumed.

    With ``source``, a table that has no whole version yet starts as the one
    stored under that folder.
    """

    def __init__(self, spark: SparkSession, base: str, source: str | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.source = source

    def _table_dir(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _folders(self, name: str) -> list[tuple[int, str]]:
        """``(number, kind)`` of every folder of a table, committed or not, oldest first."""
        parts = [f.partition("=") for f in child_names(self.spark, self._table_dir(name))]
        return sorted((int(n), kind) for kind, _, n in parts if kind in ("v", "add") and n.isdigit())

    def _committed(self, name: str) -> list[tuple[int, str]]:
        table_dir = self._table_dir(name)
        return [(n, kind) for n, kind in self._folders(name) if exists(self.spark, f"{table_dir}/{kind}={n}/_SUCCESS")]

    def _next_path(self, name: str, kind: str) -> str:
        newest = max((n for n, _ in self._folders(name)), default=-1)
        return f"{self._table_dir(name)}/{kind}={newest + 1}"

    def versions(self, name: str) -> list[int]:
        """Committed whole versions of ``name``, oldest first."""
        return [n for n, kind in self._committed(name) if kind == "v"]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next whole version of ``name`` and return it read back."""
        return write_snapshot(self.spark, df, self._next_path(name, "v"))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to the current state of ``name`` and return just them, read back."""
        return write_snapshot(self.spark, df, self._next_path(name, "add"))

    def write_together(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write whole versions of several tables, and commit them only once all are complete."""
        paths = {name: self._next_path(name, "v") for name in tables}
        for name, df in tables.items():
            df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(paths[name])
        for path in paths.values():
            create_empty(self.spark, f"{path}/_SUCCESS")
        return {name: self.spark.read.schema(df.schema).parquet(paths[name]) for name, df in tables.items()}

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The current state of ``name``: its newest whole version and the rows added since."""
        committed = self._committed(name)
        whole = max((n for n, kind in committed if kind == "v"), default=None)
        if whole is None and self.source is None:
            raise FileNotFoundError(f"no committed snapshot of {name} under {self.base}")
        paths = [f"{self._table_dir(name)}/{kind}={n}" for n, kind in committed if whole is None or n >= whole]
        first = scan_table(self.spark, self.source, name) if whole is None else None
        schema = schema or (first.schema if first else None)
        if not paths:
            return first
        stored = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*paths)
        return first.unionByName(stored) if first else stored

    def read_tables(self) -> RetailTables:
        """The current state of all retail tables."""
        return RetailTables(**{name: self.read(name, schema) for name, schema in RETAIL_TABLES.items()})
