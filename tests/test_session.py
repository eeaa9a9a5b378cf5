"""Shuffles grow with the tables that are read."""

from __future__ import annotations

import pytest

from conftest import data_root
from tillroll import session
from tillroll.sources.tables import read_tables

SIZED = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")


@pytest.fixture
def partitions(spark):
    """The session's number of shuffle partitions; its settings are put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in SIZED}
    yield lambda: int(spark.conf.get("spark.sql.shuffle.partitions"))
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_reading_a_large_table_gives_shuffles_more_partitions(spark, partitions, monkeypatch):
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 10_000)
    before = partitions()
    db = read_tables(spark, data_root())
    assert partitions() > before
    # Repartitioning by number of the session shows what a shuffle gets.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert db.order_items.repartition("order_id").rdd.getNumPartitions() == partitions()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_partitions_follow_the_size_and_are_never_lowered(spark, partitions):
    session.size_shuffles(spark, 400 * 1024 * 1024)
    assert partitions() == 100
    session.size_shuffles(spark, 40 * 1024 * 1024)
    assert partitions() == 100


def test_small_tables_leave_the_session_alone(spark, partitions):
    before = [spark.conf.get(key, None) for key in SIZED]
    read_tables(spark, data_root())
    assert [spark.conf.get(key, None) for key in SIZED] == before
