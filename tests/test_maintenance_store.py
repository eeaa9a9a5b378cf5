"""What maintenance jobs leave in the snapshot store: new tables, added rows and refused entries."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import data_root
from test_plans import plan_text
from tillroll.plans import maintenance as m
from tillroll.sources.sinks import SnapshotStore
from tillroll.sources.tables import read_tables


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="tillroll-store-"), source=data_root("odd"))


def run(spark, job, store):
    return job(spark, store.source, store.base)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job", [m.validate_products_job, m.validate_required_name_job, m.validate_new_master_job])
def test_entries_are_stored_apart(spark, store, job):
    checked = run(spark, job, store)
    assert rows(store.read("valid")) == rows(checked.where("valid"))
    assert rows(store.read("rejected")) == rows(checked.where("not valid")) != []


REFUSING = {
    m.insert_products_job: "products",
    m.update_products_job: "products",
    m.apply_product_changes_job: "products",
    m.apply_category_changes_job: "categories",
    m.apply_customer_changes_job: "customers",
    m.save_orders_with_lines_job: "order_items",
    m.add_order_items_job: "order_items",
}


@pytest.mark.parametrize("job,table", REFUSING.items(), ids=[j.__name__ for j in REFUSING])
def test_refused_changes_have_a_reason_and_the_table_is_new(spark, store, job, table):
    before = rows(store.read(table))
    returned = run(spark, job, store)
    rejected = store.read("rejected")
    assert rejected.count() > 0
    assert rejected.where("reason is null").count() == 0
    after = rows(store.read(table))
    assert after != before
    if returned.columns == store.read(table).columns:
        assert after == rows(returned)


def test_stores_to_delete_are_read_back_at_their_true_size(spark, store, monkeypatch):
    given, delete = [], m.cascade.delete_stores_cascade
    monkeypatch.setattr(m.cascade, "delete_stores_cascade", lambda db, keys: given.append(keys) or delete(db, keys))
    removed = run(spark, m.delete_stores_cascade_job, store)
    # Neither filtered nor made distinct anew for each table that loses rows.
    assert "Exchange" not in plan_text(given[0]) and "Filter" not in plan_text(given[0])
    changes = spark.read.parquet(os.path.join(store.source, "directory_changes.parquet"))
    wanted = {r.row_key for r in changes.where("target = 'stores' and op = 'delete' and row_key is not null").collect()}
    assert {r.row_key for r in given[0].collect()} == wanted
    assert not wanted & {r.store_id for r in store.read("shop_orders").collect()}
    assert removed.where("table_name = 'shop_orders'").count() > 0


ADDING = {
    m.create_orders_job: "shop_orders",
    m.add_store_orders_job: "shop_orders",
    m.add_order_items_job: "order_items",
    m.insert_products_job: "products",
    m.add_shipper_products_job: "products",
}


@pytest.mark.parametrize("job,table", ADDING.items(), ids=[j.__name__ for j in ADDING])
def test_only_new_rows_are_written_and_the_next_read_sees_all(spark, store, job, table):
    old = read_tables(spark, store.source).table(table)
    added = run(spark, job, store)
    if "reason" in added.columns:
        added = added.where("reason is null")
    added = added.select(*old.columns)
    assert os.listdir(os.path.join(store.base, table)) == ["add=0"]
    assert rows(spark.read.parquet(os.path.join(store.base, table, "add=0"))) == rows(added) != []
    assert rows(store.read(table)) == rows(old.unionByName(added))


def test_a_later_job_goes_on_from_the_stored_tables(spark, store):
    first = run(spark, m.create_orders_job, store).agg({"order_id": "max"}).first()[0]
    assert run(spark, m.create_orders_job, store).agg({"order_id": "min"}).first()[0] == first + 1


def test_tables_written_together_appear_together(spark, store):
    new = spark.createDataFrame([(1,)], "k long")
    broken = new.selectExpr("raise_error('stop') AS k")
    store.write_together({"a": new, "b": new})
    with pytest.raises(Exception, match="stop"):
        store.write_together({"a": new.union(new), "b": broken})
    assert store.read("a").count() == 1
    store.append("a", new)
    assert store.read("a").count() == 2
    store.write("a", new)
    assert store.read("a").count() == 1
