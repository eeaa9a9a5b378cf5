"""The edits of all directories against a step-by-step replay over all tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_root, duck, norm
from replay import blank, unique_by_seq
from tillroll.operators.directory import apply_directory_changes, directory_rows
from tillroll.schema import DIRECTORY_CHANGES, RETAIL_TABLES
from tillroll.sources.tables import read_changes, read_tables
from tillroll.streaming import jobs
from tillroll.streaming.state import stream_table

COLUMNS = {
    "categories": ("category_id", ["category_name"], ["label"]),
    "customers": ("customer_id", ["surname", "first_name", "patronymic", "customers_phone"], ["label", None, None, "detail"]),
    "shippers": ("shipper_id", ["shipper_name", "shipper_phone"], ["label", "detail"]),
    "storages": ("storage_id", ["storage_address"], ["label"]),
    "stores": ("store_id", ["store_name", "store_address"], ["label", "detail"]),
}


def records(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, (norm(v) for v in row))) for row in cur.fetchall()]


class Replay:
    """All tables as plain dicts, changed one edit at a time."""

    def __init__(self, con, changes=None):
        self.tables = {t: {r[key]: tuple(r[c] for c in cols) for r in records(con, f"SELECT * FROM {t}")} for t, (key, cols, _) in COLUMNS.items()}
        self.products = {r["product_id"]: r for r in records(con, "SELECT * FROM products")}
        self.orders = {r["order_id"]: r for r in records(con, "SELECT * FROM shop_orders")}
        self.lines = {r["item_id"]: r for r in records(con, "SELECT * FROM order_items")}
        self.next_key = {t: max(rows, default=0) for t, rows in self.tables.items()}
        self.rejected = set()
        for change in unique_by_seq(changes or records(con, "SELECT * FROM directory_changes")):
            if not self.apply(change):
                self.rejected.add(change["seq"])

    def blocked(self, target, k) -> bool:
        if target == "storages":
            held = {p for p, r in self.products.items() if r["storage_id"] == k}
            return any(line["product_id"] in held for line in self.lines.values())
        if target == "customers":
            return any(order["customer_id"] == k for order in self.orders.values())
        return target != "stores" and any(product[COLUMNS[target][0]] == k for product in self.products.values())

    def delete(self, target, k):
        del self.tables[target][k]
        if target == "storages":
            self.products = {p: r for p, r in self.products.items() if r["storage_id"] != k}
        if target == "stores":
            gone = {o for o, r in self.orders.items() if r["store_id"] == k}
            self.orders = {o: r for o, r in self.orders.items() if o not in gone}
            self.lines = {i: r for i, r in self.lines.items() if r["order_id"] not in gone}

    def apply(self, change) -> bool:
        target, op, k = change["target"], change["op"], change["row_key"]
        table, sources = self.tables[target], COLUMNS[target][2]
        new = tuple(change[s] if s else None for s in sources)
        if op == "insert":
            if blank(change["label"]):
                return False
            self.next_key[target] += 1
            table[self.next_key[target]] = new
            return True
        if k not in table or op == "update" and target in ("categories", "customers") and blank(change["label"]):
            return False
        if op == "update":
            table[k] = tuple(n if s else o for n, o, s in zip(new, table[k], sources))
            return True
        if self.blocked(target, k):
            return False
        self.delete(target, k)
        return True

    def check(self, db, outcomes):
        for target, (key, cols, _) in COLUMNS.items():
            assert {r[key]: tuple(r[c] for c in cols) for r in db.table(target).collect()} == self.tables[target], target
        for table, key, want in (("products", "product_id", self.products), ("shop_orders", "order_id", self.orders), ("order_items", "item_id", self.lines)):
            assert {r[0] for r in db.table(table).select(key).collect()} == set(want), table
        assert {r.seq for r in outcomes.where("outcome = 'rejected'").collect()} == self.rejected


def test_directories_match_replay(spark, root):
    result = apply_directory_changes(read_tables(spark, root), read_changes(spark, root, "directory_changes"))
    Replay(duck(root)).check(result.db, result.outcomes)


def freeing_changes(con):
    """Made-up deletes over the odd tables: everything is tried before, between and after the deletes that make room for it."""
    keys = {t: [r[0] for r in con.execute(f"SELECT {key} FROM {t} ORDER BY 1").fetchall()] for t, (key, *_) in COLUMNS.items()}
    deletes = lambda t: [(t, k) for k in keys[t]]
    waiting = deletes("customers") + deletes("storages") + deletes("categories") + deletes("shippers")
    stores = deletes("stores")
    order = waiting + stores[::2] + waiting + [("stores", -1)] + stores[1::2] + waiting
    return [{"seq": i, "target": t, "op": "delete", "row_key": k, "label": None, "detail": None, "changed_at": None} for i, (t, k) in enumerate(order, 1)]


def test_deletes_make_room_for_later_ones(spark):
    root = data_root("odd")
    changes = freeing_changes(duck(root))
    result = apply_directory_changes(read_tables(spark, root), spark.createDataFrame([tuple(c.values()) for c in changes], DIRECTORY_CHANGES))
    replay = Replay(duck(root), changes)
    replay.check(result.db, result.outcomes)
    assert not replay.tables["stores"] and 0 < len(replay.rejected) < len(changes)


@pytest.mark.parametrize("backwards", [False, True])
def test_streamed_directory_changes_do_not_depend_on_batches(spark, backwards):
    root = data_root("odd")
    table = pq.read_table(os.path.join(root, "directory_changes.parquet"))
    table = table.sort_by([("seq", "descending")]) if backwards else table
    half = table.num_rows // 2
    folder, state = tempfile.mkdtemp(prefix="tillroll-stream-src-"), tempfile.mkdtemp(prefix="tillroll-stream-state-")
    os.makedirs(f"{folder}/directory_changes.parquet")
    run = lambda db: jobs.apply_directory_changes_stream(spark, stream_table(spark, folder, "directory_changes", DIRECTORY_CHANGES, 1), db, state)
    db = read_tables(spark, root)
    pq.write_table(table.slice(0, half), f"{folder}/directory_changes.parquet/a.parquet")
    run(db)
    pq.write_table(pa.concat_tables([table.slice(half), table.slice(0, 5)]), f"{folder}/directory_changes.parquet/b.parquet")
    emptied = db.with_tables(**{name: db.table(name).limit(0) for name in RETAIL_TABLES})
    got = sorted(map(tuple, run(emptied).collect()), key=str)
    want = apply_directory_changes(db, read_changes(spark, root, "directory_changes"))
    assert got == sorted(map(tuple, directory_rows(want.db).collect()), key=str)
    assert got == sorted(map(tuple, run(emptied).collect()), key=str)
    assert jobs.applied_directory_changes(spark, state).where("outcome = 'rejected' and reason is null").count() == 0
