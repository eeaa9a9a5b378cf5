from __future__ import annotations

import pytest

from conftest import duck, norm
from replay import blank, product_fields, replay, today, unique_by_seq
from tillroll.plans import maintenance


def records(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, (norm(v) for v in row))) for row in cur.fetchall()]


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_apply_product_changes_matches_replay(spark, root, con):
    products = {r["product_id"]: tuple(list(r.values())[1:]) for r in records(con, "SELECT * FROM products")}
    used = {r["product_id"] for r in records(con, "SELECT DISTINCT product_id FROM order_items")}
    chs = [dict(r, key=r["product_id"]) for r in records(con, "SELECT * FROM product_changes")]
    want = replay(products, chs, product_fields, used)
    got = {r[0]: tuple(norm(v) for v in r[1:]) for r in maintenance.apply_product_changes_job(spark, root).collect()}
    assert got == want


def test_update_products_matches_replay(spark, root, con):
    products = {r["product_id"]: tuple(list(r.values())[1:]) for r in records(con, "SELECT * FROM products")}
    chs = [dict(r, key=r["product_id"]) for r in records(con, "SELECT * FROM product_changes")]
    want = replay(products, chs, product_fields, set(), only_ops=("update",))
    got = {r[0]: tuple(norm(v) for v in r[1:]) for r in maintenance.update_products_job(spark, root).collect()}
    assert got == want


def test_insert_products_numbers_valid_inserts(spark, root, con):
    top = con.execute("SELECT max(product_id) FROM products").fetchall()[0][0]
    chs = [dict(r, key=None) for r in records(con, "SELECT * FROM product_changes WHERE op = 'insert'")]
    want, n = [], 0
    for ch in unique_by_seq(chs):
        ok, values = product_fields(ch)
        if ok:
            n += 1
            want.append((ch["seq"], top + n, *values))
    got = [tuple(norm(v) for v in r) for r in maintenance.insert_products_job(spark, root).collect()]
    assert got == want


def _directory(con, target, key, cols):
    rows = records(con, f"SELECT * FROM {target}")
    return {r[key]: tuple(r[c] for c in cols) for r in rows}


def test_apply_category_changes_matches_replay(spark, root, con):
    cats = _directory(con, "categories", "category_id", ["category_name"])
    used = {r["category_id"] for r in records(con, "SELECT DISTINCT category_id FROM products")}
    chs = [
        dict(r, key=r["row_key"])
        for r in records(con, "SELECT * FROM directory_changes WHERE target = 'categories'")
    ]
    want = replay(cats, chs, lambda ch: (not blank(ch["label"]), (ch["label"],)), used)
    got = {r[0]: (r[1],) for r in maintenance.apply_category_changes_job(spark, root).collect()}
    assert got == want


def test_apply_customer_changes_matches_replay(spark, root, con):
    cols = ["surname", "first_name", "patronymic", "customers_phone"]
    customers = _directory(con, "customers", "customer_id", cols)
    used = {r["customer_id"] for r in records(con, "SELECT DISTINCT customer_id FROM shop_orders")}
    chs = [
        dict(r, key=r["row_key"])
        for r in records(con, "SELECT * FROM directory_changes WHERE target = 'customers'")
    ]

    # An update keeps first name and patronymic; replay it by hand.
    table = dict(customers)
    next_key = max(table, default=0)
    for ch in unique_by_seq(chs):
        k, op = ch["key"], ch["op"]
        if op == "insert" and not blank(ch["label"]):
            next_key += 1
            table[next_key] = (ch["label"], None, None, ch["detail"])
        elif op == "update" and not blank(ch["label"]) and k in table:
            old = table[k]
            table[k] = (ch["label"], old[1], old[2], ch["detail"])
        elif op == "delete" and k in table and k not in used:
            del table[k]
    got = {r[0]: tuple(r[1:]) for r in maintenance.apply_customer_changes_job(spark, root).collect()}
    assert got == table


def test_save_orders_with_lines_matches_replay(spark, root, con):
    orders = {
        r["order_id"]: (r["order_date"], r["customer_id"], r["store_id"])
        for r in records(con, "SELECT * FROM shop_orders")
    }
    lines = {
        r["item_id"]: (r["quantity"], r["product_id"], r["order_id"])
        for r in records(con, "SELECT DISTINCT * FROM order_items")
    }
    products = {r["product_id"] for r in records(con, "SELECT product_id FROM products")}
    top_order = max(orders)
    temp = {}
    n = 0
    for ch in unique_by_seq(records(con, "SELECT * FROM order_changes")):
        k, op = ch["order_id"], ch["op"]
        if op == "insert":
            n += 1
            new_id = top_order + n
            orders[new_id] = (ch["order_date"] or today(), ch["customer_id"], ch["store_id"])
            if k is not None:
                temp[k] = new_id
        elif op == "update" and k in orders:
            orders[k] = (ch["order_date"], ch["customer_id"], ch["store_id"])
        elif op == "delete" and k in orders:
            del orders[k]
            lines = {i: v for i, v in lines.items() if v[2] != k}
    top_item = con.execute("SELECT max(item_id) FROM order_items").fetchall()[0][0]
    n = 0
    for ch in unique_by_seq(records(con, "SELECT * FROM order_item_changes")):
        k, op = ch["item_id"], ch["op"]
        order_id = ch["order_id"]
        if op == "insert" and order_id is not None and order_id < 0:
            order_id = temp.get(order_id)
        ok = order_id in orders and ch["product_id"] in products
        if op == "insert" and ok:
            n += 1
            qty = ch["quantity"] if ch["quantity"] is not None else 1
            lines[top_item + n] = (qty, ch["product_id"], order_id)
        elif op == "update" and ok and k in lines:
            lines[k] = (ch["quantity"], ch["product_id"], order_id)
        elif op == "delete" and k in lines:
            del lines[k]
    got = {r[0]: tuple(r[1:]) for r in maintenance.save_orders_with_lines_job(spark, root).collect()}
    assert got == lines
