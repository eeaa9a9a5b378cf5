from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, duck_rows, spark_rows
from tillroll.operators import maintenance_sql as q
from tillroll.plans import maintenance as m

CASES = [
    (m.validate_products_job, q.VALIDATE_PRODUCTS_SQL),
    (m.validate_required_name_job, q.VALIDATE_REQUIRED_NAME_SQL),
    (m.validate_new_master_job, q.VALIDATE_NEW_MASTER_SQL),
    (m.insert_products_job, q.INSERT_PRODUCTS_SQL),
    (m.update_products_job, q.UPDATE_PRODUCTS_SQL),
    (m.delete_products_restrict_job, q.DELETE_PRODUCTS_RESTRICT_SQL),
    (m.create_orders_job, q.CREATE_ORDERS_SQL),
    (m.add_store_orders_job, q.ADD_STORE_ORDERS_SQL),
    (m.add_order_items_job, q.ADD_ORDER_ITEMS_SQL),
    (m.add_shipper_products_job, q.ADD_SHIPPER_PRODUCTS_SQL),
    (m.add_storage_products_job, q.ADD_STORAGE_PRODUCTS_SQL),
    (m.delete_orders_cascade_job, q.DELETE_ORDERS_CASCADE_SQL),
    (m.delete_stores_cascade_job, q.DELETE_STORES_CASCADE_SQL),
    (m.delete_storages_cascade_job, q.DELETE_STORAGES_CASCADE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_maintenance_matches_reference_sql(spark, root, job, sql):
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), sql)
    # A whole new table has no order of its own; lists of changes come in theirs.
    assert_same_rows(got, want, ordered=job is not m.update_products_job)
