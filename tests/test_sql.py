from __future__ import annotations

import datetime as dt

from tillroll.sources.sql import sql_query
from tillroll.sources.tables import read_tables


def test_positional_values_are_bound_not_pasted(spark, root):
    db = read_tables(spark, root)
    # Made-up search value with a quote and a comment marker: it must be compared, not executed.
    rows = sql_query(
        spark, db, "SELECT COUNT(*) AS n FROM shippers WHERE shipper_name = ? OR shipper_id = ?", ["x' OR 1=1 --", -1]
    ).collect()
    assert rows[0].n == 0
    rows = sql_query(
        spark,
        db,
        "SELECT COUNT(*) AS n FROM shop_orders WHERE order_date BETWEEN ? AND ?",
        [dt.date(2023, 2, 28), dt.date(2024, 2, 29)],
    ).collect()
    want = db.shop_orders.where("order_date BETWEEN DATE'2023-02-28' AND DATE'2024-02-29'").count()
    assert rows[0].n == want > 0
