"""Prices over time, and sales at the prices of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.changes import parsed_product_changes
from tillroll.operators.sales import sale_lines
from tillroll.schema import AMOUNT
from tillroll.sources.tables import RetailTables


def price_changes(products: DataFrame, product_changes: DataFrame) -> DataFrame:
    """``product_id``, ``since`` and ``changed`` (a struct with the ``price``, which may be NULL): the last valid edit of each day.

    Days are those of the session's time zone.
    """
    sent = product_changes.where("op = 'update'")
    valid = parsed_product_changes(sent).where(F.col("reason").isNull()).select("seq", "product_id", "price")
    times = sent.select("seq", "changed_at").dropDuplicates(["seq"])
    edits = valid.join(times, "seq").join(products.select("product_id"), "product_id", "left_semi")
    last = F.max_by(F.struct("price"), F.struct("changed_at", "seq"))
    return edits.groupBy("product_id", F.to_date("changed_at").alias("since")).agg(last.alias("changed"))


def price_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Each price of each product with its ``first_day`` and ``last_day``; NULL where a price has no beginning or end."""
    current = products.select("product_id", F.lit(None).cast("date").alias("since"), F.struct("price").alias("changed"))
    following = F.lead("since").over(Window.partitionBy("product_id").orderBy("since"))
    return current.unionByName(changes).select("product_id", "changed.price", F.col("since").alias("first_day"), F.date_sub(following, 1).alias("last_day"))


def sales_at_past_prices(db: RetailTables, changes: DataFrame) -> DataFrame:
    """Per product with sales: pieces, their amount at the price of the order's day, and at the latest price.

    Sales are summed per product and day first, so a product has no more rows
    than the calendar has days when they meet its price changes.
    """
    dated = sale_lines(db).where(F.col("product_id").isNotNull()).join(db.shop_orders.select("order_id", "order_date"), "order_id")
    sold = dated.groupBy("product_id", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("quantity"), F.lit(True).alias("sold"))
    events = sold.unionByName(changes.select("product_id", F.col("since").alias("day"), "changed"), allowMissingColumns=True)
    until = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    always = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A product's first and only price before any change is the one it has now.
    priced = events.select(
        "*", F.last("changed", ignorenulls=True).over(until).alias("then"), F.last("changed", ignorenulls=True).over(always).alias("now")
    ).where("sold")
    priced = priced.join(db.products.select("product_id", "price"), "product_id")
    amount = lambda at: F.coalesce(F.sum(F.col("quantity") * F.when(F.col(at).isNull(), F.col("price")).otherwise(F.col(f"{at}.price"))), F.lit(0)).cast(AMOUNT)
    return priced.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"), amount("then").alias("amount_then"), amount("now").alias("amount_now")
    )
