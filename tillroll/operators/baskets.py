"""Market baskets: which products are bought in the same orders.

Orders are reduced to their distinct products, and every pair of them comes out
once. An order of ordinary size yields its pairs where its lines already are. The
pairs of a very large one grow with the square of its size, so its products are dealt
into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.sources.tables import RetailTables

# Products of an order that are paired in one go.
BLOCK_SIZE = 1000


def baskets(db: RetailTables, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Blocks of distinct ``products`` per existing order, ascending; ``blocks`` is their number in the order."""
    lines = db.order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").repartition("order_id")
    bought = lines.join(db.shop_orders.select("order_id"), "order_id", "left_semi").distinct()
    sized = bought.withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("order_id")) / block_size))
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).alias("block")
    return sized.groupBy("order_id", "blocks", block).agg(F.sort_array(F.collect_list("product_id")).alias("products"))


def pairs_within(blocks: DataFrame) -> DataFrame:
    """Each pair of products in the same block, the smaller id first."""
    first = blocks.select("products", F.posexplode("products").alias("at", "product_a"))
    return first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))


def pairs_between(blocks: DataFrame) -> DataFrame:
    """Each pair of products in different blocks of an order, the smaller id first."""
    one = blocks.select("order_id", F.col("block").alias("one"), F.col("products").alias("left"))
    other = blocks.select("order_id", F.col("block").alias("other"), F.col("products").alias("right"))
    met = one.join(other, "order_id").where("one < other").repartition("order_id", "one", "other")
    both = met.select("right", F.explode("left").alias("a")).select("a", F.explode("right").alias("b"))
    return both.select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))


def products_bought_together(db: RetailTables, block_size: int = BLOCK_SIZE) -> DataFrame:
    """How many orders have both products of a pair, and how many have each, for all pairs that occur.

    Lines without an existing order or product don't count. Products are looked up
    after counting, so that no line has to be sent to its product.
    """
    blocks = baskets(db, block_size)
    large = blocks.where("blocks > 1")
    pairs = pairs_within(blocks).unionAll(pairs_between(large))
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    each = blocks.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders"))
    each = each.join(db.products.select("product_id"), "product_id", "left_semi")
    for side in ("a", "b"):
        together = together.join(each.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b")
