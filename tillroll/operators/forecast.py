"""Expected orders per store and month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_store_orders(stores: DataFrame, shop_orders: DataFrame, start: dt.date, months: int = 3) -> DataFrame:
    """``expected_orders`` of every store in each of the ``months`` from ``start``, the first day of a month.

    A store's average month of the last year is scaled by the season: the chain's
    orders in the same calendar months of all whole years before ``start``, against their
    average. Only orders before ``start`` count.
    """
    first = F.lit(start)
    past = shop_orders.where(F.col("order_date") < first).join(F.broadcast(stores.select("store_id")), "store_id", "left_semi")
    ago = F.months_between(first, F.trunc("order_date", "month")).cast("int")
    monthly = past.groupBy("store_id", ago.alias("ago")).agg(F.count("*").alias("orders"))
    level = monthly.where("ago <= 12").groupBy("store_id").agg((F.sum("orders") / 12).alias("level"))
    # One row per calendar month: the chain as a whole has few months.
    chain = monthly.groupBy("ago").agg(F.sum("orders").alias("orders"))
    ahead = F.pmod(-F.col("ago"), F.lit(12)).cast("int")
    whole_years = F.floor(chain.agg(F.max("ago")).scalar() / 12) * 12
    season = chain.where(F.col("ago") <= whole_years).groupBy(ahead.alias("ahead")).agg(F.sum("orders").alias("orders"))
    average = season.agg(F.sum("orders") / 12).scalar()
    season = season.select("ahead", (F.col("orders") / average).alias("season"))
    wanted = stores.select("store_id", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead"))
    expected = wanted.join(level, "store_id", "left").join(F.broadcast(season), "ahead", "left")
    return expected.select(
        "store_id",
        F.add_months(first, F.col("ahead")).alias("forecast_month"),
        (F.coalesce("level", F.lit(0.0)) * F.coalesce("season", F.lit(1.0))).cast("double").alias("expected_orders"),
    )
