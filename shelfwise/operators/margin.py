"""Margin by SKU and month over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_KEYS = ["platform_order_no", "sku_no"]
AMOUNTS = ("net_sales_amount", "gross_profit_amount", "marketplace_profit")


def monthly_margin(order_lines: DataFrame, order_profit: DataFrame) -> DataFrame:
    """Orders, profit sums and margin per SKU and month, with the change since the month before.

    Profit rows take the date of the earliest order line of their order and SKU; rows without one are left
    out.  Both sides are reduced per order and SKU before they meet, which needs no shuffle for tables
    that are bucketed by these keys and keeps a hot SKU spread over its orders.
    """
    dated = order_lines.groupBy(*ORDER_KEYS).agg(F.min("sales_date").alias("day")).where("day is not null")
    profit = order_profit.dropDuplicates([*ORDER_KEYS, "profit_id"]).groupBy(*ORDER_KEYS).agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in AMOUNTS])
    monthly = profit.join(dated, ORDER_KEYS).groupBy("sku_no", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("orders"), *[F.sum(c).cast("decimal(28,2)").alias(c) for c in AMOUNTS])
    margin = F.when(F.col("net_sales_amount") > 0, F.col("marketplace_profit").cast("double") / F.col("net_sales_amount").cast("double"))
    by_month = Window.partitionBy("sku_no").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return monthly.withColumn("margin", margin).withColumn(
        "margin_change", F.when(follows, F.col("margin") - F.lag("margin").over(by_month)))
