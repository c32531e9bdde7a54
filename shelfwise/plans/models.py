"""Learned forecast jobs over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import models as md
from shelfwise.plans.planning import tables

DEMAND_CUTOFF = dt.date(2024, 10, 1)
DELAY_SPLIT = dt.date(2024, 7, 1)


def demand_forecast_model(spark: SparkSession, location: str) -> DataFrame:
    """October to December 2024 units per SKU with sales before the cutoff, against actuals."""
    t = tables(spark, location)
    pred = md.demand_forecast_model(t.order_lines, t.promotion_plans, DEMAND_CUTOFF)
    sold_before = t.order_lines.where(F.col("sku_no").isNotNull() & (F.col("sales_date") < F.lit(DEMAND_CUTOFF))) \
        .select("sku_no").distinct()
    months = spark.createDataFrame([(dt.date(2024, m, 1),) for m in (10, 11, 12)], "month date")
    grid = sold_before.join(F.broadcast(months), how="inner")
    actual = md.monthly_units(t.order_lines).select("sku_no", "month", F.col("units").alias("actual_qty"))
    return grid.join(pred, ["sku_no", "month"], "left").join(actual, ["sku_no", "month"], "left").select(
        "sku_no", "month", F.coalesce("predicted_qty", F.lit(0.0)).alias("predicted_qty"),
        F.coalesce("actual_qty", F.lit(0).cast("long")).alias("actual_qty"))


def shipment_delay_model(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return md.shipment_delay_model(t.inbound_shipments, t.sku_master, DELAY_SPLIT)
