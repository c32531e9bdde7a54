"""Streaming jobs run to completion over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.planning import tables
from shelfwise.session import shared_dir
from shelfwise.sources.tables import table_path
from shelfwise.streaming import feeds


def daily_sku_sales_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the order-line table through the daily SKU sales job and return its result."""
    tables(spark, location)
    work = shared_dir(spark, "daily_sku_sales_stream")
    query = feeds.run_daily_sku_sales(
        spark, table_path(location, "order_lines"), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return feeds.current(spark, f"{work}/out", feeds.DAILY_KEYS, feeds.DAILY_VALUES)


def inbound_arrivals_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the shipment table through the received-arrivals job and return its result."""
    tables(spark, location)
    work = shared_dir(spark, "inbound_arrivals_stream")
    query = feeds.run_inbound_arrivals(
        spark, table_path(location, "inbound_shipments"), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return feeds.current(spark, f"{work}/out", feeds.ARRIVAL_KEYS, feeds.ARRIVAL_VALUES)
