"""Demand-correction and policy-view jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import insights as ins
from shelfwise.operators import signals as sg
from shelfwise.plans.planning import DEFAULT, tables


def demand_outlier_days(spark: SparkSession, location: str) -> DataFrame:
    return ins.demand_outlier_days(tables(spark, location).order_lines)


def lost_sales_estimate(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return ins.lost_sales_estimate(t.order_lines, t.aging_snapshots, t.stock_levels,
                                   sg.resolve_as_of(t.order_lines), DEFAULT.lookback_days)


def sku_demand_clusters(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return ins.sku_demand_clusters(t.order_lines, sg.resolve_as_of(t.order_lines))


def seasonal_demand_plan(spark: SparkSession, location: str) -> DataFrame:
    return ins.seasonal_demand_plan(tables(spark, location), DEFAULT)


def warehouse_plan(spark: SparkSession, location: str) -> DataFrame:
    return ins.warehouse_plan(tables(spark, location), DEFAULT)
