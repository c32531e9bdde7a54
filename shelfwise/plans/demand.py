"""Demand analytics jobs over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import daily
from shelfwise.operators import demand as dm
from shelfwise.operators import signals as sg
from shelfwise.plans.planning import tables
from shelfwise.schemas import SOURCES
from shelfwise.session import shared_dir


def approx_monthly_order_counts(spark: SparkSession, location: str) -> DataFrame:
    return dm.approx_monthly_order_counts(tables(spark, location).order_lines)


def approx_top_skus(spark: SparkSession, location: str) -> DataFrame:
    return dm.heavy_hitters(tables(spark, location).order_lines, 0.01)


def demand_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return dm.demand_quantiles(tables(spark, location).order_lines)


def run_rate_backtest(spark: SparkSession, location: str) -> DataFrame:
    dates = dm.mondays(dt.date(2024, 1, 1), dt.date(2024, 9, 30))
    return dm.run_rate_backtest(tables(spark, location).order_lines, dates)


def promotion_lift_actuals(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return dm.promotion_lift_actuals(t.promotion_plans, t.order_lines, sg.resolve_as_of(t.order_lines))


def clean_order_lines(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return dm.ingest_order_lines(t.order_lines, shared_dir(spark, "clean_order_lines")) \
        .select(*[f.name for f in SOURCES["order_lines"].fields], "status")


def daily_demand_refresh(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Bring the daily table at ``root`` up to date month by month; returns how each run restated history."""
    lines = tables(spark, location).order_lines
    return daily.refresh_by_month(lines, root or shared_dir(spark, "daily_demand")).report()
