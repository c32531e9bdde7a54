"""Team demand and six-month planning jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import forecast as fc
from shelfwise.operators import plan as pl
from shelfwise.operators import signals as sg
from shelfwise.plans.planning import DEFAULT, tables


def store_match(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return fc.store_match(t.order_lines, t.shops)


def team_monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return fc.team_monthly_sales(t.order_lines, t.shops)


def _team_sales(t, as_of):
    return fc.team_window_sales(t.order_lines, t.shops, as_of, DEFAULT.lookback_days)


def team_sales_share(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return fc.team_sales_share(_team_sales(t, sg.resolve_as_of(t.order_lines)))


def monthly_sales_forecast(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    as_of = sg.resolve_as_of(t.order_lines)
    return fc.monthly_sales_forecast(_team_sales(t, as_of), as_of, DEFAULT.lookback_days)


def forecast_by_grade(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    as_of = sg.resolve_as_of(t.order_lines)
    forecast = fc.monthly_sales_forecast(_team_sales(t, as_of), as_of, DEFAULT.lookback_days)
    return fc.forecast_by_grade(forecast, fc.sku_grades(t.sku_master), ("A", "B"))


def monthly_plan_frames(t, as_of):
    frame = pl.replenishment_frame(t, DEFAULT, as_of)
    skus = frame.select("sku_no", "q", "_position", "_safety", "_lead", "_moq").dropDuplicates(["sku_no"])
    monthly = fc.monthly_replenishment(skus, t.promotion_plans, as_of, DEFAULT.lookback_days)
    return frame, monthly


def monthly_replenishment(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return monthly_plan_frames(t, sg.resolve_as_of(t.order_lines))[1]


def team_order_plan(t, as_of) -> DataFrame:
    """Six-month order plan by team, SKU and month."""
    _, monthly = monthly_plan_frames(t, as_of)
    shares = fc.team_sales_share(_team_sales(t, as_of))
    return fc.split_among_teams(monthly, shares)


def monthly_order_plan(spark: SparkSession, location: str) -> DataFrame:
    """The six-month team order plan, archived as a forecast batch with Chinese column titles."""
    from shelfwise.plans.forecasts import archive_order_plan

    t = tables(spark, location)
    as_of = sg.resolve_as_of(t.order_lines)
    plan = team_order_plan(t, as_of)
    return archive_order_plan(spark, plan, location)
