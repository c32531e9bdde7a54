"""Supply analytics jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import allocation, backtest, margin, projection, slots
from shelfwise.operators import signals as sg
from shelfwise.operators import supply as su
from shelfwise.params import PlanParams
from shelfwise.plans.monthly import monthly_plan_frames
from shelfwise.plans.planning import DEFAULT, tables, write_table
from shelfwise.session import shared_dir
from shelfwise.sources.buckets import save_bucketed


def eta_validation(spark: SparkSession, location: str) -> DataFrame:
    return su.eta_validation(tables(spark, location).inbound_shipments)


def inbound_delay(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return su.inbound_delay(t.inbound_shipments, sg.resolve_as_of(t.order_lines))


def supplier_inbound_delay(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return su.supplier_inbound_delay(t.inbound_shipments, t.sku_master)


def purchase_status_summary(spark: SparkSession, location: str) -> DataFrame:
    return su.purchase_status_summary(tables(spark, location).purchase_lines)


def supplier_lead_time_stats(spark: SparkSession, location: str) -> DataFrame:
    return su.supplier_lead_time_stats(tables(spark, location).purchase_lines)


def aging_trend(spark: SparkSession, location: str) -> DataFrame:
    return su.aging_trend(tables(spark, location).aging_snapshots)


def warehouse_aging(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return su.warehouse_aging(t.stock_levels, t.aging_snapshots)


def profit_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return su.profit_breakdown(tables(spark, location).order_profit)


def order_profit_alignment(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return su.order_profit_alignment(t.order_lines, t.order_profit)


def currency_mix_check(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return su.currency_mix_check(t.order_lines, sg.resolve_as_of(t.order_lines), DEFAULT.lookback_days)


def late_arrival_profile(spark: SparkSession, location: str) -> DataFrame:
    return su.late_arrival_profile(tables(spark, location).order_lines)


def supply_allocation(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return allocation.supply_allocation(t, t.supplier_slots, DEFAULT)


def stockout_periods(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return su.stockout_periods(t.stock_history, t.order_lines, t.line_warehouses)


def stock_projection(spark: SparkSession, location: str, params: PlanParams = DEFAULT) -> DataFrame:
    return projection.stock_projection(tables(spark, location), params)


def safety_stock_review(spark: SparkSession, location: str, params: PlanParams = DEFAULT) -> DataFrame:
    return projection.safety_stock_review(tables(spark, location), params)


def supplier_slot_schedule(spark: SparkSession, location: str) -> DataFrame:
    """Each order of the six-month plan with the free production slots that make it."""
    t = tables(spark, location)
    as_of = sg.resolve_as_of(t.order_lines)
    _, monthly = monthly_plan_frames(t, as_of)
    master, bought = (df.where("sku_no is not null").groupBy("sku_no").agg(F.max("supplier_name").alias(name))
                      for df, name in ((t.sku_master, "master_supplier"), (t.purchase_lines, "bought_from")))
    orders = monthly.where("order_qty > 0").join(master, "sku_no", "left").join(bought, "sku_no", "left").select(
        "sku_no", "month", "order_qty", "order_by_date", F.coalesce("master_supplier", "bought_from").alias("supplier_name"))
    orders = write_table(orders, shared_dir(spark, "monthly_orders"))
    return slots.slot_schedule(orders, t.supplier_slots.where(F.col("slot_date") > F.lit(as_of)))


def transit_time_percentiles(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Rolling percentiles from monthly summaries, which are stored under ``root`` for later months."""
    summaries = su.transit_summaries(tables(spark, location).inbound_shipments)
    return su.transit_time_percentiles(write_table(summaries, root or shared_dir(spark, "transit_summaries")))


def stockout_warning_backtest(spark: SparkSession, location: str, params: PlanParams = DEFAULT) -> DataFrame:
    return backtest.stockout_warning_backtest(tables(spark, location), params)


def monthly_margin(spark: SparkSession, location: str, buckets: int | None = None) -> DataFrame:
    """Margins from order lines and profit, which are first stored in ``buckets`` by order and SKU.

    Without a number, there are as many buckets as shuffle partitions.
    """
    t = tables(spark, location)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = [save_bucketed(t.table(name), name, margin.ORDER_KEYS, buckets) for name in ("order_lines", "order_profit")]
    return margin.monthly_margin(*stored)
