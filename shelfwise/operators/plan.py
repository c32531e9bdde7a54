"""The replenishment plan: one row per SKU (per master row) with demand, stock position,
coverage, policy days, MOQ-rounded order quantity and a priority label.

The plan is one lazy DataFrame: per-SKU signals (``signals``), left-joined to the SKU
universe, defaults applied, then the exact formulas of ``functions.exact``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exact import round_ratio, round_up_to_multiple, scaled_long, shortfall_units
from shelfwise.operators import signals as sg
from shelfwise.params import PlanParams

# Labels in the order they are tested (first match wins).
PRIORITY_TESTS = (
    "stockout", "critical_before_lead_time", "below_safety", "overstock_aging",
    "replenish", "no_recent_sales", "no_signal", "healthy",
)
# Labels in report order; note replenish ranks before overstock_aging.
PRIORITY_RANK = (
    "stockout", "critical_before_lead_time", "below_safety", "replenish",
    "overstock_aging", "no_recent_sales", "no_signal", "healthy",
)

# The plan's core columns.
PLAN_COLUMNS = (
    "as_of_date", "sku_no", "sales_qty", "saleable_qty", "inventory_qty", "stock_position_qty",
    "coverage_days", "lead_time_days", "target_days", "safety_days", "max_stock_days",
    "supplier_moq", "promo_planned_qty", "aged_365_qty", "raw_replenishment_qty",
    "recommended_qty", "priority",
)

MASTER_COLUMNS = ("sku_id", "sku_name", "spu_no", "brand_name", "category_name", "purchase_price",
                  "stock_grade_json", "delete_flag")


def plan_signals(t, p: PlanParams, as_of: dt.date) -> DataFrame:
    """Universe rows left-joined to the master and every per-SKU signal (no defaults yet).

    Every right side is one row per SKU, so the joins never fan out except through repeated
    master rows, which the plan keeps on purpose (one plan row per master row).
    """
    n = p.lookback_days
    universe = sg.for_skus(sg.sku_universe(t.sku_master, t.stock_levels, t.order_lines), p.skus)

    def only(df: DataFrame) -> DataFrame:
        return sg.for_skus(df, p.skus)

    master = only(t.sku_master).select("sku_no", *MASTER_COLUMNS,
                                       F.col("supplier_name").alias("master_supplier"))
    order_sku = sg.order_sku_lines(only(t.order_lines), as_of, n, p.marketplace, p.country)
    sales = sg.sales_window_from(order_sku)
    stock = sg.inventory_rollup(only(t.stock_levels)).withColumn("has_stock", F.lit(True))
    terms = sg.purchase_terms(only(t.purchase_lines)).withColumnRenamed("supplier_name", "purchase_supplier")
    promo = sg.promotion_uplift(only(t.promotion_plans), as_of, p.horizon_days)
    aging = sg.aging_risk(only(t.aging_snapshots))
    profit_lines = order_sku if p.marketplace is None and p.country is None else \
        sg.order_sku_lines(only(t.order_lines), as_of, n)
    profit = sg.profit_context_sums(only(t.order_profit), profit_lines, p.marketplace, p.country) \
        .withColumn("has_profit", F.lit(True))

    df = universe.select("sku_no", "in_master", "in_stock", "in_sales")
    for right in (master, sales, stock, terms, promo, aging, profit):
        df = df.join(right, "sku_no", "left")
    return df.withColumn("as_of_date", F.lit(as_of))


def apply_policy(df: DataFrame, lookback_days: int, target_default: Column, safety_default: Column,
                 lead_default: Column, max_default: Column) -> DataFrame:
    """Defaults, stock position, exact order quantities, coverage and the priority label.

    Missing measures and MOQ become 0; policy days fall back to the defaults; zero MOQ means
    none.  Coverage comparisons are cross-multiplied (pos * N < lead * q) so they are exact.
    """
    n = lookback_days
    z = F.lit(0).cast("long")

    def c(name: str) -> Column:
        return F.coalesce(F.col(name), z)

    df = df.select(
        "*",
        c("sales_qty").alias("q"),
        c("saleable_qty").alias("_saleable"),
        c("inventory_qty").alias("_inventory"),
        (c("saleable_qty") + c("in_transit_qty") + c("po_qty")).alias("_position"),
        F.coalesce(F.col("target_stock_days"), target_default).alias("_target"),
        F.coalesce(F.col("safe_stock_days"), safety_default).alias("_safety"),
        F.coalesce(F.col("max_stock_days"), max_default).alias("_max"),
        F.coalesce(F.col("production_cycle"), lead_default).alias("_lead"),
        c("supplier_moq").alias("_moq"),
        c("promo_planned_qty").alias("_promo"),
        c("aged_365_qty").alias("_aged365"),
    )
    q, pos, lead, safety = F.col("q"), F.col("_position"), F.col("_lead"), F.col("_safety")
    demand_days = lead + F.col("_target") + safety
    raw = shortfall_units(q, demand_days, F.col("_promo"), pos, n)
    df = df.withColumn("_raw", raw).withColumn("_demand_days", demand_days)
    pos_n = pos * F.lit(n)
    sold = q > 0
    priority = (
        F.when(sold & (F.col("_saleable") <= 0), "stockout")
        .when(sold & (pos_n < lead * q), "critical_before_lead_time")
        .when(sold & (pos_n < (lead + safety) * q), "below_safety")
        .when(sold & (F.col("_aged365") > 0) & (pos_n > F.col("_max") * q), "overstock_aging")
        .when(F.col("_raw") > 0, "replenish")
        .when((q == 0) & (F.col("_inventory") > 0), "no_recent_sales")
        .when(q == 0, "no_signal")
        .otherwise("healthy")
    )
    return df.withColumn("_priority", priority).withColumn(
        "_recommended", round_up_to_multiple(F.col("_raw"), F.col("_moq"))
    ).withColumn("_coverage", F.when(sold, pos_n.cast("double") / q.cast("double")))


def priority_rank(col: Column) -> Column:
    return F.array_position(F.array(*[F.lit(x) for x in PRIORITY_RANK]), col).cast("int")


def replenishment_frame(t, p: PlanParams = PlanParams(), as_of: dt.date | None = None) -> DataFrame:
    """The plan with every internal column (signals, defaults and results)."""
    as_of = as_of or sg.resolve_as_of(t.order_lines, p.as_of_date)
    df = plan_signals(t, p, as_of)
    return apply_policy(df, p.lookback_days, F.lit(p.target_days), F.lit(p.safety_days),
                        F.lit(p.lead_time_days), F.lit(p.horizon_days))


def core_exprs() -> list[Column]:
    """Expressions of the plan's 17 core columns over a ``replenishment_frame``."""
    return [
        F.col("as_of_date"), F.col("sku_no"),
        F.col("q").alias("sales_qty"),
        F.col("_saleable").alias("saleable_qty"),
        F.col("_inventory").alias("inventory_qty"),
        F.col("_position").alias("stock_position_qty"),
        F.col("_coverage").alias("coverage_days"),
        F.col("_lead").cast("int").alias("lead_time_days"),
        F.col("_target").cast("int").alias("target_days"),
        F.col("_safety").cast("int").alias("safety_days"),
        F.col("_max").cast("int").alias("max_stock_days"),
        F.col("_moq").alias("supplier_moq"),
        F.col("_promo").alias("promo_planned_qty"),
        F.col("_aged365").alias("aged_365_qty"),
        F.col("_raw").alias("raw_replenishment_qty"),
        F.col("_recommended").alias("recommended_qty"),
        F.col("_priority").alias("priority"),
    ]


def core_columns(df: DataFrame) -> DataFrame:
    """The plan's 17 core columns from a ``replenishment_frame``."""
    return df.select(*core_exprs())


def replenishment_plan(t, p: PlanParams = PlanParams(), as_of: dt.date | None = None) -> DataFrame:
    """Per-SKU replenishment proposal for every SKU of the universe (17 core columns)."""
    return core_columns(replenishment_frame(t, p, as_of))


def export_columns(df: DataFrame) -> DataFrame:
    """The 44 delivered columns with display rounding (half away from zero, from exact values)."""
    z = F.lit(0).cast("long")
    zero_money = F.lit(0).cast("decimal(28,2)")
    q, n = F.col("q"), F.col("_n")

    def rate(total: str, count: str) -> Column:
        return round_ratio(scaled_long(F.col(total), 4), F.col(count) * F.lit(10_000), 2, 12)

    return df.select(
        "as_of_date", "sku_no", "sku_name", "spu_no", "brand_name",
        F.coalesce("master_supplier", "purchase_supplier").alias("supplier_name"),
        "category_name", F.col("_priority").alias("priority"),
        round_ratio(q, n, 4, 24).alias("daily_sales"),
        q.alias("sales_qty"),
        F.coalesce("sales_amount", zero_money).alias("sales_amount"),
        F.coalesce("order_count", z).alias("order_count"),
        "first_sales_date", "last_sales_date",
        F.col("_inventory").alias("inventory_qty"),
        F.col("_saleable").alias("saleable_qty"),
        F.coalesce("unsellable_qty", z).alias("unsellable_qty"),
        F.coalesce("in_transit_qty", z).alias("in_transit_qty"),
        F.coalesce("po_qty", z).alias("po_qty"),
        F.col("_position").alias("stock_position_qty"),
        F.when(q > 0, round_ratio(F.col("_position") * n, q, 1, 24)).alias("coverage_days"),
        F.col("_lead").cast("int").alias("lead_time_days"),
        F.col("_target").cast("int").alias("target_days"),
        F.col("_safety").cast("int").alias("safety_days"),
        F.col("_max").cast("int").alias("max_stock_days"),
        F.col("_demand_days").cast("int").alias("demand_days"),
        round_ratio(q * F.col("_demand_days") + F.col("_promo") * n, n, 0, 24).cast("long").alias("target_stock_qty"),
        F.col("_raw").alias("raw_replenishment_qty"),
        F.col("_moq").alias("supplier_moq"),
        F.col("_recommended").alias("recommended_qty"),
        F.col("_promo").alias("promo_planned_qty"),
        "next_promotion_start_date", "next_promotion_end_date",
        F.coalesce("aged_90_qty", z).alias("aged_90_qty"),
        F.coalesce("aged_120_qty", z).alias("aged_120_qty"),
        F.col("_aged365").alias("aged_365_qty"),
        "aging_snapshot_date",
        F.coalesce("net_sales_amount", zero_money).alias("net_sales_amount"),
        F.coalesce("gross_profit_amount", zero_money).alias("gross_profit_amount"),
        F.coalesce("marketplace_profit", zero_money).alias("marketplace_profit"),
        rate("g_rate_sum", "g_rate_n").alias("avg_gross_profit_rate"),
        rate("m_rate_sum", "m_rate_n").alias("avg_marketplace_profit_rate"),
        "warehouse_count", "warehouses",
    )


def plan_export(t, p: PlanParams = PlanParams(), as_of: dt.date | None = None) -> DataFrame:
    """The full 44-column plan as delivered."""
    df = replenishment_frame(t, p, as_of).withColumn("_n", F.lit(p.lookback_days).cast("long"))
    return export_columns(df)


def needs_attention(plan: DataFrame, include_healthy: bool = False) -> DataFrame:
    """Rows with an order or a label other than healthy (all rows with ``include_healthy``)."""
    if include_healthy:
        return plan
    return plan.where((F.col("recommended_qty") > 0) | (F.col("priority") != "healthy"))


def report_order() -> list[Column]:
    """Report order: label rank, order quantity desc, lookback units desc, SKU by code point."""
    return [priority_rank(F.col("priority")).asc(), F.col("recommended_qty").desc(),
            F.col("sales_qty").desc(), F.col("sku_no").asc()]
