"""Per-SKU signals feeding the replenishment plan.

Each fact table is reduced to one row per SKU *before* any join, so the plan's joins are
one-to-one on ``sku_no`` and never fan out.  Re-delivered copies (same id) count once.

Skew: one SKU may carry a large share of all order lines.  No step here groups raw rows by
SKU alone; raw rows are shuffled on ids or on (order, SKU), and per-SKU results come from
partial (map-side) aggregation of those groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exact import nonzero
from shelfwise.params import PlanParams


def resolve_as_of(order_lines: DataFrame, explicit: dt.date | None = None) -> dt.date:
    """Planning date: the explicit date, else the latest sale date of all lines, else today (UTC).

    Market filters never apply here.  The result is fetched once and used as a literal, so
    every later date filter reaches the Parquet scan.
    """
    if explicit is not None:
        return explicit
    latest = order_lines.agg(F.max("sales_date")).first()[0]
    return latest if latest is not None else dt.datetime.now(dt.timezone.utc).date()


def window_bounds(as_of: dt.date, lookback_days: int) -> tuple[dt.date, dt.date]:
    """First and last day of the lookback window, both included."""
    return as_of - dt.timedelta(days=lookback_days - 1), as_of


def planning_date(order_lines: DataFrame, p: PlanParams = PlanParams()) -> DataFrame:
    """One row: the planning date and its lookback window."""
    as_of = resolve_as_of(order_lines, p.as_of_date)
    start, end = window_bounds(as_of, p.lookback_days)
    spark = order_lines.sparkSession
    return spark.range(1).select(
        F.lit(as_of).alias("as_of_date"), F.lit(start).alias("window_start"), F.lit(end).alias("window_end")
    )


def in_lookback(df: DataFrame, as_of: dt.date, lookback_days: int, col: str = "sales_date") -> DataFrame:
    start, end = window_bounds(as_of, lookback_days)
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def in_market(df: DataFrame, marketplace: str | None, country: str | None) -> DataFrame:
    """Exact equality on marketplace and country when given; NULL never matches."""
    if marketplace is not None:
        df = df.where(F.col("marketplace") == F.lit(marketplace))
    if country is not None:
        df = df.where(F.col("country") == F.lit(country))
    return df


def for_skus(df: DataFrame, skus) -> DataFrame:
    """Drop NULL keys and keep only the listed SKUs when a list is given."""
    df = df.where(F.col("sku_no").isNotNull())
    return df if skus is None else df.where(F.col("sku_no").isin(list(skus)))


def order_sku_lines(order_lines: DataFrame, as_of: dt.date, lookback_days: int = 60,
                    marketplace: str | None = None, country: str | None = None) -> DataFrame:
    """Windowed demand per (order, SKU): units, amount, lines, first and last date.

    Lines are filtered on date and market first (pushed to the scan), then shuffled once on
    (order, SKU): that one exchange serves the copy removal, this aggregate, the per-SKU
    distinct order count and the profit join, and it spreads a hot SKU over its orders.
    """
    lines = in_market(in_lookback(order_lines, as_of, lookback_days), marketplace, country)
    lines = lines.where(F.col("sku_no").isNotNull())
    lines = lines.repartition("platform_order_no", "sku_no").dropDuplicates(
        ["platform_order_no", "sku_no", "line_id"]
    )
    return lines.groupBy("platform_order_no", "sku_no").agg(
        F.sum(F.coalesce("sales_qty", F.lit(0))).alias("sales_qty"),
        F.sum(F.coalesce("sales_amount", F.lit(0))).alias("sales_amount"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("sales_date").alias("first_sales_date"),
        F.max("sales_date").alias("last_sales_date"),
    )


def sales_window_from(order_sku: DataFrame) -> DataFrame:
    """Per-SKU lookback demand from ``order_sku_lines``."""
    return order_sku.groupBy("sku_no").agg(
        F.sum("sales_qty").alias("sales_qty"),
        F.sum("sales_amount").cast("decimal(28,2)").alias("sales_amount"),
        F.count("platform_order_no").alias("order_count"),
        F.min("first_sales_date").alias("first_sales_date"),
        F.max("last_sales_date").alias("last_sales_date"),
    )


def sales_window(order_lines: DataFrame, as_of: dt.date, lookback_days: int = 60,
                 marketplace: str | None = None, country: str | None = None) -> DataFrame:
    """Lookback demand per SKU: units, amount, distinct orders, first and last sale date."""
    return sales_window_from(order_sku_lines(order_lines, as_of, lookback_days, marketplace, country))


def inventory_rollup(stock_levels: DataFrame) -> DataFrame:
    """Current stock per SKU across warehouses, the largest set policy days and the warehouses.

    Repeated warehouse rows all count.  Zero policy days mean "not set".  The warehouse list is
    the distinct names sorted by code point and joined with '; ', NULL when there are none.
    """
    names = F.array_sort(F.collect_set("physical_warehouse_name"))
    return stock_levels.where(F.col("sku_no").isNotNull()).groupBy("sku_no").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in
          ("inventory_qty", "saleable_qty", "unsellable_qty", "in_transit_qty", "po_qty")],
        F.sum(F.coalesce("inventory_amount", F.lit(0))).cast("decimal(28,2)").alias("inventory_amount"),
        F.max(nonzero("target_stock_days")).alias("target_stock_days"),
        F.max(nonzero("safe_stock_days")).alias("safe_stock_days"),
        F.max(nonzero("max_stock_days")).alias("max_stock_days"),
        F.count_distinct("physical_warehouse_name").alias("warehouse_count"),
        F.when(F.size(names) > 0, F.array_join(names, "; ")).alias("warehouses"),
    )


def purchase_terms(purchase_lines: DataFrame) -> DataFrame:
    """Supplier terms per SKU from all purchase history, whatever the order status.

    Supplier, MOQ and production cycle are independent maxima (zero means "not set") and may
    come from different lines.
    """
    return purchase_lines.where(F.col("sku_no").isNotNull()).groupBy("sku_no").agg(
        F.max("supplier_name").alias("supplier_name"),
        F.max(nonzero("supplier_moq")).alias("supplier_moq"),
        F.max(nonzero("production_cycle")).alias("production_cycle"),
        F.max("expected_delivery_date").alias("latest_expected_delivery_date"),
        F.sum(F.coalesce("purchase_qty", F.lit(0))).alias("purchase_qty"),
        F.sum(F.coalesce("purchase_amount", F.lit(0))).cast("decimal(28,2)").alias("purchase_amount"),
        F.max(nonzero("production_capacity")).alias("production_capacity"),
    )


def promotions_in_horizon(promotion_plans: DataFrame, as_of: dt.date, horizon_days: int) -> DataFrame:
    """Promotions starting by the horizon end and ending on or after the planning date.

    A NULL date drops the row; a reversed interval is taken as written.
    """
    end = as_of + dt.timedelta(days=horizon_days)
    return promotion_plans.where(
        (F.col("promotion_start_date") <= F.lit(end)) & (F.col("promotion_end_date") >= F.lit(as_of))
    )


def promotion_uplift(promotion_plans: DataFrame, as_of: dt.date, horizon_days: int = 89) -> DataFrame:
    """Planned promotion units and amounts per SKU over the planning horizon."""
    promos = promotions_in_horizon(promotion_plans, as_of, horizon_days).where(F.col("sku_no").isNotNull())
    return promos.groupBy("sku_no").agg(
        F.sum(F.coalesce("plan_discount_count", F.lit(0))).alias("promo_planned_qty"),
        F.sum(F.coalesce("plan_discount_amount", F.lit(0))).cast("decimal(28,2)").alias("promo_discount_amount"),
        F.sum(F.coalesce("estimated_increment", F.lit(0))).cast("decimal(28,2)").alias("promo_estimated_increment"),
        F.min("promotion_start_date").alias("next_promotion_start_date"),
        F.max("promotion_end_date").alias("next_promotion_end_date"),
    )


AGED_BUCKETS = ("inventory_qty", "up_90_qty", "up_120_qty", "up_180_qty", "up_270_qty", "up_365_qty")


def newest_snapshots(aging_snapshots: DataFrame) -> DataFrame:
    """Each SKU's rows of its newest snapshot date; the dates come from a scan of two columns."""
    newest = aging_snapshots.where(F.col("sku_no").isNotNull()).groupBy("sku_no").agg(
        F.max("snapshot_date").alias("snapshot_date"))
    return aging_snapshots.join(newest, ["sku_no", "snapshot_date"], "left_semi")


def aging_by_day(aging_snapshots: DataFrame, keys=("sku_no",)) -> DataFrame:
    """Aging summed per key and snapshot date (copies once, NULL as 0, a NULL key is a group)."""
    rows = aging_snapshots.dropDuplicates(["snapshot_id"])
    return rows.groupBy(*keys, "snapshot_date").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in AGED_BUCKETS]
    )


def aging_risk(aging_snapshots: DataFrame) -> DataFrame:
    """Aged stock per SKU on its newest snapshot date, over the warehouses reported that day.

    The newest date is per SKU, not per warehouse, and may lie after the last sale.  Rows of older
    dates are left out before copies are removed, so only one day per SKU is shuffled.
    """
    return aging_by_day(newest_snapshots(aging_snapshots)).select(
        "sku_no", F.col("snapshot_date").alias("aging_snapshot_date"), F.col("up_90_qty").alias("aged_90_qty"),
        F.col("up_120_qty").alias("aged_120_qty"), F.col("up_365_qty").alias("aged_365_qty"))


def profit_pairs(order_profit: DataFrame, order_sku: DataFrame,
                 marketplace: str | None = None, country: str | None = None) -> DataFrame:
    """Profit rows dated through windowed order lines, reduced per (order, SKU) on both sides.

    A profit row counts once per matching order line, so each side is aggregated per
    (order, SKU) and the profit sums are weighted by the line count.  Profit covers all of history, so
    it is cut to the window's orders before anything else is done with it.
    """
    keys = ["platform_order_no", "sku_no"]
    profit = in_market(order_profit, marketplace, country).where(F.col("sku_no").isNotNull())
    profit = profit.join(order_sku.select(*keys), keys, "left_semi").dropDuplicates([*keys, "profit_id"])
    per_key = profit.groupBy("platform_order_no", "sku_no").agg(
        F.sum(F.coalesce("net_sales_amount", F.lit(0))).alias("net"),
        F.sum(F.coalesce("gross_profit_amount", F.lit(0))).alias("gross"),
        F.sum(F.coalesce("marketplace_profit", F.lit(0))).alias("mkt"),
        F.sum(nonzero("gross_profit_rate")).alias("g_rate_sum"),
        F.count(nonzero("gross_profit_rate")).alias("g_rate_n"),
        F.sum(nonzero("marketplace_profit_rate")).alias("m_rate_sum"),
        F.count(nonzero("marketplace_profit_rate")).alias("m_rate_n"),
    )
    lines = order_sku.select("platform_order_no", "sku_no", "line_count")
    return per_key.join(lines, ["platform_order_no", "sku_no"], "inner")


def profit_context_sums(order_profit: DataFrame, order_sku: DataFrame,
                        marketplace: str | None = None, country: str | None = None) -> DataFrame:
    """Per-SKU profit sums plus the exact sums and counts behind the mean rates."""
    pairs = profit_pairs(order_profit, order_sku, marketplace, country)
    n = F.col("line_count")
    return pairs.groupBy("sku_no").agg(
        F.sum(F.col("net") * n).cast("decimal(28,2)").alias("net_sales_amount"),
        F.sum(F.col("gross") * n).cast("decimal(28,2)").alias("gross_profit_amount"),
        F.sum(F.col("mkt") * n).cast("decimal(28,2)").alias("marketplace_profit"),
        F.sum(F.col("g_rate_sum") * n).alias("g_rate_sum"),
        F.sum(F.col("g_rate_n") * n).alias("g_rate_n"),
        F.sum(F.col("m_rate_sum") * n).alias("m_rate_sum"),
        F.sum(F.col("m_rate_n") * n).alias("m_rate_n"),
    )


def mean_rate(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def profit_context(order_profit: DataFrame, order_lines: DataFrame, as_of: dt.date,
                   lookback_days: int = 60, marketplace: str | None = None,
                   country: str | None = None) -> DataFrame:
    """Profit per SKU over the lookback window: net sales, profits and mean non-zero rates."""
    order_sku = order_sku_lines(order_lines, as_of, lookback_days)
    sums = profit_context_sums(order_profit, order_sku, marketplace, country)
    return sums.select(
        "sku_no", "net_sales_amount", "gross_profit_amount", "marketplace_profit",
        mean_rate("g_rate_sum", "g_rate_n").alias("avg_gross_profit_rate"),
        mean_rate("m_rate_sum", "m_rate_n").alias("avg_marketplace_profit_rate"),
    )


def sku_universe(sku_master: DataFrame, stock_levels: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct non-null SKUs of the master, current stock and all sales history, with origins.

    Keys compare exactly (case and spaces count).  The union is aggregated with map-side
    combine, so the order-line scan shrinks to its distinct SKUs before the shuffle.
    """
    t, f = F.lit(True), F.lit(False)
    parts = (
        sku_master.select("sku_no", t.alias("m"), f.alias("s"), f.alias("o")),
        stock_levels.select("sku_no", f.alias("m"), t.alias("s"), f.alias("o")),
        order_lines.select("sku_no", f.alias("m"), f.alias("s"), t.alias("o")),
    )
    union = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("sku_no").isNotNull())
    return union.groupBy("sku_no").agg(
        F.bool_or("m").alias("in_master"), F.bool_or("s").alias("in_stock"), F.bool_or("o").alias("in_sales")
    )
