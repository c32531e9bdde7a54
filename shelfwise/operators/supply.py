"""Supply-side analytics: inbound shipments, purchase pipeline, supplier reliability, aging
trends, warehouse aging, profit breakdowns and sales/profit alignment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import eta_issue, parse_eta
from shelfwise.operators import signals as sg


def status(col: str) -> Column:
    """Status text compared after trimming and lower-casing."""
    return F.lower(F.trim(F.col(col)))


def eta_validation(shipments: DataFrame) -> DataFrame:
    """Expected-arrival text of each shipment line read as a date, or the reason it is not one."""
    return shipments.select("shipment_id", parse_eta(F.col("eat_date")).alias("eta"),
                            eta_issue(F.col("eat_date")).alias("eta_issue"))


def _delay_aggs() -> list[Column]:
    received = (status("shipping_status") == "received") & F.col("delay_days").isNotNull()
    delay = F.when(received, F.col("delay_days"))
    late = F.count_if(received & (F.col("delay_days") > 0))
    n = F.count_if(received)
    return [
        n.alias("received_lines"),
        late.alias("late_lines"),
        F.when(n > 0, late / n).alias("late_share"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    ]


def inbound_delay(shipments: DataFrame, as_of: dt.date) -> DataFrame:
    """Inbound risk per SKU: late share, mean and worst delay, and overdue open units."""
    open_late = status("shipping_status").isin("in_transit", "customs_hold") & (
        parse_eta(F.col("eat_date")) < F.lit(as_of))
    return shipments.where(F.col("sku_no").isNotNull()).groupBy("sku_no").agg(
        F.count(F.lit(1)).alias("lines"),
        *_delay_aggs(),
        F.coalesce(F.sum(F.when(open_late, F.coalesce("shipping_qty", F.lit(0)))), F.lit(0)).cast("long")
        .alias("overdue_open_qty"),
    )


def master_supplier(sku_master: DataFrame) -> DataFrame:
    """Each SKU's supplier from its master row with the largest id among rows with a supplier."""
    rows = sku_master.where(F.col("sku_no").isNotNull() & F.col("supplier_name").isNotNull())
    return rows.groupBy("sku_no").agg(F.max_by("supplier_name", "sku_id").alias("supplier_name"))


def supplier_inbound_delay(shipments: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Inbound delay per supplier, reached through each SKU's master record."""
    rows = shipments.join(master_supplier(sku_master), "sku_no", "left")
    return rows.groupBy("supplier_name").agg(
        *_delay_aggs(), F.count_distinct("sku_no").alias("sku_count"),
    )


def purchase_status_summary(purchases: DataFrame) -> DataFrame:
    """Purchase pipeline per supplier and normalized status."""
    is_open = F.col("actual_delivery_date").isNull()
    qty = F.coalesce("purchase_qty", F.lit(0))
    return purchases.groupBy("supplier_name", status("po_status").alias("po_status")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(qty).alias("purchase_qty"),
        F.count_if(is_open).alias("open_lines"),
        F.coalesce(F.sum(F.when(is_open, qty)), F.lit(0)).cast("long").alias("open_qty"),
        F.avg(F.nullif(F.col("production_cycle"), F.lit(0))).alias("avg_production_cycle"),
        F.max("supplier_moq").alias("max_supplier_moq"),
    )


def supplier_lead_time_stats(purchases: DataFrame) -> DataFrame:
    """How actual deliveries slip against expected dates, per supplier."""
    rows = purchases.where(F.col("supplier_name").isNotNull() & F.col("actual_delivery_date").isNotNull()
                           & F.col("expected_delivery_date").isNotNull())
    slip = F.datediff("actual_delivery_date", "expected_delivery_date")
    return rows.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(slip).alias("mean_slip"),
        F.stddev_samp(slip).alias("stddev_slip"),
        F.max(slip).alias("max_slip"),
        (F.count_if(slip <= 0) / F.count(F.lit(1))).alias("on_time_share"),
    )


def aging_trend(aging_snapshots: DataFrame) -> DataFrame:
    """Weekly stock and aged units per SKU with the change of 365-day stock since the last snapshot.

    The window runs over the per-SKU daily totals (one row per snapshot date), never raw rows.
    """
    daily = sg.aging_by_day(aging_snapshots)
    prev = F.lag("up_365_qty").over(Window.partitionBy("sku_no").orderBy("snapshot_date"))
    return daily.select(
        "sku_no", "snapshot_date", "inventory_qty", F.col("up_90_qty").alias("aged_90_qty"),
        F.col("up_365_qty").alias("aged_365_qty"), (F.col("up_365_qty") - prev).alias("change_365"),
    )


def warehouse_aging(stock_levels: DataFrame, aging_snapshots: DataFrame) -> DataFrame:
    """Stock per SKU and warehouse next to the aged units of the SKU's newest snapshot date."""
    stock = stock_levels.groupBy("sku_no", "physical_warehouse_name").agg(
        F.sum(F.coalesce("inventory_qty", F.lit(0))).alias("inventory_qty"),
        F.sum(F.coalesce("saleable_qty", F.lit(0))).alias("saleable_qty"),
    )
    by_wh = sg.aging_by_day(sg.newest_snapshots(aging_snapshots), keys=("sku_no", "physical_warehouse_name"))
    latest = by_wh.where(
        F.col("physical_warehouse_name").isNotNull()
    ).select("sku_no", "physical_warehouse_name", F.col("up_90_qty").alias("aged_90_qty"),
             F.col("up_365_qty").alias("aged_365_qty"))
    rows = stock.join(latest, ["sku_no", "physical_warehouse_name"], "left")
    share = F.when((F.col("inventory_qty") > 0) & F.col("aged_90_qty").isNotNull(),
                   F.col("aged_90_qty") / F.col("inventory_qty"))
    return rows.select("sku_no", "physical_warehouse_name", "inventory_qty", "saleable_qty",
                       "aged_90_qty", "aged_365_qty", share.alias("aged_share"))


PROFIT_AMOUNTS = ("sales_income_gmv", "net_sales_amount", "gross_profit_amount", "marketplace_profit",
                  "fulfillment_fee", "commission_fee", "advertising_fee")


def profit_breakdown(order_profit: DataFrame) -> DataFrame:
    """Profit totals by SKU, marketplace and country (copies once, NULL amounts as 0)."""
    rows = order_profit.dropDuplicates(["profit_id"])
    return rows.groupBy("sku_no", "marketplace", "country").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(F.coalesce(c, F.lit(0))).cast("decimal(28,2)").alias(c) for c in PROFIT_AMOUNTS],
    )


def order_profit_alignment(order_lines: DataFrame, order_profit: DataFrame) -> DataFrame:
    """Sales and profit per order number, each side summed before matching (no fan-out)."""
    money0 = F.lit(0).cast("decimal(28,2)")
    sales = order_lines.dropDuplicates(["line_id"]).groupBy("platform_order_no").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.coalesce("sales_amount", F.lit(0))).cast("decimal(28,2)").alias("sales_amount"),
    )
    profit = order_profit.dropDuplicates(["profit_id"]).groupBy("platform_order_no").agg(
        F.count(F.lit(1)).alias("profit_rows"),
        F.sum(F.coalesce("sales_income_gmv", F.lit(0))).cast("decimal(28,2)").alias("gmv"),
    )
    both = sales.join(profit, "platform_order_no", "full")
    z = F.lit(0).cast("long")
    amount, gmv = F.coalesce("sales_amount", money0), F.coalesce("gmv", money0)
    return both.select(
        "platform_order_no", F.coalesce("line_count", z).alias("line_count"), amount.alias("sales_amount"),
        F.coalesce("profit_rows", z).alias("profit_rows"), gmv.alias("gmv"),
        (amount - gmv).cast("decimal(29,2)").alias("difference"),
    )


def currency_mix_check(order_lines: DataFrame, as_of: dt.date, lookback_days: int = 60) -> DataFrame:
    """Windowed sales per SKU and currency, for SKUs whose sales mix currencies."""
    lines = sg.in_lookback(order_lines, as_of, lookback_days).where(
        F.col("sku_no").isNotNull() & F.col("currency").isNotNull()).dropDuplicates(["line_id"])
    per = lines.groupBy("sku_no", "currency").agg(
        F.sum(F.coalesce("sales_qty", F.lit(0))).alias("sales_qty"),
        F.sum(F.coalesce("sales_amount", F.lit(0))).cast("decimal(28,2)").alias("sales_amount"),
        F.count(F.lit(1)).alias("line_count"),
    )
    mixed = per.groupBy("sku_no").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return per.join(mixed.select("sku_no"), "sku_no", "left_semi")


def late_arrival_profile(order_lines: DataFrame) -> DataFrame:
    """Distribution of recording lag (days from sale to record), to size lateness allowances.

    The cumulative share runs over the distinct lag values only (a few dozen rows).
    """
    lines = order_lines.where(F.col("sales_date").isNotNull()).dropDuplicates(["line_id"])
    lag = F.datediff(F.to_date("created_at"), F.col("sales_date"))
    per = lines.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("sales_qty", F.lit(0))).alias("sales_qty"))
    total = F.sum("lines").over(Window.partitionBy())
    upto = F.sum("lines").over(Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0))
    return per.select("lag_days", "lines", "sales_qty", (F.col("lines") / total).alias("share"),
                      (upto / total).alias("cumulative_share"))


def stockout_periods(stock_history: DataFrame, order_lines: DataFrame, line_warehouses: DataFrame,
                     before_days: int = 28) -> DataFrame:
    """Unbroken runs of recorded days without saleable stock, per SKU and warehouse.

    Days without a record neither break a run nor count.  ``units_before`` is what the warehouse shipped
    of the SKU in the ``before_days`` days before the run.
    """
    keys = ["sku_no", "physical_warehouse_name"]
    days = stock_history.where("sku_no is not null and physical_warehouse_name is not null and saleable_qty is not null") \
        .dropDuplicates(["history_id"]).groupBy(*keys, "stock_date").agg(F.sum("saleable_qty").alias("stock"))
    place = Window.partitionBy(*keys)
    in_stock_before = F.count_if(F.col("stock") > 0).over(place.orderBy("stock_date"))
    runs = days.withColumn("run", in_stock_before).withColumn("last", F.max("stock_date").over(place)).where("stock <= 0")
    periods = runs.groupBy(*keys, "run", "last").agg(
        F.min("stock_date").alias("start_date"), F.max("stock_date").alias("end_date"), F.count("*").alias("days_out"))
    shipped = order_lines.where("sku_no is not null and sales_date is not null").dropDuplicates(["line_id"]).join(
        line_warehouses, "line_id").groupBy("sku_no", "physical_warehouse_name", "sales_date").agg(
        F.sum(F.coalesce("sales_qty", F.lit(0))).alias("units")).alias("s")
    before = F.expr(f"s.sku_no = p.sku_no and s.physical_warehouse_name = p.physical_warehouse_name "
                    f"and s.sales_date between date_sub(p.start_date, {int(before_days)}) and date_sub(p.start_date, 1)")
    return periods.alias("p").join(shipped, before, "left").groupBy(
        "p.sku_no", "p.physical_warehouse_name", "start_date", "end_date", "days_out", "last").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units_before")).select(
        *keys, "start_date", "end_date", "days_out", (F.col("end_date") == F.col("last")).alias("ongoing"), "units_before")


SKETCH_SIZE = 1000  # keeps ranks within half a percent


def transit_summaries(shipments: DataFrame) -> DataFrame:
    """Per shipping method and month of arrival: received shipments and a mergeable sketch of their days in transit."""
    received = shipments.where((status("shipping_status") == "received") & F.col("shipping_date").isNotNull()
                               & F.col("warehouse_date").isNotNull())
    days = F.datediff("warehouse_date", "shipping_date").cast("long")
    return received.groupBy(status("shipping_method").alias("shipping_method"), F.trunc("warehouse_date", "month").alias("month")).agg(
        F.count("*").alias("shipments"), F.kll_sketch_agg_bigint(days, F.lit(SKETCH_SIZE)).alias("sketch"))


def transit_time_percentiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Rolling percentiles of days in transit per method, merged from the stored monthly summaries.

    A month's figures cover the ``months`` months that end with it, up to the method's last arrival.
    """
    last = summaries.groupBy("shipping_method").agg(F.max("month").alias("last")).withColumnRenamed("shipping_method", "method")
    ahead = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.add_months("month", n))
    periods = summaries.withColumn("period", F.explode(ahead)).join(
        F.broadcast(last), F.expr("shipping_method <=> method and period <= last"))  # a row per shipping method
    merged = periods.groupBy("shipping_method", F.col("period").alias("month")).agg(
        F.sum("shipments").alias("shipments"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select("shipping_method", "month", "shipments", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("double").alias(name)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p95", 0.95))])
