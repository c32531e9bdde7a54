"""Stockout warnings as the plan would have given them on past Mondays, next to what happened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import signals as sg
from shelfwise.operators import supply as su
from shelfwise.params import PlanParams
from shelfwise.sources.tables import distinct_rows

KINDS = ("stock", "sold", "transit")


def monday_from(day: Column) -> Column:
    """``day`` itself if it is a Monday, else the next one."""
    return F.next_day(F.date_sub(day, 1), "MON")


def changes(rows: DataFrame, kind: str, *dated: tuple[Column, Column]) -> DataFrame:
    """sku_no, day and what ``kind`` (stock, sold or transit) changes by, for each pair of day and amount."""
    rows = rows.select("sku_no", F.inline(F.array(*[F.struct(day.alias("day"), n.cast("long").alias("n")) for day, n in dated])))
    return rows.where("sku_no is not null and day is not null").select(
        "sku_no", "day", *[(F.col("n") if c == kind else F.lit(0).cast("long")).alias(c) for c in KINDS])


def stock_changes(stock_history: DataFrame) -> DataFrame:
    """Changes of a SKU's stock: each warehouse keeps its last recorded quantity until it records another."""
    recorded = distinct_rows(stock_history, "stock_history").where("physical_warehouse_name is not null and saleable_qty is not null")
    daily = recorded.where("sku_no is not null and stock_date is not null").groupBy(
        "sku_no", "physical_warehouse_name", "stock_date").agg(F.sum("saleable_qty").alias("qty"))
    before = F.lag("qty", 1, 0).over(Window.partitionBy("sku_no", "physical_warehouse_name").orderBy("stock_date"))
    return changes(daily.withColumn("change", F.col("qty") - before), "stock", (F.col("stock_date"), F.col("change")))


def sales_changes(order_lines: DataFrame, first: dt.date, last: dt.date, lookback_days: int) -> DataFrame:
    """Units enter the lookback sum once they are sold and recorded, and leave it ``lookback_days`` after the sale."""
    lines = sg.in_lookback(order_lines, last, (last - first).days + lookback_days).where("sku_no is not null")
    lines = lines.dropDuplicates(["line_id"]).select(
        "sku_no", monday_from(F.greatest("sales_date", F.to_date("created_at"))).alias("enters"),
        monday_from(F.date_add("sales_date", lookback_days)).alias("leaves"), F.coalesce("sales_qty", F.lit(0)).alias("qty"))
    return changes(lines.where("enters < leaves"), "sold", (F.col("enters"), F.col("qty")), (F.col("leaves"), -F.col("qty")))


def transit_changes(shipments: DataFrame) -> DataFrame:
    """Units are under way from their shipping date until the warehouse has them."""
    under_way = su.status("shipping_status").isin("in_transit", "customs_hold")
    sent = shipments.where("shipping_date is not null").where((F.col("warehouse_date") > F.col("shipping_date")) | (F.col("warehouse_date").isNull() & under_way))
    qty = F.coalesce("shipping_qty", F.lit(0))
    return changes(sent, "transit", (F.col("shipping_date"), qty), (F.col("warehouse_date"), -qty))


def stockout_warning_backtest(t, p: PlanParams = PlanParams()) -> DataFrame:
    """One row per past Monday and SKU: the warning of that day, and whether stock ran out within the lead time.

    Only what was known on the day counts: the stock recorded last, lines recorded by then and shipments
    under way.  Each is a sum of dated changes, so one window over a SKU's days gives all of them as of
    every Monday.  Mondays whose lead time ends after the last recorded day can't be judged and are left out.
    """
    first, last = t.stock_history.agg(F.min("stock_date"), F.max("stock_date")).first()
    first, last = first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1)
    stock = stock_changes(t.stock_history)
    mondays = stock.groupBy("sku_no").agg(monday_from(F.min("day")).alias("monday")).where(F.col("monday") <= F.lit(last))
    mondays = mondays.select("sku_no", F.explode(F.expr(f"sequence(monday, date'{last}', interval 7 days)")).alias("day"))
    events = changes(mondays, "stock", (F.col("day"), F.lit(0))).withColumn("judged", F.lit(True))
    for more in (stock, sales_changes(t.order_lines, first, last, p.lookback_days), transit_changes(t.inbound_shipments)):
        events = events.unionByName(more, allowMissingColumns=True)
    days = events.groupBy("sku_no", "day").agg(*[F.sum(c).alias(c) for c in KINDS], F.max("judged").alias("judged"))

    by_day = Window.partitionBy("sku_no").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("sku_no", "day", "judged", F.sum("stock").over(so_far).alias("saleable_qty"),
                       F.sum("sold").over(so_far).alias("sales_qty"), F.sum("transit").over(so_far).alias("in_transit_qty"))
    tomorrow = F.date_add("day", 1)
    stays_out = (F.col("saleable_qty") <= 0) & (F.coalesce(F.lead("day").over(by_day), F.lit(dt.date.max)) > tomorrow)
    later = F.min(F.when(F.col("saleable_qty") <= 0, F.col("day"))).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    days = days.withColumn("next_out", F.when(stays_out, tomorrow).otherwise(later)).where("judged and sales_qty > 0")

    terms = sg.purchase_terms(t.purchase_lines).select("sku_no", "production_cycle")
    policy = sg.inventory_rollup(t.stock_levels).select("sku_no", "safe_stock_days")
    days = days.join(terms, "sku_no", "left").join(policy, "sku_no", "left").withColumns({
        "lead": F.coalesce("production_cycle", F.lit(p.lead_time_days)).cast("int"),
        "safety": F.coalesce("safe_stock_days", F.lit(p.safety_days)).cast("int")})
    covered, sold = (F.col("saleable_qty") + F.col("in_transit_qty")) * p.lookback_days, F.col("sales_qty")
    warning = F.when(F.col("saleable_qty") <= 0, "stockout").when(covered < F.col("lead") * sold, "critical_before_lead_time").when(
        covered < (F.col("lead") + F.col("safety")) * sold, "below_safety").otherwise("none")
    arrival = F.date_add("day", F.col("lead"))
    return days.where(arrival <= F.lit(last)).select(
        F.col("day").alias("as_of_date"), "sku_no", "sales_qty", "saleable_qty", "in_transit_qty", warning.alias("warning"),
        F.coalesce(F.col("next_out") <= arrival, F.lit(False)).alias("ran_out"))
