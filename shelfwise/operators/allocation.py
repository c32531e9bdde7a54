"""Sharing out scarce supplier capacity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exact import int_div, scaled_long
from shelfwise.operators import plan as pl
from shelfwise.operators import signals as sg
from shelfwise.operators.ranking import rank_rows
from shelfwise.operators.report import running_sum
from shelfwise.params import PlanParams


def supplier_capacity(slots: DataFrame, as_of: dt.date, horizon_days: int) -> DataFrame:
    """Free units per supplier over the days after ``as_of``; NULL and negative slots count 0."""
    dates = F.col("slot_date").between(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=horizon_days)))
    return slots.where(dates & F.col("supplier_name").isNotNull()).groupBy("supplier_name").agg(
        F.sum(F.greatest(F.coalesce("available_qty", F.lit(0)), F.lit(0))).cast("long").alias("capacity"))


def supply_allocation(t, slots: DataFrame, p: PlanParams = PlanParams()) -> DataFrame:
    """Fill each supplier's orders by urgency, margin and promotions until its capacity is used up.

    The first order that doesn't fit gets what is left, in whole minimum lots; later ones get nothing.
    A supplier without slots has no limit.  All orders are ranked and summed together in order of
    supplier and each supplier's start is taken off again, so a large supplier needs no task of its own.
    """
    as_of = sg.resolve_as_of(t.order_lines, p.as_of_date)
    frame = pl.replenishment_frame(t, p, as_of).where(F.col("_recommended") > 0)
    orders = frame.groupBy("sku_no").agg(
        F.max("master_supplier").alias("master_supplier"), F.max("_recommended").alias("recommended_qty"),
        F.max("_moq").alias("moq"), F.max("_promo").alias("promo"), F.max("_priority").alias("priority"),
        F.max("g_rate_sum").alias("rate_sum"), F.max("g_rate_n").alias("rate_n"))
    bought = t.purchase_lines.where(F.col("sku_no").isNotNull()).groupBy("sku_no").agg(F.max("supplier_name").alias("bought_from"))
    orders = orders.join(bought, "sku_no", "left").withColumn("supplier_name", F.coalesce("master_supplier", "bought_from"))
    # The mean rate as whole part and two groups of nine decimals, which compare exactly.
    n, step = F.when(F.col("rate_n") > 0, F.col("rate_n").cast("long")), F.lit(10**9)
    total = scaled_long(F.col("rate_sum"), 4)
    rest = F.pmod(total, n)
    parts = {"rate_0": int_div(total - rest, n), "rate_1": int_div(rest * step, n), "rate_2": int_div(F.pmod(rest * step, n) * step, n)}
    orders = orders.withColumns(parts).select("supplier_name", "sku_no", "recommended_qty", "moq", "promo", "priority", *parts)
    order = [F.col("supplier_name").asc_nulls_first(), pl.priority_rank(F.col("priority")).asc(),
             *[F.col(c).desc_nulls_last() for c in parts], F.col("promo").desc(), F.col("sku_no").asc()]
    ranked = running_sum(rank_rows(orders, order, "_k"), "_k", "recommended_qty", "_upto")
    starts = ranked.groupBy(F.col("supplier_name").alias("_supplier")).agg(
        (F.min("_k") - 1).alias("_first"), F.min(F.col("_upto") - F.col("recommended_qty")).alias("_before"))
    rows = ranked.join(starts, F.expr("supplier_name <=> _supplier")).join(
        supplier_capacity(slots, as_of, p.horizon_days), "supplier_name", "left")
    upto = F.col("_upto") - F.col("_before")
    left = F.col("capacity") - upto + F.col("recommended_qty")
    lots = F.when(F.col("moq") > 0, left - F.pmod(left, F.col("moq"))).otherwise(left)
    return rows.select(
        "sku_no", "supplier_name", "capacity", (F.col("_k") - F.col("_first")).alias("fill_order"), "recommended_qty",
        F.when(F.col("capacity").isNull() | (upto <= F.col("capacity")), F.col("recommended_qty"))
        .when(left > 0, lots).otherwise(0).cast("long").alias("allocated_qty"))
