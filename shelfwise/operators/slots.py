"""Which dated production slot makes which monthly order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ranking import rank_rows
from shelfwise.operators.report import running_sum

CELL_UNITS = 1000  # of a supplier's queue that are matched at a time


def in_queue(rows: DataFrame, order: list[str], qty: str) -> DataFrame:
    """``rows`` with the units ``first`` to ``last`` (exclusive) that each has in its supplier's queue.

    All suppliers are ranked and summed together and each one's start is taken off again, so a large
    supplier needs no task of its own.
    """
    ranked = rank_rows(rows, [F.col(c).asc() for c in ("supplier_name", *order)], "_k")
    summed = running_sum(ranked, "_k", qty, "_upto")
    starts = summed.groupBy("supplier_name").agg(F.min(F.col("_upto") - F.col(qty)).alias("_before"))
    placed = summed.join(starts, "supplier_name").withColumn("last", F.col("_upto") - F.col("_before"))
    return placed.withColumn("first", F.col("last") - F.col(qty)).drop("_k", "_upto", "_before")


def _cells() -> Column:
    return F.explode(F.expr(f"sequence(first div {CELL_UNITS}, (last - 1) div {CELL_UNITS})")).alias("cell")


def slot_schedule(orders: DataFrame, slots: DataFrame) -> DataFrame:
    """Match orders (sku_no, month, order_qty, order_by_date, supplier_name) to slots, first come, first served.

    A supplier's orders queue by date and SKU and its slots by date and id; the first unit ordered takes the
    first free unit.  Orders and slots are thus pieces of one line each, and meet where these overlap.  Both are
    cut into cells of equal length, so that they are joined on equal keys.  What no slot makes, or an order
    without supplier, is a row without slot.
    """
    queued = in_queue(orders.where("order_qty > 0 and supplier_name is not null"), ["order_by_date", "sku_no", "month"], "order_qty")
    free = in_queue(slots.where("available_qty > 0 and supplier_name is not null and slot_date is not null").select(
        "supplier_name", "slot_date", "slot_id", "available_qty"), ["slot_date", "slot_id"], "available_qty")
    a, b = queued.select("*", _cells()).alias("a"), free.select("*", _cells()).alias("b")
    low, high = F.greatest("a.first", "b.first"), F.least("a.last", "b.last")
    met = a.join(b, ["supplier_name", "cell"]).where(
        (low < high) & F.expr(f"cell = greatest(a.first, b.first) div {CELL_UNITS}"))  # once, where they begin to overlap
    made = met.select("sku_no", "month", "slot_id", "supplier_name", "slot_date", (high - low).alias("qty"),
                      F.datediff("slot_date", "order_by_date").alias("days_late"))
    capacity = free.groupBy("supplier_name").agg(F.max("last").alias("capacity"))
    missing = F.col("last") - F.greatest("first", F.coalesce("capacity", F.lit(0)))
    left = queued.join(capacity, "supplier_name", "left").select("sku_no", "month", "supplier_name", missing.alias("qty"))
    left = left.where("qty > 0").unionByName(orders.where("order_qty > 0 and supplier_name is null").select(
        "sku_no", "month", "supplier_name", F.col("order_qty").alias("qty")))
    return made.unionByName(left, allowMissingColumns=True)
