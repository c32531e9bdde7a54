"""Review operators over the plan: flags for manual review, actions, priority scores, MOQ and
capacity checks, and data-quality audits of the sources (freshness, keys, duplicates)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import signals as sg


def per_sku(frame: DataFrame, *cols) -> DataFrame:
    """One row per SKU of a plan frame; repeated master rows agree on every plan value."""
    return frame.select("sku_no", *cols).dropDuplicates(["sku_no"])


def _coverage_below(days: Column, lookback_days: int) -> Column:
    """coverage < days, exactly (coverage exists only with positive lookback demand)."""
    return (F.col("q") > 0) & (F.col("_position") * F.lit(lookback_days) < days * F.col("q"))


def amplified(raw: Column, recommended: Column, moq: Column) -> Column:
    """The MOQ excess (recommended - raw) exceeds the raw need."""
    return (raw > 0) & (moq > 0) & ((recommended - raw) > raw)


def review_flags(frame: DataFrame) -> DataFrame:
    """One boolean per review reason and SKU.

    no_sales: no positive lookback demand; bad_stock: no stock record or negative saleable sum;
    old_stock: stock older than 365 days; large_moq: MOQ excess larger than the need;
    missing_lead_time: no production cycle on record; weak_margin: windowed marketplace profit
    <= 0; large_inbound: in transit plus on order exceeds saleable stock.
    """
    c = F.col
    z = F.lit(0)
    flags = frame.select(
        "sku_no",
        (c("q") <= 0).alias("no_sales"),
        (c("has_stock").isNull() | (F.coalesce(c("saleable_qty"), z) < 0)).alias("bad_stock"),
        (c("_aged365") > 0).alias("old_stock"),
        amplified(c("_raw"), c("_recommended"), c("_moq")).alias("large_moq"),
        c("production_cycle").isNull().alias("missing_lead_time"),
        (c("has_profit").isNotNull() & (c("marketplace_profit") <= 0)).alias("weak_margin"),
        ((F.coalesce(c("in_transit_qty"), z) + F.coalesce(c("po_qty"), z)) > F.coalesce(c("saleable_qty"), z))
        .alias("large_inbound"),
    )
    return flags.dropDuplicates(["sku_no"])


def moq_amplification(frame: DataFrame) -> DataFrame:
    """SKUs with a need and an MOQ: how much the MOQ inflates the order."""
    rows = per_sku(frame, "_raw", "_moq", "_recommended").where((F.col("_raw") > 0) & (F.col("_moq") > 0))
    excess = F.col("_recommended") - F.col("_raw")
    return rows.select(
        "sku_no", F.col("_raw").alias("raw_replenishment_qty"), F.col("_moq").alias("supplier_moq"),
        F.col("_recommended").alias("recommended_qty"), excess.alias("excess_qty"),
        (excess > F.col("_raw")).alias("amplified"),
    )


def capacity_check(frame: DataFrame) -> DataFrame:
    """Orders against the largest known production capacity of the SKU's purchase lines."""
    rows = per_sku(frame, "_recommended", "production_capacity").where(F.col("_recommended") > 0)
    cap = F.col("production_capacity")
    short = F.when(cap.isNotNull(), F.greatest(F.lit(0).cast("long"), F.col("_recommended") - cap))
    return rows.select(
        "sku_no", F.col("_recommended").alias("recommended_qty"), cap.alias("capacity"),
        short.alias("shortfall_qty"), F.coalesce(short > 0, F.lit(False)).alias("over_capacity"),
    )


def business_action(frame: DataFrame) -> DataFrame:
    """investigate (no demand or no stock record), pause (overstock_aging), order, or watch."""
    c = F.col
    action = (
        F.when((c("q") <= 0) | c("has_stock").isNull(), "investigate")
        .when(c("_priority") == "overstock_aging", "pause")
        .when(c("_recommended") > 0, "order")
        .otherwise("watch")
    )
    return per_sku(frame, "q", "has_stock", "_priority", "_recommended").select(
        "sku_no", c("_priority").alias("priority"), c("_recommended").alias("recommended_qty"),
        action.alias("action"),
    )


def one_off_demand_from(order_sku: DataFrame) -> DataFrame:
    """SKUs whose positive lookback demand comes at least 80% from one order."""
    per = order_sku.groupBy("sku_no").agg(
        F.sum("sales_qty").alias("sales_qty"), F.max("sales_qty").alias("top_order_qty")
    ).where(F.col("sales_qty") > 0)
    return per.select(
        "sku_no", "sales_qty", "top_order_qty",
        (F.col("top_order_qty").cast("double") / F.col("sales_qty")).alias("top_share"),
        (F.col("top_order_qty") * 5 >= F.col("sales_qty") * 4).alias("one_off"),
    )


def one_off_demand(order_lines: DataFrame, as_of: dt.date, lookback_days: int = 60) -> DataFrame:
    return one_off_demand_from(sg.order_sku_lines(order_lines, as_of, lookback_days))


def recent_delay(shipments: DataFrame, as_of: dt.date, days: int = 180) -> DataFrame:
    """Mean delay of each SKU's shipments shipped in the ``days`` days ending on ``as_of``."""
    start = as_of - dt.timedelta(days=days - 1)
    return shipments.where(
        F.col("delay_days").isNotNull() & F.col("shipping_date").between(F.lit(start), F.lit(as_of))
        & F.col("sku_no").isNotNull()
    ).groupBy("sku_no").agg(F.avg("delay_days").alias("mean_recent_delay"))


def priority_adjustment(frame: DataFrame, one_off: DataFrame, delays: DataFrame, lookback_days: int = 60,
                        protected: DataFrame | None = None) -> DataFrame:
    """Score each SKU up or down by review rules, leaving its label unchanged.

    +1 each: high margin (mean gross rate >= 30) with coverage below lead + safety; planned
    promotion units; recent mean inbound delay above 7 days; protected SKU.
    -1 each: stock older than 365 days; windowed marketplace profit <= 0; no demand or one-off
    demand; order inflated by MOQ.
    """
    c = F.col
    rows = per_sku(frame, "q", "_position", "_lead", "_safety", "_promo", "_aged365", "_raw", "_moq",
                   "_recommended", "_priority", "has_profit", "marketplace_profit", "g_rate_sum", "g_rate_n")
    rows = rows.join(one_off.select("sku_no", "one_off"), "sku_no", "left") \
        .join(delays, "sku_no", "left")
    if protected is not None:
        rows = rows.join(protected.select("sku_no").distinct().withColumn("is_protected", F.lit(True)),
                         "sku_no", "left")
    else:
        rows = rows.withColumn("is_protected", F.lit(None).cast("boolean"))

    def point(cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)

    high_margin = (c("g_rate_n") > 0) & (c("g_rate_sum") >= c("g_rate_n") * 30)
    score = (
        point(high_margin & _coverage_below(c("_lead") + c("_safety"), lookback_days))
        + point(c("_promo") > 0)
        + point(c("mean_recent_delay") > 7)
        + point(c("is_protected"))
        - point(c("_aged365") > 0)
        - point(c("has_profit").isNotNull() & (c("marketplace_profit") <= 0))
        - point((c("q") <= 0) | c("one_off"))
        - point(amplified(c("_raw"), c("_recommended"), c("_moq")))
    ).cast("int")
    return rows.select(
        "sku_no", c("_priority").alias("priority"), score.alias("score"),
        (score > 0).alias("raised"), (score < 0).alias("lowered"),
    )


def data_freshness(t, as_of: dt.date) -> DataFrame:
    """Newest date of each dated source and its age in days at the planning date."""
    sources = (
        ("order_lines", "sales_date", F.col("sales_date")),
        ("order_profit", "created_at", F.to_date("created_at")),
        ("stock_levels", "updated_at", F.to_date("updated_at")),
        ("aging_snapshots", "snapshot_date", F.col("snapshot_date")),
        ("inbound_shipments", "shipping_date", F.col("shipping_date")),
        ("purchase_lines", "expected_delivery_date", F.col("expected_delivery_date")),
        ("promotion_plans", "promotion_start_date", F.col("promotion_start_date")),
    )
    parts = [
        t.table(name).agg(F.max(expr).alias("newest_date")).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("date_column"), "newest_date",
            F.datediff(F.lit(as_of), F.col("newest_date")).alias("age_days"),
        )
        for name, col, expr in sources
    ]
    return reduce(DataFrame.unionByName, parts)


def promotion_check(promotion_plans: DataFrame, sales: DataFrame, lookback_days: int = 60) -> DataFrame:
    """Validity of each promotion and its planned units against the SKU's run-rate demand."""
    c = F.col
    start, end, units = c("promotion_start_date"), c("promotion_end_date"), c("plan_discount_count")
    missing = start.isNull() | end.isNull()
    reversed_ = F.coalesce(end < start, F.lit(False))
    days = F.when(~missing & ~reversed_, F.datediff(end, start) + 1)
    rows = promotion_plans.join(sales.select("sku_no", c("sales_qty").alias("q")), "sku_no", "left")
    ratio = F.when((c("q") > 0) & days.isNotNull() & units.isNotNull(),
                   (units * F.lit(lookback_days)).cast("double") / (c("q") * days).cast("double"))
    return rows.select(
        "promo_id", "sku_no", missing.alias("missing_dates"), reversed_.alias("reversed"),
        (units.isNull() | (units <= 0)).alias("bad_units"), days.cast("int").alias("days"),
        ratio.alias("run_rate_ratio"),
    )


def master_duplicates(sku_master: DataFrame) -> DataFrame:
    """SKUs recorded more than once in the master, which duplicate plan rows."""
    return sku_master.where(F.col("sku_no").isNotNull()).groupBy("sku_no").agg(
        F.count(F.lit(1)).alias("master_rows"),
        F.count_if(F.col("delete_flag") == 1).alias("deleted_rows"),
        F.count_distinct("sku_name").alias("distinct_names"),
        F.count_distinct("supplier_name").alias("distinct_suppliers"),
    ).where(F.col("master_rows") >= 2)


def key_audit(relation: str, left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join cardinality of ``left`` -> ``right`` on exact ``keys`` without running the join.

    Each side is counted per key first; the inner-join size is the sum over keys of
    left count x right count, so fan-out never materializes.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    lk = left.where(~null_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("ln"))
    rk = right.where(~null_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("rn"))
    matched = lk.join(rk, keys, "left")
    zero = F.lit(0).cast("long")
    names = ("left_rows", "null_key_rows", "orphan_keys", "orphan_rows", "dup_right_keys", "join_rows")

    def stats(df: DataFrame, **exprs: Column) -> DataFrame:
        return df.agg(*[exprs.get(n, zero).cast("long").alias(n) for n in names])

    parts = [
        stats(left, left_rows=F.count(F.lit(1)), null_key_rows=F.count_if(null_key)),
        stats(matched,
              orphan_keys=F.count_if(F.col("rn").isNull()),
              orphan_rows=F.coalesce(F.sum(F.when(F.col("rn").isNull(), F.col("ln"))), zero),
              join_rows=F.coalesce(F.sum(F.col("ln") * F.col("rn")), zero)),
        stats(rk, dup_right_keys=F.count_if(F.col("rn") > 1)),
    ]
    one = reduce(DataFrame.unionByName, parts).agg(*[F.sum(n).cast("long").alias(n) for n in names])
    return one.select(F.lit(relation).alias("relation"), *names)


def join_key_audit(t) -> DataFrame:
    """Orphans, duplicate keys and fan-out of the joins between sources without foreign keys."""
    lines, master = t.distinct("order_lines"), t.sku_master
    parts = [
        key_audit("sales_sku", lines, master, ["sku_no"]),
        key_audit("stock_sku", t.stock_levels, master, ["sku_no"]),
        key_audit("purchase_sku", t.purchase_lines, master, ["sku_no"]),
        key_audit("promotion_sku", t.promotion_plans, master, ["sku_no"]),
        key_audit("sales_store", lines, t.shops, ["store_name"]),
        key_audit("profit_line", t.distinct("order_profit"), lines, ["platform_order_no", "sku_no"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def listing_match(listings: DataFrame, sku_master: DataFrame) -> DataFrame:
    """How many marketplace listing SKUs equal internal SKUs exactly, loosely or not at all."""
    norm = F.lower(F.trim(F.col("sku_no")))
    exact = sku_master.where(F.col("sku_no").isNotNull()).select(
        F.col("sku_no").alias("marketplace_sku_no")).distinct().withColumn("exact", F.lit(True))
    loose = sku_master.where(F.col("sku_no").isNotNull()).select(norm.alias("_norm")).distinct() \
        .withColumn("loose", F.lit(True))
    rows = listings.select("marketplace_sku_no", F.lower(F.trim("marketplace_sku_no")).alias("_norm")) \
        .join(exact, "marketplace_sku_no", "left").join(loose, "_norm", "left")
    key = F.col("marketplace_sku_no")
    return rows.agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(key.isNull()).alias("null_keys"),
        F.count_if(F.col("exact").isNotNull()).alias("exact_matches"),
        F.count_if(F.col("exact").isNull() & F.col("loose").isNotNull()).alias("loose_matches"),
        F.count_if(key.isNotNull() & F.col("exact").isNull() & F.col("loose").isNull()).alias("unmatched"),
    )
