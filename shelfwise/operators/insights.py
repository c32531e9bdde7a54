"""Demand corrections and policy views built on the plan: outlier days, lost sales, demand
patterns, a corrected plan and a per-warehouse plan.

Planning practice names these corrections without fixing formulas, so every threshold
here is a parameter with a stated default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exact import int_div, shortfall_units
from shelfwise.operators import plan as pl
from shelfwise.operators import signals as sg
from shelfwise.operators.demand import clean_lines, daily_units
from shelfwise.params import PlanParams

MAD_SCALE = 1.4826  # makes the median absolute deviation comparable to a standard deviation


def demand_outlier_days(order_lines: DataFrame, z_limit: float = 5.0, min_ratio: float = 3.0,
                        accuracy: int = 10_000) -> DataFrame:
    """SKU-days whose units are far above the SKU's usual selling day.

    Robust z-score against the median and median absolute deviation of the SKU's selling days
    (``percentile_approx`` sketches per SKU, so a hot SKU is merged from partial sketches).
    A day is an outlier when z > ``z_limit`` and units >= ``min_ratio`` x median.
    """
    daily = daily_units(clean_lines(order_lines)).where(F.col("units") > 0)
    med = daily.groupBy("sku_no").agg(F.percentile_approx("units", 0.5, accuracy).alias("median_units"))
    dev = daily.join(med, "sku_no").withColumn("dev", F.abs(F.col("units") - F.col("median_units")))
    mad = dev.groupBy("sku_no").agg(F.percentile_approx("dev", 0.5, accuracy).alias("mad_units"))
    rows = dev.join(mad, "sku_no")
    scale = F.greatest(F.col("mad_units") * MAD_SCALE, F.lit(1.0))
    z = (F.col("units") - F.col("median_units")) / scale
    return rows.select(
        "sku_no", "sales_date", "units", F.col("median_units").cast("double").alias("median_units"),
        F.col("mad_units").cast("double").alias("mad_units"), z.alias("robust_z"),
        ((z > z_limit) & (F.col("units") >= F.col("median_units") * min_ratio)).alias("is_outlier"),
    )


def lost_sales_estimate(order_lines: DataFrame, aging_snapshots: DataFrame, stock_levels: DataFrame,
                        as_of: dt.date, lookback_days: int = 60, snapshot_days: int = 7) -> DataFrame:
    """Units lost to stockouts per SKU over the lookback window.

    A weekly snapshot with no units on hand over all warehouses marks the ``snapshot_days`` days from
    it as out of stock, also when it was taken just before the window.  The SKU's rate on its other
    days times the out-of-stock days estimates what it would have sold.  A SKU that was out of stock
    all the time takes its rate from the window before.  A SKU out of stock now but with no snapshot
    showing it is flagged, not estimated.
    """
    start, end = sg.window_bounds(as_of, lookback_days)
    snaps = sg.aging_by_day(aging_snapshots.where(F.col("sku_no").isNotNull() & F.col("snapshot_date").between(
        F.lit(start - dt.timedelta(days=snapshot_days - 1)), F.lit(end))))
    last = F.least(F.date_add("snapshot_date", snapshot_days - 1), F.lit(end))
    out_days = snaps.where(F.col("inventory_qty") <= 0).select(
        "sku_no", F.explode(F.sequence(F.greatest("snapshot_date", F.lit(start)), last)).alias("day")).distinct()
    daily = daily_units(clean_lines(sg.in_lookback(order_lines, as_of, lookback_days)))
    sold = daily.join(out_days.withColumnRenamed("day", "sales_date").withColumn("oos", F.lit(True)),
                      ["sku_no", "sales_date"], "left")
    per = sold.groupBy("sku_no").agg(
        F.sum("units").alias("window_units"),
        F.coalesce(F.sum(F.when(F.col("oos").isNull(), F.col("units"))), F.lit(0)).alias("in_stock_units"))
    oos = out_days.groupBy("sku_no").agg(F.count(F.lit(1)).alias("oos_days"))
    before = daily_units(clean_lines(sg.in_lookback(order_lines, start - dt.timedelta(days=1), lookback_days))) \
        .groupBy("sku_no").agg((F.sum("units") / lookback_days).alias("earlier_rate"))
    now_out = stock_levels.where(F.col("sku_no").isNotNull()).groupBy("sku_no").agg(
        (F.sum(F.coalesce("saleable_qty", F.lit(0))) <= 0).alias("out_of_stock_now"))
    rows = per.join(oos, "sku_no", "full").join(before, "sku_no", "left").join(now_out, "sku_no", "left")
    z = F.lit(0).cast("long")
    oos_days = F.coalesce("oos_days", z)
    in_stock_days = F.lit(lookback_days) - oos_days
    rate = F.when(in_stock_days > 0, F.coalesce("in_stock_units", z) / in_stock_days).otherwise(F.col("earlier_rate"))
    return rows.select(
        "sku_no", F.coalesce("window_units", z).alias("window_units"), oos_days.alias("oos_days"),
        in_stock_days.cast("long").alias("in_stock_days"), rate.alias("in_stock_rate"),
        F.coalesce(F.greatest(rate, F.lit(0.0)) * oos_days, F.lit(0.0)).alias("lost_units_est"),
        F.coalesce("out_of_stock_now", F.lit(False)).alias("out_of_stock_now"),
    )


def sku_demand_clusters(order_lines: DataFrame, as_of: dt.date, intermittent_share: float = 0.2,
                        decline_ratio: float = 0.6, seasonal_strength: float = 0.5) -> DataFrame:
    """Demand pattern per SKU over its monthly history: intermittent, declining, seasonal or steady.

    sale_day_share: share of days (first sale to ``as_of``) with positive units;
    trend_ratio: last six months over the six before; seasonal_strength: share of monthly
    variance explained by month of year, less what chance alone explains.  Months without sales since
    the first one count as 0.  First match wins in that order.
    """
    daily = daily_units(clean_lines(order_lines))
    sold = daily.groupBy("sku_no", F.trunc("sales_date", "month").alias("month")).agg(F.sum("units").alias("u"))
    months = F.sequence(F.min("month"), F.trunc(F.lit(as_of), "month"), F.expr("interval 1 month"))
    every = sold.groupBy("sku_no").agg(months.alias("months")).select("sku_no", F.explode("months").alias("month"))
    monthly = every.join(sold, ["sku_no", "month"], "left").fillna(0, ["u"])
    recent_start = F.add_months(F.trunc(F.lit(as_of), "month"), -5)
    prior_start = F.add_months(F.trunc(F.lit(as_of), "month"), -11)
    moy = monthly.groupBy("sku_no", F.month("month").alias("moy")).agg(F.avg("u").alias("moy_mean"),
                                                                       F.count(F.lit(1)).alias("moy_n"))
    overall = monthly.groupBy("sku_no").agg(
        F.avg("u").alias("mean_u"), F.var_pop("u").alias("var_u"), F.count(F.lit(1)).alias("months"), F.count_if(F.col("u") != 0).alias("months_active"),
        F.sum(F.when(F.col("month") >= recent_start, F.col("u")).otherwise(0)).alias("recent"),
        F.sum(F.when((F.col("month") >= prior_start) & (F.col("month") < recent_start), F.col("u")).otherwise(0))
        .alias("prior"))
    between = moy.join(overall.select("sku_no", "mean_u"), "sku_no").groupBy("sku_no").agg(
        (F.sum(F.col("moy_n") * (F.col("moy_mean") - F.col("mean_u")) ** 2) / F.sum("moy_n")).alias("var_between"), F.count(F.lit(1)).alias("moys"))
    days = daily.groupBy("sku_no").agg(
        F.count_if(F.col("units") > 0).alias("sale_days"),
        (F.datediff(F.lit(as_of), F.min("sales_date")) + 1).alias("span"))
    rows = overall.join(between, "sku_no").join(days, "sku_no")
    share = F.col("sale_days") / F.col("span")
    trend = F.when(F.col("prior") > 0, F.col("recent") / F.col("prior"))
    explained = F.col("var_between") / F.col("var_u")
    strength = F.when((F.col("var_u") > 0) & (F.col("months") > F.col("moys")), F.greatest(F.lit(0.0), 1 - (
        1 - explained) * (F.col("months") - 1) / (F.col("months") - F.col("moys"))))
    cv = F.when(F.col("mean_u") > 0, F.sqrt("var_u") / F.col("mean_u"))
    pattern = (F.when(share < intermittent_share, "intermittent")
               .when(F.coalesce(trend < decline_ratio, F.lit(False)), "declining")
               .when(F.coalesce((strength >= seasonal_strength) & (F.col("months") >= 24), F.lit(False)),
                     "seasonal")
               .otherwise("steady"))
    return rows.select("sku_no", "months_active", share.alias("sale_day_share"), cv.alias("cv_monthly"),
                       trend.alias("trend_ratio"), strength.alias("seasonal_strength"), pattern.alias("pattern"))


def seasonal_factor(order_lines: DataFrame, as_of: dt.date, lookback_days: int, horizon_days: int,
                    steady_units: float = 10.0) -> DataFrame:
    """Last year's units over the coming horizon relative to last year's lookback window.

    ``steady_units`` at an even rate are added to both periods, so a few units don't make a season.
    """
    ly = as_of - dt.timedelta(days=364)
    back_start, back_end = ly - dt.timedelta(days=lookback_days - 1), ly
    ahead_end = ly + dt.timedelta(days=horizon_days)
    daily = daily_units(clean_lines(order_lines.where(
        F.col("sales_date").between(F.lit(back_start), F.lit(ahead_end)))))
    per = daily.groupBy("sku_no").agg(
        F.sum(F.when(F.col("sales_date") <= F.lit(back_end), F.col("units"))).alias("ly_back"),
        F.sum(F.when(F.col("sales_date") > F.lit(back_end), F.col("units"))).alias("ly_ahead"))
    ahead, back = (F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in ("ly_ahead", "ly_back"))
    scale = lookback_days / horizon_days
    return per.select("sku_no", ((ahead * scale + steady_units) / (back + steady_units)).alias("factor"))


def promotion_excess(order_lines: DataFrame, promotion_plans: DataFrame, as_of: dt.date, lookback_days: int) -> DataFrame:
    """Units that past promotions added to each SKU's lookback window: promo_excess.

    The SKU's rate on its other days is what it would have sold on promotion days.
    """
    start, end = sg.window_bounds(as_of, lookback_days)
    first, last = F.greatest("promotion_start_date", F.lit(start)), F.least("promotion_end_date", F.lit(end))
    days = promotion_plans.where((first <= last) & F.col("sku_no").isNotNull()).select(
        "sku_no", F.explode(F.sequence(first, last)).alias("sales_date")).distinct()
    daily = daily_units(clean_lines(sg.in_lookback(order_lines, as_of, lookback_days)))
    per = days.withColumn("promo", F.lit(1)).join(daily, ["sku_no", "sales_date"], "full").groupBy("sku_no").agg(
        F.sum("promo").alias("promo_days"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(F.col("promo") == 1, F.col("units"))), F.lit(0)).alias("promo_units"))
    other = lookback_days - F.col("promo_days")
    usual = (F.col("units") - F.col("promo_units")) * F.col("promo_days") / other
    return per.where((F.col("promo_days") > 0) & (other > 0)).select(
        "sku_no", F.greatest(F.col("promo_units") - usual, F.lit(0.0)).alias("promo_excess"))


def seasonal_demand_plan(t, p: PlanParams = PlanParams(), z_limit: float = 5.0) -> DataFrame:
    """The plan with its lookback demand corrected before the order formula.

    corrected units = (window units - units that past promotions added, or the excess of outlier days
    over the SKU median if that is more, + estimated lost units) x seasonal factor, floored at 0 and rounded half up to whole units;
    then the exact order formula runs on the corrected units.  Planned promotions are already
    added by the formula itself.
    """
    as_of = sg.resolve_as_of(t.order_lines, p.as_of_date)
    n = p.lookback_days
    outliers = demand_outlier_days(sg.in_lookback(t.order_lines, as_of, n), z_limit) \
        .where(F.col("is_outlier")).groupBy("sku_no").agg(
            F.sum(F.col("units") - F.col("median_units")).alias("outlier_excess"))
    lost = lost_sales_estimate(t.order_lines, t.aging_snapshots, t.stock_levels, as_of, n) \
        .select("sku_no", "lost_units_est")
    season = seasonal_factor(t.order_lines, as_of, n, p.horizon_days)
    promoted = promotion_excess(t.order_lines, t.promotion_plans, as_of, n)
    sig = pl.plan_signals(t, p, as_of)
    for correction in (outliers, lost, season, promoted):
        sig = sig.join(correction, "sku_no", "left")
    base = F.coalesce("sales_qty", F.lit(0)).cast("double")
    corrected = (base - F.greatest(F.coalesce("outlier_excess", F.lit(0.0)), F.coalesce("promo_excess", F.lit(0.0))) + F.coalesce("lost_units_est", F.lit(0.0))) \
        * F.coalesce("factor", F.lit(1.0))
    adjusted = F.floor(F.greatest(corrected, F.lit(0.0)) + F.lit(0.5)).cast("long")
    sig = sig.withColumn("base_sales_qty", F.coalesce("sales_qty", F.lit(0).cast("long"))) \
        .withColumn("sales_qty", adjusted)
    planned = pl.apply_policy(sig, n, F.lit(p.target_days), F.lit(p.safety_days), F.lit(p.lead_time_days),
                              F.lit(p.horizon_days))
    return planned.select(
        *pl.core_exprs(), "base_sales_qty",
        F.coalesce("outlier_excess", F.lit(0.0)).alias("outlier_excess"),
        F.coalesce("promo_excess", F.lit(0.0)).alias("promo_excess"),
        F.coalesce("lost_units_est", F.lit(0.0)).alias("lost_units_est"),
        F.coalesce("factor", F.lit(1.0)).alias("seasonal_factor"),
    )


def split_units(rows: DataFrame, total: str, weight: str, out: str) -> DataFrame:
    """Add ``out``: whole units of each SKU's ``total`` for its warehouses, in proportion to ``weight``.

    The largest remainders take the units left over by rounding down; without any weight the shares
    are equal.  A SKU's shares always add up to its total.
    """
    sku = Window.partitionBy("sku_no")
    weight = F.when(F.sum(weight).over(sku) > 0, F.col(weight)).otherwise(F.lit(1)).cast("long")
    rows = rows.withColumn("_weight", weight).withColumn("_whole", F.sum("_weight").over(sku))
    rows = rows.withColumn("_floor", int_div(F.col(total) * F.col("_weight"), F.col("_whole")))
    remainder = F.col(total) * F.col("_weight") - F.col("_floor") * F.col("_whole")
    rows = rows.withColumn("_rest", remainder).withColumn("_left", F.col(total) - F.sum("_floor").over(sku)) \
        .withColumn("_place", F.row_number().over(sku.orderBy(F.col("_rest").desc(), "warehouse")))
    share = F.col("_floor") + F.when(F.col("_place") <= F.col("_left"), 1).otherwise(0)
    return rows.withColumn(out, share).drop("_weight", "_whole", "_floor", "_rest", "_left", "_place")


NO_WAREHOUSE = "(none)"


def warehouse_plan(t, p: PlanParams = PlanParams()) -> DataFrame:
    """Each SKU's replenishment order split among its warehouses by what each one lacks.

    Sales carry no warehouse, so lookback and promotion units are split by positive on-hand stock.  A
    warehouse needs its demand over lead time and its own policy days, less its stock position.  The
    SKU's order, rounded to the supplier's minimum once, is split in proportion to these needs, so the
    warehouses' orders add up to it.  Stock without a warehouse name and SKUs without stock go under
    ``NO_WAREHOUSE``; aged units are those of the warehouse itself.
    """
    as_of = sg.resolve_as_of(t.order_lines, p.as_of_date)
    place = F.coalesce("physical_warehouse_name", F.lit(NO_WAREHOUSE)).alias("warehouse")
    stock = t.stock_levels.where(F.col("sku_no").isNotNull()).groupBy("sku_no", place).agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("inventory_qty", "saleable_qty", "in_transit_qty", "po_qty")],
        *[F.max(F.nullif(F.col(c), F.lit(0))).alias(c) for c in ("target_stock_days", "safe_stock_days")])
    aged = sg.aging_by_day(sg.newest_snapshots(t.aging_snapshots), ("sku_no", "physical_warehouse_name")).groupBy(
        "sku_no", place).agg(F.sum("up_365_qty").alias("aged_365_qty"))
    plan = pl.replenishment_plan(t, p, as_of).groupBy("sku_no").agg(*[F.max(c).alias(f"sku_{c}") for c in (
        "sales_qty", "promo_planned_qty", "lead_time_days", "target_days", "safety_days", "recommended_qty", "priority")])
    rows = plan.join(stock, "sku_no", "left").withColumn("warehouse", F.coalesce("warehouse", F.lit(NO_WAREHOUSE))) \
        .join(aged, ["sku_no", "warehouse"], "left").fillna(0, ["inventory_qty", "saleable_qty", "in_transit_qty", "po_qty", "aged_365_qty"])
    rows = rows.withColumn("_held", F.greatest("inventory_qty", F.lit(0)))
    rows = split_units(rows, "sku_sales_qty", "_held", "sales_qty")
    rows = split_units(rows, "sku_promo_planned_qty", "_held", "promo_planned_qty")
    position = F.col("saleable_qty") + F.col("in_transit_qty") + F.col("po_qty")
    days = F.col("sku_lead_time_days") + F.coalesce("target_stock_days", "sku_target_days") + F.coalesce(
        "safe_stock_days", "sku_safety_days")
    rows = rows.withColumn("stock_position_qty", position).withColumn(
        "needed_qty", shortfall_units(F.col("sales_qty"), days, F.col("promo_planned_qty"), position, p.lookback_days))
    return split_units(rows, "sku_recommended_qty", "needed_qty", "recommended_qty").select(
        F.lit(as_of).alias("as_of_date"), "sku_no", F.col("warehouse").alias("physical_warehouse_name"), "sales_qty",
        "promo_planned_qty", "saleable_qty", "stock_position_qty", "aged_365_qty", days.cast("int").alias("demand_days"),
        "needed_qty", "recommended_qty", F.col("sku_priority").alias("priority"))
