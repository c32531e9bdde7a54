"""Team demand and the six-month plan.

Sales teams come from the store master (``bu_group``).  Stock has no team, so orders are netted
per SKU and then split among teams by their share of recent positive demand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exact import ceil_div, int_div, round_up_to_multiple, shortfall_units
from shelfwise.operators import signals as sg

UNASSIGNED = "UNASSIGNED"


def store_directory(shops: DataFrame) -> DataFrame:
    """One shop per store name: an active one first, then the smallest shop id."""
    inactive = (F.lower(F.trim(F.col("store_status"))) != "active").cast("int")
    chosen = F.min_by(F.struct("shop_id", "marketplace", "country", "bu_group"),
                      F.struct(F.coalesce(inactive, F.lit(1)), F.col("shop_id")))
    return shops.where(F.col("store_name").isNotNull()).groupBy("store_name").agg(
        chosen.alias("s"), F.count(F.lit(1)).alias("shop_count")
    ).select(
        "store_name", "shop_count", F.col("s.shop_id").alias("shop_id"),
        F.col("s.marketplace").alias("shop_marketplace"), F.col("s.country").alias("shop_country"),
        F.col("s.bu_group").alias("bu_group"),
    )


def attach_team(lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Order lines with their store's team; unmatched stores or NULL teams go to UNASSIGNED.

    The directory is one row per store name; adaptive execution broadcasts it if it measures small.
    """
    joined = lines.join(store_directory(shops), "store_name", "left")
    return joined.withColumn("team", F.coalesce(F.col("bu_group"), F.lit(UNASSIGNED)))


def store_match(order_lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Order lines attached to stores by exact name, with marketplace and country checked."""
    lines = order_lines.where(F.col("store_name").isNotNull()).dropDuplicates(["line_id"])
    rows = attach_team(lines, shops)
    differs = ~(F.col("marketplace").eqNullSafe(F.col("shop_marketplace"))
                & F.col("country").eqNullSafe(F.col("shop_country")))
    matched = F.col("shop_id").isNotNull()
    return rows.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.max("shop_count"), F.lit(0)).cast("long").alias("shop_count"),
        F.first("team").alias("team"),
        F.count_if(matched & differs).alias("mismatch_lines"),
    )


def team_monthly_sales(order_lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Demand history by team, SKU and calendar month (copies once)."""
    lines = order_lines.where(F.col("sku_no").isNotNull() & F.col("sales_date").isNotNull()) \
        .dropDuplicates(["line_id"])
    rows = attach_team(lines, shops)
    return rows.groupBy("team", "sku_no", F.trunc("sales_date", "month").alias("month")).agg(
        F.sum(F.coalesce("sales_qty", F.lit(0))).alias("sales_qty"),
        F.sum(F.coalesce("sales_amount", F.lit(0))).cast("decimal(28,2)").alias("sales_amount"),
        F.count_distinct("platform_order_no").alias("order_count"),
    )


def team_window_sales(order_lines: DataFrame, shops: DataFrame, as_of: dt.date, lookback_days: int = 60) -> DataFrame:
    """Windowed units per team and SKU (every team and SKU with a windowed line)."""
    lines = sg.in_lookback(order_lines, as_of, lookback_days).where(F.col("sku_no").isNotNull()) \
        .dropDuplicates(["line_id"])
    return attach_team(lines, shops).groupBy("sku_no", "team").agg(
        F.sum(F.coalesce("sales_qty", F.lit(0))).alias("team_qty"))


def team_sales_share(team_sales: DataFrame) -> DataFrame:
    """Each team's share of a SKU's positive windowed demand (shares of a SKU add up to 1)."""
    pos = team_sales.where(F.col("team_qty") > 0)
    total = F.sum("team_qty").over(Window.partitionBy("sku_no"))
    return pos.select("sku_no", "team", "team_qty", total.alias("sku_positive_qty")).withColumn(
        "share", F.col("team_qty") / F.col("sku_positive_qty"))


def future_months(as_of: dt.date, months: int = 6) -> Column:
    """First days of the ``months`` calendar months after the planning month."""
    start = F.trunc(F.lit(as_of), "month")
    return F.transform(F.sequence(F.lit(1), F.lit(months)), lambda i: F.add_months(start, i))


def monthly_sales_forecast(team_sales: DataFrame, as_of: dt.date, lookback_days: int = 60,
                           months: int = 6) -> DataFrame:
    """Run-rate forecast per team, SKU and future month, rounded half up to whole units."""
    rows = team_sales.select("team", "sku_no", "team_qty", F.explode(future_months(as_of, months)).alias("month"))
    days = F.dayofmonth(F.last_day("month")).cast("long")
    q = F.greatest(F.col("team_qty"), F.lit(0).cast("long"))
    n = lookback_days
    return rows.select("team", "sku_no", "month",
                       int_div(q * days * 2 + F.lit(n), F.lit(2 * n)).alias("forecast_qty"))


def monthly_replenishment(plan_skus: DataFrame, promotion_plans: DataFrame, as_of: dt.date,
                          lookback_days: int = 60, months: int = 6) -> DataFrame:
    """Order quantity per SKU for each future month, netting stock and MOQ surplus cumulatively.

    For month m the need is the exact shortfall over the days to m's end plus safety days,
    with promotions that start by m's end.  Its running maximum is rounded up to the MOQ and
    each month orders the increase, so MOQ surplus carries forward without a loop.  The window
    spans the six month rows of one SKU.
    """
    base = plan_skus.select("sku_no", "q", "_position", "_safety", "_lead", "_moq",
                            F.explode(future_months(as_of, months)).alias("month"))
    promos = promotion_plans.where(
        F.col("sku_no").isNotNull() & F.col("promotion_start_date").isNotNull()
        & (F.col("promotion_end_date") >= F.lit(as_of))
    ).select("sku_no", "promotion_start_date", "plan_discount_count",
             F.explode(future_months(as_of, months)).alias("month"))
    promo_month = promos.where(F.col("promotion_start_date") <= F.last_day("month")).groupBy("sku_no", "month") \
        .agg(F.sum(F.coalesce("plan_discount_count", F.lit(0))).alias("promo"))
    rows = base.join(promo_month, ["sku_no", "month"], "left")
    horizon = F.datediff(F.last_day("month"), F.lit(as_of)) + F.col("_safety")
    need = shortfall_units(F.col("q"), horizon, F.coalesce("promo", F.lit(0)), F.col("_position"), lookback_days)
    by_month = Window.partitionBy("sku_no").orderBy("month")
    rows = rows.withColumn("cum_need", F.max(need).over(by_month.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_rounded", round_up_to_multiple(F.col("cum_need"), F.col("_moq")))
    prev = F.coalesce(F.lag("_rounded").over(by_month), F.lit(0).cast("long"))
    order_by = F.date_sub("month", F.col("_lead"))
    return rows.select(
        "sku_no", "month", F.col("cum_need").cast("long").alias("cum_need"),
        (F.col("_rounded") - prev).cast("long").alias("order_qty"),
        order_by.alias("order_by_date"), (order_by < F.lit(as_of)).alias("overdue"),
    )


def split_among_teams(monthly: DataFrame, shares: DataFrame) -> DataFrame:
    """Split each monthly order among teams by largest remainder.

    Each team gets the floor of its exact share; the units left over go one each to the
    largest fractional remainders, ties by team name.  A SKU without positive team demand
    gives the whole order to UNASSIGNED.  Shares of a SKU-month add up to its order.
    """
    orders = monthly.where(F.col("order_qty") > 0)
    rows = orders.join(shares.select("sku_no", "team", "team_qty", "sku_positive_qty"), "sku_no", "left")
    has_team = F.col("team").isNotNull()
    num = F.col("order_qty") * F.col("team_qty")
    den = F.col("sku_positive_qty")
    floor_share = F.when(has_team, int_div(num, den)).otherwise(F.col("order_qty"))
    remainder = F.when(has_team, num - int_div(num, den) * den).otherwise(F.lit(0))
    cell = Window.partitionBy("sku_no", "month")
    rows = rows.withColumn("_floor", floor_share).withColumn("_rem", remainder).withColumn(
        "_left", F.col("order_qty") - F.sum("_floor").over(cell))
    # Compare remainders as fractions of the same denominator (all teams of a SKU share it).
    rank = F.row_number().over(cell.orderBy(F.col("_rem").desc(), F.col("team").asc()))
    rows = rows.withColumn("_extra", F.when(rank <= F.col("_left"), 1).otherwise(0))
    out = rows.select(
        F.coalesce("team", F.lit(UNASSIGNED)).alias("team"), "sku_no", "month",
        (F.col("_floor") + F.col("_extra")).cast("long").alias("order_qty"), "order_by_date",
    )
    return out.where(F.col("order_qty") > 0)


def sku_grades(sku_master: DataFrame) -> DataFrame:
    """Each SKU's stocking grade: key 'grade' of the JSON on its newest master row that has one.

    Malformed, empty or NULL JSON gives no grade; grades are trimmed and upper-cased.
    """
    parsed = F.from_json(F.col("stock_grade_json"), "map<string,string>")
    grade = F.upper(F.trim(F.element_at(parsed, F.lit("grade"))))
    rows = sku_master.where(F.col("sku_no").isNotNull()).select("sku_no", "sku_id", grade.alias("grade")) \
        .where(F.col("grade").isNotNull())
    return rows.groupBy("sku_no").agg(F.max_by("grade", "sku_id").alias("grade"))


def forecast_by_grade(forecast: DataFrame, grades: DataFrame, keep=("A", "B")) -> DataFrame:
    """Forecast rows of SKUs whose grade is one of ``keep``, with that grade."""
    chosen = grades.where(F.col("grade").isin(list(keep)))
    return forecast.join(chosen, "sku_no", "inner").select(
        "team", "sku_no", "month", "forecast_qty", "grade")
