"""Demand analytics over order lines: daily series, approximate counts, heavy hitters,
quantiles, run-rate backtests, promotion lift and order-line ingestion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import signals as sg


def clean_lines(order_lines: DataFrame) -> DataFrame:
    """Lines with a SKU and a sale date, re-delivered copies once, NULL units as 0."""
    return order_lines.where(F.col("sku_no").isNotNull() & F.col("sales_date").isNotNull()) \
        .dropDuplicates(["line_id"]).withColumn("sales_qty", F.coalesce("sales_qty", F.lit(0).cast("long")))


def daily_units(lines: DataFrame) -> DataFrame:
    """Units per SKU and sale date (map-side combined, so a hot SKU never sits in one task)."""
    return lines.groupBy("sku_no", "sales_date").agg(F.sum("sales_qty").alias("units"))


def approx_monthly_order_counts(order_lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct orders per SKU and month, exact line counts.

    Uses DataSketches HLL sketches (``hll_sketch_agg``): small groups stay in the sketch's
    exact list/set modes, large ones get about 0.8% relative error at ``lg_k`` 14.  No distinct
    shuffle: each task keeps one sketch per group and only sketches are merged.
    """
    rows = order_lines.where(F.col("sku_no").isNotNull() & F.col("sales_date").isNotNull()
                             & F.col("platform_order_no").isNotNull())
    return rows.groupBy("sku_no", F.trunc("sales_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("platform_order_no", lg_k)).cast("double").alias("approx_orders"),
        F.count(F.lit(1)).alias("line_count"),
    )


def heavy_hitters(order_lines: DataFrame, support: float = 0.01) -> DataFrame:
    """SKUs holding more than ``support`` of all order lines with a SKU (repeats included).

    One scan: counts are combined map-side per SKU, so the shuffle carries one row per SKU and
    task; the total is the sum of those counts.
    """
    counts = order_lines.where(F.col("sku_no").isNotNull()).groupBy("sku_no").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(total), how="inner").where(F.col("n") > F.col("total") * F.lit(support)).select(
        "sku_no", F.col("n").cast("double").alias("approx_lines"), (F.col("n") / F.col("total")).alias("share"))


def demand_quantiles(order_lines: DataFrame, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Percentiles of daily units per SKU, days without sales counted as 0, from first sale on.

    Exact nearest-rank percentiles without densifying: the days without lines form one
    weighted zero row, and each SKU's window holds at most one row per calendar day.
    """
    lines = clean_lines(order_lines)
    last = order_lines.agg(F.max("sales_date")).first()[0]
    daily = daily_units(lines)
    span = daily.groupBy("sku_no").agg(
        (F.datediff(F.lit(last), F.min("sales_date")) + 1).cast("long").alias("days"),
        F.count(F.lit(1)).alias("sale_days"), F.sum("units").alias("total"))
    weighted = daily.select("sku_no", F.col("units").cast("long").alias("v"), F.lit(1).cast("long").alias("w")) \
        .unionByName(span.where(F.col("days") > F.col("sale_days")).select(
            "sku_no", F.lit(0).cast("long").alias("v"), (F.col("days") - F.col("sale_days")).alias("w")))
    cum = weighted.withColumn("cum", F.sum("w").over(
        Window.partitionBy("sku_no").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)))
    with_days = cum.join(span.select("sku_no", "days", "total"), "sku_no")

    def pick(p: float) -> Column:
        rank = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("days") * F.lit(p)).cast("long"))
        return F.min(F.when(F.col("cum") >= rank, F.col("v"))).cast("double")

    return with_days.groupBy("sku_no").agg(
        F.first("days").alias("days"),
        *[pick(p).alias(f"p{int(round(p * 100))}") for p in probs],
        (F.first("total") / F.first("days")).alias("mean_daily"),
    )


def run_rate_backtest(order_lines: DataFrame, dates: list[dt.date], lookback_days: int = 60,
                      horizon_days: int = 89) -> DataFrame:
    """Lookback run rate against what sold over the next ``horizon_days``, per planning date.

    Each SKU-day is sent to the planning dates whose lookback or horizon it falls in (at most
    (lookback + horizon) / spacing dates), then summed per SKU and date: no join of dates x SKUs.
    """
    daily = daily_units(clean_lines(order_lines))
    date_arr = F.array(*[F.lit(d) for d in dates])
    d = F.col("d")
    in_back = F.datediff(d, F.col("sales_date")).between(0, lookback_days - 1)
    in_ahead = F.datediff(F.col("sales_date"), d).between(1, horizon_days)
    rows = daily.select("sku_no", "sales_date", "units", F.explode(
        F.filter(date_arr, lambda x: F.datediff(x, F.col("sales_date")).between(-horizon_days, lookback_days - 1))
    ).alias("d"))
    per = rows.groupBy("d", "sku_no").agg(
        F.sum(F.when(in_back, F.col("units")).otherwise(0)).alias("q"),
        F.sum(F.when(in_ahead, F.col("units")).otherwise(0)).alias("actual"),
    ).where((F.col("q") != 0) | (F.col("actual") != 0))
    forecast = F.col("q") * F.lit(horizon_days) / F.lit(lookback_days)
    out = per.groupBy(F.col("d").alias("as_of_date")).agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.sum(forecast).alias("forecast_units"),
        F.sum("actual").alias("actual_units"),
        F.sum(F.abs(forecast - F.col("actual"))).alias("abs_error"),
    )
    return out.withColumn("wape", F.when(F.col("actual_units") != 0, F.col("abs_error") / F.col("actual_units")))


def mondays(start: dt.date, end: dt.date) -> list[dt.date]:
    first = start + dt.timedelta(days=(7 - start.weekday()) % 7)
    return [first + dt.timedelta(days=7 * i) for i in range((end - first).days // 7 + 1)]


def promotion_lift_actuals(promotion_plans: DataFrame, order_lines: DataFrame, as_of: dt.date,
                           baseline_days: int = 28) -> DataFrame:
    """Sales during finished promotions against the SKU's pre-promotion run rate."""
    promos = promotion_plans.where(
        F.col("promotion_start_date").isNotNull() & F.col("promotion_end_date").isNotNull()
        & (F.col("promotion_start_date") <= F.col("promotion_end_date"))
        & (F.col("promotion_end_date") <= F.lit(as_of)))
    daily = daily_units(clean_lines(order_lines))
    start, end = F.col("promotion_start_date"), F.col("promotion_end_date")
    joined = promos.select("promo_id", "sku_no", start, end, "plan_discount_count").join(
        daily.withColumnRenamed("sku_no", "sold_sku"),
        (F.col("sku_no") == F.col("sold_sku")) & F.col("sales_date").between(F.date_sub(start, baseline_days), end), "left")
    per = joined.groupBy("promo_id", "sku_no", "promotion_start_date", "promotion_end_date", "plan_discount_count").agg(
        F.coalesce(F.sum(F.when(F.col("sales_date") >= start, F.col("units"))), F.lit(0)).cast("long").alias("promo_units"),
        F.coalesce(F.sum(F.when(F.col("sales_date") < start, F.col("units"))), F.lit(0)).alias("before"))
    days = F.datediff(end, start) + 1
    baseline = F.col("before").cast("double") * days / F.lit(baseline_days)
    return per.select(
        "promo_id", "sku_no", days.cast("int").alias("days"), "promo_units", baseline.alias("baseline_units"),
        (F.col("promo_units") - baseline).alias("lift_units"),
        F.when(baseline != 0, F.col("promo_units") / baseline).alias("lift_ratio"),
        F.col("plan_discount_count").alias("planned_units"))


def line_status(order_lines: DataFrame) -> DataFrame:
    """One row per line id with status 'clean' or 'quarantined' (unusable for planning)."""
    sku = F.col("sku_no")
    bad = (sku.isNull() | F.col("sales_date").isNull() | F.col("sales_qty").isNull()
           | sku.rlike(r"(?U)^\s|\s$") | sku.rlike(r"\p{Ll}"))
    return order_lines.dropDuplicates(["line_id"]).withColumn(
        "status", F.when(bad, "quarantined").otherwise("clean"))


def ingest_order_lines(order_lines: DataFrame, out: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write lines under ``out``, split by status and then by sale date; return all of them.

    The rows are rebalanced on both before writing: a day's lines come together in one file, or in
    several tasks when the day is busy, so the number of files follows the data.  Partitions are
    overwritten dynamically, so a rerun over the same input leaves the same output.
    """
    rows = line_status(order_lines)
    rows.hint("rebalance", "status", "sales_date").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_records_per_file) \
        .partitionBy("status", "sales_date").parquet(out)
    return order_lines.sparkSession.read.schema(rows.schema).parquet(out).select(*rows.columns)
