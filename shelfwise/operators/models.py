"""Learned models with Spark MLlib: monthly SKU demand and inbound shipment delay.

Features are built with DataFrame joins and aggregations; models are MLlib gradient-boosted
trees, trained and applied on executors.  Both come with the simple rule they must beat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_eta
from shelfwise.operators.demand import clean_lines


def _month(col) -> Column:
    return F.trunc(col, "month")


def monthly_units(order_lines: DataFrame) -> DataFrame:
    lines = clean_lines(order_lines)
    return lines.groupBy("sku_no", _month("sales_date").alias("month")).agg(F.sum("sales_qty").alias("units"))


def run_rate_at(order_lines: DataFrame, cutoffs: list[dt.date], days: int = 60) -> DataFrame:
    """Units of the ``days`` days before each cutoff (cutoff excluded), per SKU."""
    daily = clean_lines(order_lines).groupBy("sku_no", "sales_date").agg(F.sum("sales_qty").alias("u"))
    arr = F.array(*[F.lit(c) for c in cutoffs])
    rows = daily.select("sku_no", "u", F.explode(F.filter(
        arr, lambda c: F.datediff(c, F.col("sales_date")).between(1, days))).alias("cutoff"))
    return rows.groupBy("sku_no", "cutoff").agg(F.sum("u").alias("q60"))


def demand_features(order_lines: DataFrame, promotion_plans: DataFrame, cutoffs: list[dt.date],
                    horizon_months: int = 3) -> DataFrame:
    """One row per SKU, cutoff and target month (cutoff month + 0..horizon-1).

    Uses only data dated before the cutoff: the 60-day run rate, the last three months, the
    same month a year earlier, last year's level around the cutoff, planned promotion units
    of the target month, calendar features and the horizon.
    """
    m = monthly_units(order_lines)
    rr = run_rate_at(order_lines, cutoffs)
    cut = F.col("cutoff")
    base = rr.select("sku_no", "cutoff", "q60", F.explode(F.sequence(F.lit(0), F.lit(horizon_months - 1))).alias("h")) \
        .withColumn("month", F.add_months(cut, F.col("h")))

    def lagged(name: str) -> DataFrame:
        return m.select("sku_no", F.col("month").alias(f"_m_{name}"), F.col("units").alias(name))

    out = base
    for name, offset_from, col in (("last1", "cutoff", -1), ("last2", "cutoff", -2), ("last3", "cutoff", -3),
                                   ("yoy", "month", -12), ("yoy_prev", "month", -13), ("yoy_cut", "cutoff", -13),
                                   ("yoy_cut2", "cutoff", -14)):
        lag = lagged(name)
        key = F.add_months(F.col(offset_from), col)
        out = out.withColumn(f"_m_{name}", key).join(lag, ["sku_no", f"_m_{name}"], "left").drop(f"_m_{name}")
    promos = promotion_plans.where(F.col("promotion_start_date").isNotNull() & F.col("promotion_end_date").isNotNull()
                                   & F.col("sku_no").isNotNull())
    months = out.select("sku_no", "month").distinct()
    pm = months.join(promos, "sku_no", "inner").where(
        (F.col("promotion_start_date") <= F.last_day("month")) & (F.col("promotion_end_date") >= F.col("month"))
    ).groupBy("sku_no", "month").agg(F.sum(F.coalesce("plan_discount_count", F.lit(0))).alias("promo_units"))
    out = out.join(pm, ["sku_no", "month"], "left")
    days = F.dayofmonth(F.last_day("month"))
    z = F.lit(0.0)
    feats = out.select(
        "sku_no", "cutoff", "month", "h",
        (F.col("q60") * days / 60.0).alias("baseline"),
        *[F.coalesce(F.col(c).cast("double"), z).alias(c) for c in
          ("q60", "last1", "last2", "last3", "yoy", "yoy_prev", "yoy_cut", "yoy_cut2", "promo_units")],
        F.month("month").cast("double").alias("month_of_year"), days.cast("double").alias("days"),
    )
    recent = (F.col("last1") + F.col("last2") + F.col("last3")) / 3.0
    last_year_level = (F.col("yoy_cut") + F.col("yoy_cut2")) / 2.0
    return feats.withColumn("recent", recent).withColumn(
        "seasonal_ratio", F.when(last_year_level > 0, F.col("yoy") / last_year_level)).withColumn(
        "seasonal_guess", F.coalesce(F.col("seasonal_ratio") * recent, recent)).fillna(0.0, ["seasonal_ratio"])


DEMAND_FEATURES = ["baseline", "q60", "last1", "last2", "last3", "yoy", "yoy_prev", "yoy_cut", "yoy_cut2",
                   "promo_units", "month_of_year", "days", "h", "recent", "seasonal_ratio", "seasonal_guess"]


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], dt.date(first.year, first.month, 1)
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def demand_forecast_model(order_lines: DataFrame, promotion_plans: DataFrame, cutoff: dt.date,
                          horizon_months: int = 3, seed: int = 7) -> DataFrame:
    """Monthly units per SKU for the ``horizon_months`` months from ``cutoff``, learned by GBT.

    Training examples are earlier cutoffs whose target months end before ``cutoff``.  The model
    learns the correction to the run-rate baseline with absolute loss (the error measure is
    absolute), so without a learnable pattern it stays near the baseline.  Predictions are
    never negative.
    """
    first = order_lines.where(F.col("sales_date") < F.lit(cutoff)).agg(F.min("sales_date")).first()[0]
    history = month_starts(dt.date(first.year + (first.month + 2) // 12, (first.month + 2) % 12 + 1, 1), cutoff)
    train_cutoffs = [c for c in history if c < cutoff]
    feats = demand_features(order_lines.where(F.col("sales_date") < F.lit(cutoff)), promotion_plans,
                            train_cutoffs + [cutoff], horizon_months)
    actual = monthly_units(order_lines).select("sku_no", "month", F.col("units").alias("actual"))
    train = feats.where((F.col("cutoff") < F.lit(cutoff)) & (F.col("month") < F.lit(cutoff))) \
        .join(actual.where(F.col("month") < F.lit(cutoff)), ["sku_no", "month"], "left").fillna(0, ["actual"])
    train = train.withColumn("label", F.col("actual") - F.col("baseline"))
    assembler = VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=4, stepSize=0.1,
                       lossType="absolute", subsamplingRate=0.8, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    target = feats.where(F.col("cutoff") == F.lit(cutoff))
    scored = model.transform(target).withColumn(
        "predicted_qty", F.greatest(F.lit(0.0), F.col("baseline") + F.col("prediction")))
    return scored.select("sku_no", "month", "predicted_qty", "baseline")


def wape(df: DataFrame, pred: str, actual: str = "actual_qty") -> float:
    r = df.agg(F.sum(F.abs(F.col(pred) - F.col(actual))).alias("e"), F.sum(actual).alias("a")).first()
    return float(r["e"]) / float(r["a"]) if r["a"] else float("nan")


DELAY_CATEGORIES = ["shipping_method", "customs_clearance_status", "category_name", "brand_name", "supplier_name",
                    "sku_type"]
DELAY_NUMERIC = ["shipping_qty", "ship_month", "ship_dow", "eta_days", "has_eta"]


def delay_features(shipments: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Shipment attributes, expected transit days from the text ETA and the SKU's master row."""
    master = sku_master.where(F.col("sku_no").isNotNull()).groupBy("sku_no").agg(
        *[F.max_by(c, "sku_id").alias(c) for c in ("category_name", "brand_name", "supplier_name", "sku_type")])
    eta = parse_eta(F.col("eat_date"))
    rows = shipments.join(master, "sku_no", "left")
    return rows.select(
        "shipment_id", "shipping_date", "shipping_status", "delay_days",
        *[F.coalesce(F.lower(F.trim(F.col(c))), F.lit("")).alias(c) for c in DELAY_CATEGORIES],
        F.coalesce(F.col("shipping_qty").cast("double"), F.lit(0.0)).alias("shipping_qty"),
        F.month("shipping_date").cast("double").alias("ship_month"),
        F.dayofweek("shipping_date").cast("double").alias("ship_dow"),
        F.coalesce(F.datediff(eta, F.col("shipping_date")).cast("double"), F.lit(-1.0)).alias("eta_days"),
        eta.isNotNull().cast("double").alias("has_eta"),
    )


def category_delays(train: DataFrame, rows: DataFrame, prior_lines: float = 20.0) -> DataFrame:
    """``rows`` with each category replaced by the mean delay of its lines in ``train``.

    ``prior_lines`` at the overall mean are added, so rare and unknown categories stay near it.  Any
    number of suppliers or brands thus makes one number each.
    """
    overall = train.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    for c in DELAY_CATEGORIES:
        means = train.groupBy(c).agg(((F.sum("label") + prior_lines * overall) / (F.count("*") + prior_lines)).alias(f"{c}_delay"))
        rows = rows.join(means, c, "left").fillna(overall, [f"{c}_delay"])
    return rows


def shipment_delay_model(shipments: DataFrame, sku_master: DataFrame, split: dt.date, seed: int = 11) -> DataFrame:
    """Predict delay days of received lines shipped on or after ``split`` from earlier lines.

    Never uses warehouse date or delay as a feature.  Trained with absolute loss, so it targets
    the median delay for each kind of shipment.
    """
    feats = delay_features(shipments, sku_master).where(
        (F.lower(F.trim("shipping_status")) == "received") & F.col("delay_days").isNotNull()
        & F.col("shipping_date").isNotNull()).withColumn("label", F.col("delay_days").cast("double"))
    train = feats.where(F.col("shipping_date") < F.lit(split))
    test = feats.where(F.col("shipping_date") >= F.lit(split))
    assembler = VectorAssembler(inputCols=[f"{c}_delay" for c in DELAY_CATEGORIES] + DELAY_NUMERIC, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=5, lossType="absolute", seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(category_delays(train, train))
    return model.transform(category_delays(train, test)).select(
        "shipment_id", F.col("prediction").alias("predicted_delay"), F.col("delay_days").alias("actual_delay"))
