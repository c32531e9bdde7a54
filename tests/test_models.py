"""Held-out accuracy of the learned models against the rules they must beat."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import models as md
from shelfwise.operators.demand import clean_lines
from shelfwise.plans import models as mj
from shelfwise.sources.tables import PlanningTables


def test_demand_model_beats_run_rate(spark, sf001):
    t = PlanningTables(spark, sf001)
    df = mj.demand_forecast_model(spark, sf001).cache()
    assert df.where(F.col("predicted_qty") < 0).count() == 0
    q = clean_lines(t.order_lines).where(
        F.col("sales_date").between(F.lit(dt.date(2024, 8, 2)), F.lit(dt.date(2024, 9, 30)))
    ).groupBy("sku_no").agg(F.sum("sales_qty").alias("q"))
    base = df.join(q, "sku_no", "left").withColumn(
        "base", F.coalesce("q", F.lit(0)) * F.dayofmonth(F.last_day("month")) / 60.0)
    assert md.wape(df, "predicted_qty") < md.wape(base, "base")


def test_delay_model_beats_training_median(spark, sf001):
    t = PlanningTables(spark, sf001)
    d = mj.shipment_delay_model(spark, sf001).cache()
    train = md.delay_features(t.inbound_shipments, t.sku_master).where(
        (F.lower(F.trim("shipping_status")) == "received") & F.col("delay_days").isNotNull()
        & (F.col("shipping_date") < F.lit(dt.date(2024, 7, 1))))
    median = train.approxQuantile("delay_days", [0.5], 0)[0]
    mae = d.agg(F.avg(F.abs(F.col("predicted_delay") - F.col("actual_delay")))).first()[0]
    mae0 = d.agg(F.avg(F.abs(F.lit(median) - F.col("actual_delay")))).first()[0]
    assert mae < mae0
