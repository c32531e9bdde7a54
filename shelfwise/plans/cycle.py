"""The whole planning cycle as one job.

1. Report source freshness.  2. Draft the plan and write it.  3. Write review flags and
actions.  4. Build the six-month team order plan.  5. Replay uploaded forecasts into the
store and archive the order plan as the newest batch (Chinese column titles, ledger row).
6. Read that batch back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import forecast as fc
from shelfwise.operators import plan as pl
from shelfwise.operators import review as rv
from shelfwise.operators import signals as sg
from shelfwise.plans.forecasts import archive_plan_batch, read_plan_batch, replay_uploads
from shelfwise.plans.monthly import _team_sales
from shelfwise.plans.planning import DEFAULT, tables
from shelfwise.session import shared_dir


def planning_cycle(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    out = shared_dir(spark, "planning_cycle")
    as_of = sg.resolve_as_of(t.order_lines)

    rv.data_freshness(t, as_of).write.mode("overwrite").parquet(f"{out}/freshness")

    frame_path = f"{out}/plan_frame"
    pl.replenishment_frame(t, DEFAULT, as_of).write.mode("overwrite").parquet(frame_path)
    frame = spark.read.parquet(frame_path)
    pl.core_columns(frame).write.mode("overwrite").parquet(f"{out}/plan")

    rv.review_flags(frame).join(rv.business_action(frame), "sku_no", "inner") \
        .write.mode("overwrite").parquet(f"{out}/review")

    skus = frame.select("sku_no", "q", "_position", "_safety", "_lead", "_moq").dropDuplicates(["sku_no"])
    monthly = fc.monthly_replenishment(skus, t.promotion_plans, as_of, DEFAULT.lookback_days)
    team_plan = fc.split_among_teams(monthly, fc.team_sales_share(_team_sales(t, as_of)))
    team_plan.write.mode("overwrite").parquet(f"{out}/team_plan")
    team_plan = spark.read.parquet(f"{out}/team_plan")

    if team_plan.isEmpty():
        return team_plan
    store, _ = replay_uploads(spark, location)
    last_upload = t.forecast_uploads.agg(F.max("uploaded_at")).first()[0]
    now = dt.datetime.now().replace(microsecond=0)  # Spark reads times without a zone as this host's
    loaded_at = max(now, last_upload + dt.timedelta(seconds=1)) if last_upload else now
    archived = archive_plan_batch(store, team_plan, loaded_at)
    newest = store.latest_batch().first()["batch_id"]
    if newest != archived.batch_id:
        raise RuntimeError(f"archived batch {archived.batch_id} is not the newest ({newest})")
    return read_plan_batch(store, newest)
