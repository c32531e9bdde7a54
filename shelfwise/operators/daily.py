"""A stored table of daily units per SKU that monthly runs keep current.

Layout under one root folder: ``daily/`` holds, for each run, the units per SKU of every date that the
run touched, partitioned by ``run_month`` and ``sales_date``; ``report/`` says per run and date what changed.
A date's current units are those of the newest run that touched it.  The report is written last, so a run
that stops half-way shows nothing, and repeating it starts from the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAILY_SCHEMA = "sku_no string, units long, run_month date, sales_date date"
REPORT_SCHEMA = "sales_date date, new_lines long, skus long, units_before long, units_after long, run_month date"


class DailyDemand:
    """The daily table rooted at ``root`` (a folder on shared storage); the first run creates it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, name: str, *keys: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(f"{self.root}/{name}")

    def report(self) -> DataFrame:
        """What each finished run changed, by run_month and sales_date."""
        return self._read("report", REPORT_SCHEMA).select(
            "run_month", "sales_date", "new_lines", "skus", "units_before", "units_after")

    def units(self, dates: list[dt.date] | None = None) -> DataFrame:
        """sku_no, sales_date and units as they stand now; with ``dates``, only those are read."""
        report, daily = self.report(), self._read("daily", DAILY_SCHEMA)
        if dates is not None:
            report, daily = (df.where(F.col("sales_date").isin(dates)) for df in (report, daily))
        newest = report.groupBy("sales_date").agg(F.max("run_month").alias("run_month"))
        return daily.join(F.broadcast(newest), ["run_month", "sales_date"]).select("sku_no", "sales_date", "units")

    def refresh(self, order_lines: DataFrame, run_month: dt.date) -> None:
        """Add the lines of one run; a run that the table already has changes nothing.

        Lines need a SKU and a date, each ``line_id`` counts once, and null quantities count 0.  Only
        the dates of these lines are read and written; there is one for each day at most.
        """
        if not self.report().where(F.col("run_month") == F.lit(run_month)).isEmpty():
            return
        lines = order_lines.where("sku_no is not null and sales_date is not null").dropDuplicates(["line_id"])
        new = lines.groupBy("sku_no", "sales_date").agg(
            F.sum(F.coalesce("sales_qty", F.lit(0))).alias("added"), F.count("*").alias("new_lines"))
        dates = [row[0] for row in order_lines.where("sku_no is not null").select("sales_date").distinct().collect() if row[0]]
        held = self.units(dates).join(new, ["sku_no", "sales_date"], "full").select(
            "sku_no", "sales_date", F.coalesce("units", F.lit(0)).alias("before"), F.coalesce("added", F.lit(0)).alias("added"), "new_lines")
        held = held.select("*", (F.col("before") + F.col("added")).alias("units"), F.lit(run_month).alias("run_month"))
        self._write(held.select("sku_no", "units", "run_month", "sales_date").repartition("sales_date"), "daily", "run_month", "sales_date")
        changes = held.groupBy("run_month", "sales_date").agg(
            F.sum("new_lines").alias("new_lines"), F.count("new_lines").alias("skus"), F.sum("before").alias("units_before"),
            F.sum("units").alias("units_after"))
        self._write(changes.coalesce(1), "report", "run_month")


def refresh_by_month(order_lines: DataFrame, root: str) -> DailyDemand:
    """One run for each month in which lines were recorded, oldest first."""
    table = DailyDemand(order_lines.sparkSession, root)
    month = F.trunc("created_at", "month")
    usable = order_lines.where("sku_no is not null and sales_date is not null")
    for (first,) in usable.select(month.alias("month")).distinct().orderBy("month").collect():
        following = (first + dt.timedelta(days=31)).replace(day=1)
        recorded = (F.col("created_at") >= F.lit(first).cast("timestamp")) & (F.col("created_at") < F.lit(following).cast("timestamp"))
        table.refresh(usable.where(recorded), first)
    return table
