"""Replenishment planning jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import plan as pl
from shelfwise.operators import report as rp
from shelfwise.operators import signals as sg
from shelfwise.params import PlanParams
from shelfwise.session import configure, shared_dir
from shelfwise.sources import io as sio
from shelfwise.sources.tables import PlanningTables, load_planning_tables as _load_counts

DEFAULT = PlanParams()


def tables(spark: SparkSession, location: str) -> PlanningTables:
    """The source tables of ``location``; applies the session settings the jobs assume."""
    configure(spark)
    return PlanningTables(spark, location)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return it read back (lineage cut at the written table)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def planning_date(spark: SparkSession, location: str) -> DataFrame:
    return sg.planning_date(tables(spark, location).order_lines)


def load_planning_tables(spark: SparkSession, location: str) -> DataFrame:
    configure(spark)
    return _load_counts(spark, location)


def sku_universe(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return sg.sku_universe(t.sku_master, t.stock_levels, t.order_lines)


def sales_window(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return sg.sales_window(t.order_lines, sg.resolve_as_of(t.order_lines), DEFAULT.lookback_days)


def inventory_rollup(spark: SparkSession, location: str) -> DataFrame:
    return sg.inventory_rollup(tables(spark, location).stock_levels)


def purchase_terms(spark: SparkSession, location: str) -> DataFrame:
    return sg.purchase_terms(tables(spark, location).purchase_lines).drop("production_capacity")


def promotion_uplift(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return sg.promotion_uplift(t.promotion_plans, sg.resolve_as_of(t.order_lines), DEFAULT.horizon_days)


def aging_risk(spark: SparkSession, location: str) -> DataFrame:
    return sg.aging_risk(tables(spark, location).aging_snapshots)


def profit_context(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return sg.profit_context(t.order_profit, t.order_lines, sg.resolve_as_of(t.order_lines),
                             DEFAULT.lookback_days)


def replenishment_plan(spark: SparkSession, location: str, p: PlanParams = DEFAULT, out: str | None = None) -> DataFrame:
    """The plan, written as a Parquet table to ``out`` (default: a fresh shared folder) and read back."""
    plan = pl.replenishment_plan(tables(spark, location), p)
    return write_table(plan, out or shared_dir(spark, "replenishment_plan"))


def plan_export(spark: SparkSession, location: str) -> DataFrame:
    return pl.plan_export(tables(spark, location), DEFAULT)


def plan_for_market(spark: SparkSession, location: str, marketplace: str = "Marketa",
                    country: str = "US") -> DataFrame:
    p = DEFAULT.with_(marketplace=marketplace, country=country)
    frame = pl.replenishment_frame(tables(spark, location), p)
    return frame.select(
        *pl.core_exprs(),
        F.coalesce("net_sales_amount", F.lit(0).cast("decimal(28,2)")).alias("net_sales_amount"),
    )


def plan_for_skus(spark: SparkSession, location: str) -> DataFrame:
    """The plan for a SKU list held as a table: the hot SKU plus master SKUs with an odd id.

    Every source is cut down to the listed SKUs before anything is computed.
    """
    t = tables(spark, location)
    listed = t.sku_master.where(F.col("sku_id") % 2 == 1).select("sku_no").unionByName(
        spark.createDataFrame([("HM00000001-GY",)], "sku_no string")
    )
    own = {name: t.table(name).join(listed, "sku_no", "left_semi") for name in (
        "sku_master", "order_lines", "order_profit", "stock_levels", "aging_snapshots", "purchase_lines", "promotion_plans")}
    return pl.replenishment_plan(PlanningTables(spark, location, own), DEFAULT, sg.resolve_as_of(t.order_lines))


def _report(spark: SparkSession, location: str, p: PlanParams = DEFAULT):
    t = tables(spark, location)
    as_of = sg.resolve_as_of(t.order_lines, p.as_of_date)
    return t, as_of, rp.report_frame(t, p, as_of)


def _report_rows(spark: SparkSession, location: str, p: PlanParams):
    """Planning date and unranked report rows, for totals that need no order."""
    t = tables(spark, location)
    as_of = sg.resolve_as_of(t.order_lines, p.as_of_date)
    return as_of, pl.needs_attention(pl.replenishment_plan(t, p, as_of), p.include_healthy)


def replenishment_report(spark: SparkSession, location: str, p: PlanParams = DEFAULT, out: str | None = None) -> DataFrame:
    """A report run: ranked rows as Parquet and as CSV with a header, run summary, label counts and
    top actions, all written under ``out`` (default: a fresh shared folder); returns the ranked rows."""
    _, as_of, ranked = _report(spark, location, p)
    out = (out or shared_dir(spark, "replenishment_report")).rstrip("/")
    ranked = write_table(ranked, f"{out}/ranked")
    report = rp.replenishment_report(ranked)
    sio.write_plan_csv(report.orderBy("plan_rank"), f"{out}/plan_csv")
    rp.plan_summary(report, as_of, p).write.mode("overwrite").parquet(f"{out}/summary")
    rp.priority_mix(report).write.mode("overwrite").parquet(f"{out}/priority_mix")
    rp.top_actions(ranked, p.top).write.mode("overwrite").parquet(f"{out}/top_actions")
    return report


def plan_summary(spark: SparkSession, location: str) -> DataFrame:
    as_of, rows = _report_rows(spark, location, DEFAULT)
    return rp.plan_summary(rows, as_of, DEFAULT)


def priority_mix(spark: SparkSession, location: str) -> DataFrame:
    return rp.priority_mix(_report_rows(spark, location, DEFAULT)[1])


def top_actions(spark: SparkSession, location: str) -> DataFrame:
    return rp.top_actions(_report(spark, location)[2], DEFAULT.top)


def plan_first_rows(spark: SparkSession, location: str, limit: int = 100) -> DataFrame:
    return rp.first_rows(_report(spark, location, DEFAULT.with_(limit=limit))[2])


def cash_limited_orders(spark: SparkSession, location: str) -> DataFrame:
    return rp.cash_limited_orders(_report(spark, location)[2])


def supplier_order_totals(spark: SparkSession, location: str) -> DataFrame:
    return rp.supplier_order_totals(pl.replenishment_frame(tables(spark, location), DEFAULT))


def plan_rollup_by_category(spark: SparkSession, location: str) -> DataFrame:
    return rp.plan_rollup_by_category(pl.replenishment_frame(tables(spark, location), DEFAULT))


def plan_change_report(spark: SparkSession, location: str) -> DataFrame:
    return rp.plan_change_report(tables(spark, location), DEFAULT)


def plan_parameter_sweep(spark: SparkSession, location: str) -> DataFrame:
    return rp.plan_parameter_sweep(tables(spark, location))


def market_plans(spark: SparkSession, location: str) -> DataFrame:
    return rp.market_plans(tables(spark, location))


def plan_csv_totals(spark: SparkSession, location: str) -> DataFrame:
    """Export the report as CSV with some order quantities blanked as text, read it back and
    total it, counting missing, empty, 'NULL' or malformed values as zero."""
    _, _, ranked = _report(spark, location)
    report = rp.replenishment_report(ranked)
    rank = F.col("plan_rank")
    qty_text = (
        F.when(rank % 50 == 0, F.lit("NULL"))
        .when(rank % 70 == 0, F.lit(""))
        .when(rank % 90 == 0, F.lit("n/a"))
        .otherwise(F.col("recommended_qty").cast("string"))
    )
    path = f"{shared_dir(spark, 'plan_csv')}/plan"
    sio.write_plan_csv(report.withColumn("recommended_qty", qty_text).orderBy("plan_rank"), path)
    back = sio.read_plan_csv(spark, path, ["recommended_qty", "sales_qty"])
    return sio.plan_csv_totals(back)
