"""Small hand-made tables with expected rows worked out from what each job promises."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from shelfwise.operators import allocation, demand, insights, models, signals, supply
from shelfwise.operators.ranking import rank_rows
from shelfwise.params import PlanParams
from shelfwise.plans import planning, streams
from shelfwise.schemas import SOURCES
from shelfwise.sources.tables import PlanningTables

DAY = dt.date(2024, 6, 30)


def order(i, sku, day, qty):
    return (i, f"o{i}", day, sku, "M", "S", "US", "USD", qty, Decimal("1.00"), dt.datetime(2024, 7, 1))


def frame(spark, name, rows):
    """Rows as dictionaries; columns that a row leaves out are null."""
    names = SOURCES[name].names
    return spark.createDataFrame([tuple(r.get(c) for c in names) if isinstance(r, dict) else r for r in rows], SOURCES[name])


def test_ranks_are_dense_and_in_order_at_size(spark):
    rows = spark.range(200_000).select((F.xxhash64("id") % 50_000).alias("k"), "id")
    ranked = rank_rows(rows, [F.col("k").desc()]).orderBy("rank").toPandas()
    assert (ranked["rank"] == range(1, 200_001)).all()
    assert ranked["k"].is_monotonic_decreasing


def test_a_promotion_without_sales_around_it_keeps_its_row(spark):
    lines = frame(spark, "order_lines", [order(1, "A", dt.date(2024, 1, 5), 9), order(2, "A", DAY, 1)])
    promos = frame(spark, "promotion_plans", [dict(promo_id=1, sku_no="A", promotion_start_date=dt.date(2024, 5, 1),
                                                   promotion_end_date=dt.date(2024, 5, 3), plan_discount_count=4)])
    row = demand.promotion_lift_actuals(promos, lines, DAY).first()
    assert (row["promo_id"], row["days"], row["promo_units"], row["baseline_units"], row["lift_ratio"]) == (1, 3, 0, 0.0, None)


def test_rows_without_sku_are_a_group_in_aging_reports(spark):
    aging = frame(spark, "aging_snapshots", [dict(snapshot_id=1, snapshot_date=DAY, inventory_qty=5, up_365_qty=2)])
    stock = frame(spark, "stock_levels", [dict(stock_id=1, physical_warehouse_name="W", inventory_qty=3)])
    assert [(r["sku_no"], r["inventory_qty"]) for r in supply.aging_trend(aging).collect()] == [(None, 5)]
    assert [(r["sku_no"], r["inventory_qty"]) for r in supply.warehouse_aging(stock, aging).collect()] == [(None, 3)]


def test_quantile_days_run_to_the_last_sale_date_of_any_line(spark):
    lines = frame(spark, "order_lines", [order(1, "A", dt.date(2024, 6, 21), 2), order(2, None, DAY, 1)])
    assert demand.demand_quantiles(lines).first()["days"] == 10


def test_order_counts_are_close_to_exact(spark, odd):
    lines = PlanningTables(spark, odd).order_lines.where("sku_no is not null and sales_date is not null")
    exact = lines.groupBy("sku_no", F.trunc("sales_date", "month").alias("month")).agg(
        F.countDistinct("platform_order_no").alias("n"))
    both = demand.approx_monthly_order_counts(lines).join(exact, ["sku_no", "month"])
    assert both.where(F.abs(F.col("approx_orders") - F.col("n")) > F.greatest(F.lit(1.0), F.col("n") * 0.05)).isEmpty()


def test_ingested_lines_follow_the_data_and_survive_a_rerun(spark):
    days = [DAY - dt.timedelta(days=d) for d in range(40)]
    lines = frame(spark, "order_lines", [order(i, "A", days[i % 40], 1) for i in range(2000)] + [order(5, "A", days[5], 1)])
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "lines")
    for _ in range(2):
        assert demand.ingest_order_lines(lines.repartition(16), out).where("status = 'clean'").count() == 2000
    files = [f for _, _, names in os.walk(out) for f in names if f.endswith(".parquet")]
    assert len(files) <= 80
    none_clean = frame(spark, "order_lines", [order(1, "a", DAY, 1)])
    rows = demand.ingest_order_lines(none_clean, os.path.join(tempfile.mkdtemp(prefix="ingest-"), "lines")).collect()
    assert [r["status"] for r in rows] == ["quarantined"]


def test_streams_read_one_file_many_files_and_none(spark):
    lines = frame(spark, "order_lines", [order(i, f"S{i % 3}", DAY, i) for i in range(30)])
    results = []
    for parts in (1, 5):
        folder = tempfile.mkdtemp(prefix="feed-")
        lines.repartition(parts).write.parquet(f"{folder}/order_lines.parquet")
        results.append(sorted(map(tuple, streams.daily_sku_sales_stream(spark, folder).collect())))
    assert results[0] == results[1] and len(results[0]) == 3
    folder = tempfile.mkdtemp(prefix="feed-")
    os.mkdir(f"{folder}/order_lines.parquet")
    assert streams.daily_sku_sales_stream(spark, folder).count() == 0


def test_a_sku_out_of_stock_all_window_loses_its_earlier_rate(spark):
    lines = frame(spark, "order_lines", [order(1, "A", DAY - dt.timedelta(days=70), 120), order(2, "B", DAY, 1)])
    weeks = [DAY - dt.timedelta(days=7 * w) for w in range(10)]
    aging = frame(spark, "aging_snapshots", [dict(snapshot_id=i, snapshot_date=d, sku_no="A", inventory_qty=0)
                                             for i, d in enumerate(weeks)])
    rows = {r["sku_no"]: r for r in insights.lost_sales_estimate(lines, aging, frame(spark, "stock_levels", []), DAY).collect()}
    assert (rows["A"]["oos_days"], rows["A"]["lost_units_est"]) == (60, 120.0)
    assert rows["B"]["lost_units_est"] == 0


def test_random_demand_is_rarely_called_seasonal(spark):
    days = spark.range(200 * 730).select((F.col("id") % 200).cast("string").alias("sku"), F.floor(F.col("id") / 200).cast("int").alias("d"))
    rows = days.select(F.monotonically_increasing_id().alias("line_id"), F.concat("sku", F.lit("")).alias("sku_no"),
                       F.date_sub(F.lit(DAY), F.col("d")).alias("sales_date"),
                       F.when(F.rand(5) < 0.3, F.ceil(F.rand(6) * 9)).otherwise(0).cast("long").alias("sales_qty"))
    found = insights.sku_demand_clusters(rows, DAY).groupBy("pattern").count().collect()
    assert {r["pattern"]: r["count"] for r in found}.get("seasonal", 0) <= 20


def planning_tables(spark):
    lines = [order(i, "A", DAY - dt.timedelta(days=i), 10) for i in range(60)] + [order(100 + i, "B", DAY, 30) for i in range(3)]
    return PlanningTables.from_frames(spark, {
        "order_lines": frame(spark, "order_lines", lines),
        "sku_master": frame(spark, "sku_master", [dict(sku_id=1, sku_no="A", supplier_name="X"), dict(sku_id=2, sku_no="B", supplier_name="X"),
                                                  dict(sku_id=3, sku_no="C")]),
        "stock_levels": frame(spark, "stock_levels", [
            dict(stock_id=1, sku_no="A", physical_warehouse_name="W1", inventory_qty=100, saleable_qty=100),
            dict(stock_id=2, sku_no="A", physical_warehouse_name=None, inventory_qty=50, saleable_qty=50),
            dict(stock_id=3, sku_no="A", physical_warehouse_name="W2", inventory_qty=0, saleable_qty=0)]),
        "purchase_lines": frame(spark, "purchase_lines", [dict(po_line_id=1, po_order="p", sku_no="A", supplier_moq=100)]),
    })


def test_warehouse_orders_add_up_to_the_sku_order(spark):
    t = planning_tables(spark)
    rows = insights.warehouse_plan(t).groupBy("sku_no").agg(F.sum("recommended_qty"), F.sum("sales_qty"), F.count("*")).collect()
    plan = {r["sku_no"]: r for r in planning.pl.replenishment_plan(t).collect()}
    assert {r[0]: r[1] for r in rows} == {k: v["recommended_qty"] for k, v in plan.items()}
    assert {r[0]: (r[2], r[3]) for r in rows} == {"A": (600, 3), "B": (90, 1), "C": (0, 1)}


def test_allocation_stops_at_capacity(spark):
    t = planning_tables(spark)
    plan = {r["sku_no"]: r["recommended_qty"] for r in planning.pl.replenishment_plan(t).collect()}
    later, stockout = "A", "B"  # B has sales and no stock, so it is more urgent
    slots = [dict(slot_id=1, supplier_name="X", slot_date=DAY + dt.timedelta(days=1), available_qty=plan[stockout] + 250),
             dict(slot_id=2, supplier_name="X", slot_date=DAY, available_qty=999),
             dict(slot_id=3, supplier_name="X", slot_date=DAY + dt.timedelta(days=89), available_qty=-5)]
    rows = {r["sku_no"]: r for r in allocation.supply_allocation(t, frame(spark, "supplier_slots", slots)).collect()}
    assert (rows[stockout]["fill_order"], rows[stockout]["allocated_qty"]) == (1, plan[stockout])
    assert (rows[later]["fill_order"], rows[later]["allocated_qty"]) == (2, 200)  # 250 left, in lots of 100
    free = allocation.supply_allocation(t, frame(spark, "supplier_slots", [])).collect()
    assert all(r["capacity"] is None and r["allocated_qty"] == r["recommended_qty"] for r in free)


def test_delay_model_takes_any_number_of_suppliers(spark):
    master = frame(spark, "sku_master", [dict(sku_id=i, sku_no=f"S{i}", supplier_name=f"supplier {i}") for i in range(1000)])
    shipments = frame(spark, "inbound_shipments", [dict(
        shipment_id=i, sku_no=f"S{i % 1000}", shipping_qty=1, shipping_status="received", delay_days=i % 7,
        shipping_date=dt.date(2024, 1, 1) + dt.timedelta(days=i % 100)) for i in range(3000)])
    assert models.shipment_delay_model(shipments, master, dt.date(2024, 4, 1)).count() > 0


def test_report_for_another_date_into_a_chosen_folder(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "june")
    rows = planning.replenishment_report(spark, odd, PlanParams(as_of_date=DAY), out)
    assert {r["as_of_date"] for r in rows.select("as_of_date").distinct().collect()} == {DAY}
    assert {"ranked", "plan_csv", "summary", "priority_mix", "top_actions"} <= set(os.listdir(out))
    assert signals.resolve_as_of(PlanningTables(spark, odd).order_lines) != DAY
