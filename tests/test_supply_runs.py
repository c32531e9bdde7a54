"""Stored daily demand, slot schedules and transit percentiles against plain loops."""

import datetime as dt
import os
import random
import tempfile

from shelfwise.operators import slots, supply
from shelfwise.operators.daily import DailyDemand, refresh_by_month
from tests.test_contracts import frame


def test_daily_table_equals_a_rebuild_and_repeats_change_nothing(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        sold = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 80))
        recorded = dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=(sold - dt.date(2024, 1, 1)).days + rng.choice([0, 0, 3, 40]))
        rows += [dict(line_id=i, sku_no=rng.choice(["A", "a", "B", None]), sales_date=rng.choice([sold] * 9 + [None]), created_at=recorded,
                      platform_order_no="o", sales_qty=rng.choice([None, -1, 2, 5]))] * rng.choice([1, 1, 2])
    lines = frame(spark, "order_lines", rows)
    root = tempfile.mkdtemp(prefix="daily-")
    table = refresh_by_month(lines, root)
    expected = {}
    for r in {r["line_id"]: r for r in rows if r["sku_no"] and r["sales_date"]}.values():
        key = r["sku_no"], r["sales_date"]
        expected[key] = expected.get(key, 0) + (r["sales_qty"] or 0)
    assert {(r["sku_no"], r["sales_date"]): r["units"] for r in table.units().collect()} == expected
    before = sorted(map(tuple, table.report().collect()))
    table.refresh(lines, dt.date(2024, 2, 1))
    assert sorted(map(tuple, refresh_by_month(lines, root).report().collect())) == before

    day = max(date for _, date in expected)
    text = table.units([day])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sales_date" in text.replace("IsNotNull", "isnotnull") and str(day) in text


def test_a_stopped_run_shows_nothing(spark):
    lines = frame(spark, "order_lines", [dict(line_id=1, sku_no="A", sales_date=dt.date(2024, 1, 5), created_at=dt.datetime(2024, 1, 6),
                                              platform_order_no="o", sales_qty=4)])
    root = tempfile.mkdtemp(prefix="daily-")

    class Stopped(DailyDemand):
        def _write(self, df, name, *keys):
            if name == "report":
                raise RuntimeError("stopped")
            super()._write(df, name, *keys)

    try:
        Stopped(spark, root).refresh(lines, dt.date(2024, 1, 1))
    except RuntimeError:
        pass
    assert os.path.exists(f"{root}/daily") and DailyDemand(spark, root).units().count() == 0
    assert [r["units"] for r in refresh_by_month(lines, root).units().collect()] == [4]


def test_slots_make_orders_in_turn(spark):
    rng = random.Random(3)
    month = dt.date(2024, 7, 1)
    orders = [(f"S{i}", month, rng.choice([1, 40, 999, 5000]), month + dt.timedelta(days=rng.randint(-30, 30)), rng.choice(["x", "y", "z", None]))
              for i in range(60)]
    free = [dict(slot_id=i, supplier_name=rng.choice(["x", "y", None]), slot_date=rng.choice([None, *[month + dt.timedelta(days=d) for d in range(40)]]),
                 available_qty=rng.choice([None, 0, -5, 700, 2500])) for i in range(40)]
    expected = {}
    for name in ("x", "y", "z", None):
        queue = [[s["slot_id"], s["slot_date"], s["available_qty"]] for s in sorted(
            (s for s in free if name and s["supplier_name"] == name and s["slot_date"] and (s["available_qty"] or 0) > 0),
            key=lambda s: (s["slot_date"], s["slot_id"]))]
        for sku, _, left, due, _ in sorted((o for o in orders if o[4] == name), key=lambda o: (o[3], o[0])):
            while left and queue:
                qty = min(left, queue[0][2])
                expected[sku, queue[0][0]] = (name, qty, (queue[0][1] - due).days)
                left, queue[0][2] = left - qty, queue[0][2] - qty
                queue = queue if queue[0][2] else queue[1:]
            if left:
                expected[sku, None] = (name, left, None)
    rows = slots.slot_schedule(
        spark.createDataFrame(orders, "sku_no string, month date, order_qty long, order_by_date date, supplier_name string"),
        frame(spark, "supplier_slots", free)).collect()
    assert {(r["sku_no"], r["slot_id"]): (r["supplier_name"], r["qty"], r["days_late"]) for r in rows} == expected
    assert len(rows) == len(expected)


def test_transit_percentiles_keep_their_rank(spark):
    rng = random.Random(4)
    rows = []
    for i in range(30000):
        arrived = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 600))
        method = rng.choice([None, " Sea", "air"])
        if not (method == "air" and arrived < dt.date(2024, 3, 1)):
            rows.append((i, "received ", method, arrived - dt.timedelta(days=int(rng.gauss(30, 12))), arrived))
    shipments = spark.createDataFrame(rows, "shipment_id long, shipping_status string, shipping_method string, shipping_date date, warehouse_date date")
    found = supply.transit_time_percentiles(supply.transit_summaries(shipments)).collect()
    assert len(found) == 20 + 20 + 6
    for r in found:
        end = (r["month"] + dt.timedelta(days=31)).replace(day=1)
        start = end.replace(year=end.year - 1)
        days = sorted((b - a).days for _, _, m, a, b in rows if (m and m.strip().lower()) == r["shipping_method"] and start <= b < end)
        assert r["shipments"] == len(days)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p95", 0.95)):
            slack = max(1, len(days) // 100)
            at = int(share * len(days))
            assert days[max(0, at - slack)] <= r[name] <= days[min(len(days) - 1, at + slack)]
