"""Hand-sized plan cases: every label, every threshold and the exact order arithmetic."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import plan as pl
from shelfwise.params import PlanParams
from shelfwise.schemas import SOURCES
from shelfwise.sources.tables import PlanningTables

AS_OF = dt.date(2024, 3, 31)
# sku: (sold, saleable, overrides)
CASES = {
    "A": (60, 0, {}), "B": (60, 29, {"moq": 25}), "C": (60, 30, {}), "D": (60, 44, {}),
    "E": (60, 89, {}), "F": (60, 90, {"aged": 5}), "G": (60, 70, {"aged": 5, "max": 60}),
    "H": (0, 10, {}), "I": (0, None, {}), "J": (0, 10, {"promo": 25, "moq": 12}),
    "K": (60, 0, {"transit": 200}), "L": (-6, 10, {}), "M": (31, 24, {"target": 16}),
    "N": (40, 30, {"target": 46}), "O": (0, -5, {}), "P": (60, 89, {"aged": 5}),
}
EXPECTED = {
    "A": ("stockout", 89, 89), "B": ("critical_before_lead_time", 60, 75), "C": ("below_safety", 59, 59),
    "D": ("replenish", 45, 45), "E": ("healthy", 0, 0), "F": ("overstock_aging", 0, 0),
    "G": ("overstock_aging", 19, 19), "H": ("no_recent_sales", 0, 0), "I": ("no_signal", 0, 0),
    "J": ("replenish", 15, 24), "K": ("stockout", 0, 0), "L": ("healthy", 0, 0), "M": ("replenish", 7, 7),
    "N": ("replenish", 30, 30), "O": ("replenish", 5, 5), "P": ("healthy", 0, 0),
}


def row(name, **values):
    return tuple(values.get(f.name) for f in SOURCES[name].fields)


@pytest.fixture(scope="module")
def case_tables(spark):
    master, lines, stock, purchases, promos, aging = [], [], [], [], [], []
    ts = dt.datetime(2024, 4, 1)
    for i, (sku, (sold, saleable, o)) in enumerate(CASES.items()):
        master.append(row("sku_master", sku_id=i, sku_no=sku, sku_name=f"name {sku}", delete_flag=0, updated_at=ts))
        if sold:
            lines.append(row("order_lines", line_id=i, platform_order_no=f"o{i}", sales_date=AS_OF, sku_no=sku,
                             sales_qty=sold, sales_amount=Decimal("1.00"), created_at=ts))
        if saleable is not None:
            stock.append(row("stock_levels", stock_id=i, sku_no=sku, physical_warehouse_name="W1",
                             inventory_qty=saleable, saleable_qty=saleable, in_transit_qty=o.get("transit", 0),
                             po_qty=0, target_stock_days=o.get("target"), max_stock_days=o.get("max"), updated_at=ts))
        if "moq" in o:
            purchases.append(row("purchase_lines", po_line_id=i, po_order=f"p{i}", sku_no=sku, supplier_moq=o["moq"]))
        if "promo" in o:
            promos.append(row("promotion_plans", promo_id=i, sku_no=sku, promotion_start_date=AS_OF,
                              promotion_end_date=AS_OF + dt.timedelta(days=10), plan_discount_count=o["promo"]))
        if "aged" in o:
            aging.append(row("aging_snapshots", snapshot_id=i, snapshot_date=AS_OF, sku_no=sku,
                             physical_warehouse_name="W1", up_365_qty=o["aged"]))
    frames = {
        "sku_master": master, "order_lines": lines, "stock_levels": stock, "purchase_lines": purchases,
        "promotion_plans": promos, "aging_snapshots": aging,
    }
    return PlanningTables.from_frames(spark, {k: spark.createDataFrame(v, SOURCES[k]) for k, v in frames.items()})


def test_labels_and_quantities(case_tables):
    plan = pl.replenishment_plan(case_tables, PlanParams(as_of_date=AS_OF)).collect()
    got = {r["sku_no"]: (r["priority"], r["raw_replenishment_qty"], r["recommended_qty"]) for r in plan}
    assert got == EXPECTED


def test_export_rounding(case_tables):
    rows = {r["sku_no"]: r for r in pl.plan_export(case_tables, PlanParams(as_of_date=AS_OF)).collect()}
    assert rows["M"]["daily_sales"] == Decimal("0.5167")
    assert rows["M"]["coverage_days"] == Decimal("46.5")
    assert rows["M"]["target_stock_qty"] == 31
    assert rows["I"]["warehouse_count"] is None
    assert len(pl.plan_export(case_tables).columns) == 44
