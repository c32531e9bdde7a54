"""Brute-force checks of the demand corrections."""

from shelfwise.operators import insights as ins
from shelfwise.operators import plan as pl
from shelfwise.params import PlanParams
from shelfwise.sources.tables import PlanningTables


def test_corrected_plan_keeps_uncorrected_skus(spark, odd):
    t = PlanningTables(spark, odd)
    base = {r["sku_no"]: r["recommended_qty"] for r in pl.replenishment_plan(t).collect()}
    corrected = ins.seasonal_demand_plan(t, PlanParams()).collect()
    same = [r for r in corrected if r["outlier_excess"] == 0 and r["lost_units_est"] == 0 and r["promo_excess"] == 0
            and r["seasonal_factor"] == 1.0]
    assert same
    for r in same:
        assert r["sales_qty"] == r["base_sales_qty"]
        assert r["recommended_qty"] == base[r["sku_no"]]


def test_outlier_flag_by_brute_force(spark):
    import datetime as dt
    from decimal import Decimal

    from shelfwise.schemas import SOURCES

    day = dt.date(2024, 1, 1)
    # Made-up lines: nine quiet days of 2 units and one day of 40.
    rows = [(i, f"o{i}", day + dt.timedelta(days=i), "A", "M", "S", "US", "USD", 40 if i == 9 else 2,
             Decimal("1.00"), dt.datetime(2024, 2, 1)) for i in range(10)]
    got = ins.demand_outlier_days(spark.createDataFrame(rows, SOURCES["order_lines"])).collect()
    flagged = [r["sales_date"] for r in got if r["is_outlier"]]
    assert flagged == [day + dt.timedelta(days=9)]
