"""Physical plan checks: date filters reach the scan, no Python UDF or cartesian product."""

from shelfwise.operators import plan as pl
from shelfwise.operators import signals as sg
from shelfwise.params import PlanParams
from shelfwise.sources.tables import PlanningTables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_is_jvm_only_and_pushes_dates(spark, odd):
    t = PlanningTables(spark, odd)
    as_of = sg.resolve_as_of(t.order_lines)
    text = plan_text(pl.replenishment_plan(t, PlanParams(), as_of))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    window = plan_text(sg.sales_window(t.order_lines, as_of))
    assert "PushedFilters: [IsNotNull(sales_date), GreaterThanOrEqual(sales_date" in window


def test_scan_reads_only_needed_columns(spark, odd):
    t = PlanningTables(spark, odd)
    text = plan_text(sg.inventory_rollup(t.stock_levels))
    assert "updated_at" not in text.split("ReadSchema")[1].split("\n")[0]
