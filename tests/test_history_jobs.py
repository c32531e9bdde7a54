"""Warnings of past Mondays, bucketed order tables and listing suggestions on small tables."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from shelfwise.operators import backtest, listings, margin
from shelfwise.sources.buckets import save_bucketed
from shelfwise.sources.tables import PlanningTables
from tests.test_contracts import frame
from tests.test_plan_shape import plan_text

MONDAY = dt.date(2024, 7, 1)


def day(n):
    return MONDAY + dt.timedelta(days=n)


def test_warnings_use_only_what_was_known_on_the_day(spark):
    stock = [("A", "w1", 0, 10), ("A", "w2", 0, 5), ("A", "w1", 9, 0), ("A", "w2", 16, 0), ("A", "w1", 17, 50),
             ("B", "w1", 3, 0), ("A", None, 1, 99), ("A", "w1", 2, None), ("B", "w1", 60, 1)]
    lines = [("A", -1, -1, 60), ("A", 5, 8, 30), ("A", -60, -60, 999), ("B", 0, 0, 1), ("C", 0, 0, 1)]
    t = PlanningTables.from_frames(spark, {
        "stock_history": frame(spark, "stock_history", [
            dict(history_id=i, sku_no=s, physical_warehouse_name=w, stock_date=day(d), saleable_qty=n) for i, (s, w, d, n) in enumerate(stock)] * 2),
        "order_lines": frame(spark, "order_lines", [
            dict(line_id=i, sku_no=s, sales_date=day(sold), created_at=dt.datetime.combine(day(known), dt.time(23)), sales_qty=n, platform_order_no="o")
            for i, (s, sold, known, n) in enumerate(lines)] * 2),
        "inbound_shipments": frame(spark, "inbound_shipments", [
            dict(shipment_id=1, shipping_order_no="s", sku_no="A", shipping_qty=7, shipping_date=day(-30), warehouse_date=day(7), shipping_status="received"),
            dict(shipment_id=2, shipping_order_no="s", sku_no="A", shipping_qty=90, shipping_date=day(8), shipping_status=" In_Transit"),
            dict(shipment_id=3, shipping_order_no="s", sku_no="A", shipping_qty=90, shipping_date=day(0), shipping_status="lost")]),
        "purchase_lines": frame(spark, "purchase_lines", [dict(po_line_id=1, po_order="p", sku_no="A", production_cycle=16)]),
    })
    found = {(r["as_of_date"], r["sku_no"]): tuple(r)[2:] for r in backtest.stockout_warning_backtest(t).collect()}
    assert found[day(0), "A"] == (60, 15, 7, "below_safety", True)  # both warehouses are empty on day 16 only
    assert found[day(7), "A"] == (60, 15, 0, "critical_before_lead_time", True)  # a sale of day 5 isn't recorded yet
    assert found[day(14), "A"] == (90, 5, 90, "none", True)
    assert found[day(21), "A"] == (90, 50, 90, "none", False)
    assert found[day(7), "B"] == (1, 0, 0, "stockout", True)
    assert (day(0), "B") not in found and max(d for d, s in found if s == "B") == day(28) and not any(s == "C" for _, s in found)
    assert backtest.stockout_warning_backtest(PlanningTables.from_frames(spark, {})).isEmpty()


def test_margins_from_bucketed_tables_need_no_shuffle_for_their_join(spark):
    lines = frame(spark, "order_lines", [
        dict(line_id=i, platform_order_no=o, sku_no=s, sales_date=d, created_at=dt.datetime(2024, 1, 1))
        for i, (o, s, d) in enumerate([("1", "A", day(0)), ("1", "A", day(-1)), ("2", "A", day(1)), ("3", "A", None), ("4", None, day(1))])])
    profit = frame(spark, "order_profit", [
        dict(profit_id=i, platform_order_no=o, sku_no="A", net_sales_amount=Decimal(n), marketplace_profit=m and Decimal(m), created_at=dt.datetime(2024, 1, 1))
        for i, (o, n, m) in enumerate([("1", 10, 5), ("1", 10, None), ("2", 4, 3), ("3", 1, 1), ("5", 1, 1)])] * 2)
    stored = [save_bucketed(df, name, margin.ORDER_KEYS, 4) for df, name in ((lines, "kept_lines"), (profit, "kept_profit"))]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(margin.monthly_margin(*stored))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "Exchange" not in text.split("SortMergeJoin")[1]
    rows = margin.monthly_margin(*stored).orderBy("month").collect()
    assert [(r["month"], r["orders"], r["margin"], r["margin_change"]) for r in rows] == [
        (dt.date(2024, 6, 1), 1, 0.25, None), (dt.date(2024, 7, 1), 1, 0.75, 0.5)]


def test_similar_codes_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    codes = ["", "a", "ab", "abc", "aaaa", "aaaaaaa"] + ["".join(rng.choices("ab1-", k=rng.randint(1, 12))) for _ in range(150)]
    left, right = sorted(set(codes[:90])), sorted(set(codes[60:] + codes[:6]))

    def runs(code):
        return {code[i:i + 3] for i in range(max(1, len(code) - 2))} if code else set()

    expected = {(a, b): len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for a in left for b in right if a and b}
    frames = [spark.createDataFrame([(c,) for c in own], "code string") for own in (left, right)]
    for least in (0.5, 0.6, 0.8):
        found = {(r[0], r[1]): r[2] for r in listings.similar_codes(*frames, least).collect()}
        assert found == {pair: s for pair, s in expected.items() if s >= least}


def test_only_codes_with_several_rare_runs_in_common_are_compared(spark, monkeypatch):
    """Numbered codes have few different runs of characters, so most share some but hardly any are similar."""
    compared = spark.sparkContext.accumulator(0)
    likeness = listings.likeness.func

    @F.pandas_udf("double")
    def counted(a: pd.Series, b: pd.Series) -> pd.Series:
        compared.add(len(a))
        return likeness(a, b)

    monkeypatch.setattr(listings, "likeness", counted)
    skus = [f"hm{n:08d}-gy" for n in range(0, 90000, 31)]
    frames = [spark.createDataFrame([(c,) for c in own], "code string") for own in ([f"{c}-mka" for c in skus], skus)]
    found = {(r[0], r[1]) for r in listings.similar_codes(*frames, 0.6).collect()}
    assert {(f"{c}-mka", c) for c in skus} <= found
    assert compared.value < len(skus) ** 2 / 40
