"""Streaming jobs: late and re-delivered lines, and restart without double counting."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.schemas import SOURCES
from shelfwise.streaming import feeds


def line(i, sku, day, qty, created):
    return (i, f"o{i}", day, sku, "M", "S", "US", "USD", qty, Decimal("2.50"), created)


def test_restart_and_redelivery(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    feed, out, ckpt = (os.path.join(root, p) for p in ("feed", "out", "checkpoint"))
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    t = dt.datetime(2024, 1, 3)
    first = [line(1, "A", d1, 2, t), line(2, "A", d1, 3, t), line(3, "B", d2, None, t)]
    # A copy of line 1 arrives again, and a line recorded 40 days after its sale.
    second = [line(1, "A", d1, 2, t), line(4, "A", d1, 5, t + dt.timedelta(days=40))]
    schema = SOURCES["order_lines"]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(feed, "part1"))
    q = feeds.run_daily_sku_sales(spark, os.path.join(feed, "part1"), out, ckpt)
    q.awaitTermination()
    before = {(r["sku_no"], r["sales_date"]): r["sales_qty"] for r in
              feeds.current(spark, out, feeds.DAILY_KEYS, feeds.DAILY_VALUES).collect()}
    assert before == {("A", d1): 5, ("B", d2): 0}
    # Restart over the same folder with one more file: earlier files are not read again.
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(os.path.join(feed, "part1"))
    q = feeds.run_daily_sku_sales(spark, os.path.join(feed, "part1"), out, ckpt)
    q.awaitTermination()
    after = {(r["sku_no"], r["sales_date"]): (r["sales_qty"], r["line_count"]) for r in
             feeds.current(spark, out, feeds.DAILY_KEYS, feeds.DAILY_VALUES).collect()}
    assert after == {("A", d1): (10, 3), ("B", d2): (0, 1)}


def test_arrivals_stream(spark):
    root = tempfile.mkdtemp(prefix="arrivals-")
    feed, out, ckpt = (os.path.join(root, p) for p in ("feed", "out", "checkpoint"))
    d = dt.date(2024, 2, 1)
    rows = [(1, "s1", "A", 5, d, "2024-02-01", " Received ", None, "sea", d, 3),
            (2, "s2", "A", None, d, "TBD", "received", None, "air", d, None),
            (3, "s3", "A", 7, d, "", "in_transit", None, "air", None, None)]
    spark.createDataFrame(rows, SOURCES["inbound_shipments"]).write.parquet(feed)
    feeds.run_inbound_arrivals(spark, feed, out, ckpt).awaitTermination()
    got = feeds.current(spark, out, feeds.ARRIVAL_KEYS, feeds.ARRIVAL_VALUES).collect()
    assert [(r["received_qty"], r["lines"], r["mean_delay"]) for r in got] == [(5, 2, 3.0)]
