"""Structured Streaming jobs over file feeds of order lines and inbound shipments.

Each job reads Parquet files as they arrive in a folder, keeps running aggregates in the state
store and writes every micro-batch's updated keys to ``<out>/batch=<id>`` with a partition
overwrite, so a micro-batch replayed after a failure replaces its own output instead of adding
to it.  The current result is the newest row per key.  The checkpoint folder holds source
offsets and state; restarting with it resumes without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.schemas import SOURCES

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_feed(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of source ``name`` from Parquet files arriving in ``folder`` (or from one file)."""
    reader = spark.readStream.schema(SOURCES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder = folder.rstrip("/")
    return reader.parquet(f"{folder[:-1]}[{folder[-1]}]")  # a pattern may name a single file, a plain path may not


def _upsert_sink(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out)
    return write


def _start(agg: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    spark = agg.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    empty = spark.createDataFrame([], agg.schema).withColumn("batch", F.lit(0).cast("long"))
    empty.write.mode("append").partitionBy("batch").parquet(out)  # readable before the first batch
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_upsert_sink(out))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current(spark: SparkSession, out: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest emitted row per key across micro-batch outputs; no rows before the first one."""
    df = spark.read.schema(", ".join(f"{c} {RESULT_TYPES[c]}" for c in [*keys, *values, "batch"])).parquet(out)
    newest = F.max_by(F.struct(*values), "batch")
    return df.groupBy(*keys).agg(newest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def daily_sku_sales(lines: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Streaming daily units, amount and lines per SKU and sale date; each line id counts once.

    With ``dedupe_horizon`` None, re-delivered line ids are dropped across the whole stream
    (state keyed by line id).  A horizon such as "7 days" bounds that state with a watermark on
    ``created_at``; copies share their ``created_at``, so a copy older than the watermark is
    dropped as late rather than counted twice.  No lateness limit applies to ``sales_date``.
    """
    if dedupe_horizon:
        lines = lines.withWatermark("created_at", dedupe_horizon).dropDuplicates(["line_id", "created_at"])
    else:
        lines = lines.dropDuplicates(["line_id"])
    lines = lines.where(F.col("sku_no").isNotNull() & F.col("sales_date").isNotNull())
    return lines.groupBy("sku_no", "sales_date").agg(
        F.sum(F.coalesce("sales_qty", F.lit(0))).alias("sales_qty"),
        F.sum(F.coalesce("sales_amount", F.lit(0))).cast("decimal(28,2)").alias("sales_amount"),
        F.count(F.lit(1)).alias("line_count"),
    )


def received_arrivals(shipments: DataFrame) -> DataFrame:
    """Streaming received units, lines and mean delay per SKU and arrival date."""
    received = shipments.where((F.lower(F.trim("shipping_status")) == "received")
                               & F.col("warehouse_date").isNotNull())
    return received.groupBy("sku_no", "warehouse_date").agg(
        F.sum(F.coalesce("shipping_qty", F.lit(0))).alias("received_qty"),
        F.count(F.lit(1)).alias("lines"),
        F.avg("delay_days").alias("mean_delay"),
    )


DAILY_KEYS = ["sku_no", "sales_date"]
DAILY_VALUES = ["sales_qty", "sales_amount", "line_count"]
ARRIVAL_KEYS = ["sku_no", "warehouse_date"]
ARRIVAL_VALUES = ["received_qty", "lines", "mean_delay"]
RESULT_TYPES = {
    "sku_no": "string", "sales_date": "date", "sales_qty": "long", "sales_amount": "decimal(28,2)", "line_count": "long",
    "warehouse_date": "date", "received_qty": "long", "lines": "long", "mean_delay": "double", "batch": "long",
}


def run_daily_sku_sales(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, dedupe_horizon: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the daily SKU sales stream over order-line files in ``folder``."""
    feed = file_feed(spark, folder, "order_lines", files_per_batch)
    return _start(daily_sku_sales(feed, dedupe_horizon), out, checkpoint, available_now)


def run_inbound_arrivals(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the received-arrivals stream over shipment files in ``folder``."""
    feed = file_feed(spark, folder, "inbound_shipments", files_per_batch)
    return _start(received_arrivals(feed), out, checkpoint, available_now)
