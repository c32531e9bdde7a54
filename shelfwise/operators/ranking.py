"""Distributed global ranking.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.  Instead the
rows are range-partitioned on the sort key, sorted inside each partition, numbered with
``monotonically_increasing_id`` and shifted by the row counts of the earlier partitions (one
small row per partition).  The remaining columns break ties, so the order is total and a
recomputed partition numbers its rows the same way.

The numbered rows are checkpointed (to ``spark.checkpoint.dir``) before anything is counted.  Range
partitioning samples its boundaries anew each time it runs, so counts and ranks taken from two runs
would not fit together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` (ties broken by all other columns) without a single task."""
    checkpoint_root(df.sparkSession)
    cols = df.columns
    tiebreak = [F.col(c).asc_nulls_first() for c in cols]
    parted = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order, *tiebreak)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_pid", F.shiftright("_id", _LOCAL_BITS))
        .withColumn("_local", F.col("_id") - F.shiftleft("_pid", _LOCAL_BITS) + 1)
    )
    counts = parted.groupBy("_pid").agg(F.max("_local").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return parted.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + F.col("_local")).cast("long").alias(rank_col)
    )
