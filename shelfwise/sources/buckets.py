"""Tables stored in buckets by their join keys, so that later joins and groups on them need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shelfwise.session import shared_dir


def save_bucketed(df: DataFrame, name: str, keys: list[str], buckets: int, path: str | None = None) -> DataFrame:
    """Store ``df`` in ``buckets`` by ``keys`` and return the stored table.

    Tables stored with equal keys and number of buckets join bucket by bucket.  The rows are shuffled once,
    so each bucket is one file.  Bucketing is known to the catalog only, which is why the table gets a name
    there, made of ``name`` and a new id; the files lie under ``path`` or in a fresh shared folder.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option(
        "path", path or shared_dir(spark, name)).format("parquet").saveAsTable(table)
    return spark.table(table)
