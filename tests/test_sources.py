"""Declared-schema loading and plan CSV re-import."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from shelfwise.sources.tables import MissingColumnError, conform, load_table


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([(1, "A")], "promo_id long, sku_no string")
    with pytest.raises(MissingColumnError):
        conform(df, "promotion_plans")


def test_extra_columns_are_ignored_and_types_declared(spark, odd):
    df = load_table(spark, "stock_levels", odd)
    assert df.columns[0] == "stock_id" and "updated_at" in df.columns
    extra = spark.read.parquet(os.path.join(odd, "shops.parquet")).withColumn("extra", F.lit(1))
    assert "extra" not in conform(extra, "shops").columns
