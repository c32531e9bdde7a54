"""Reading planning sources with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import COPY_KEYS, PLANNING_TABLES, SOURCES


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per source."""
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of source ``name`` from ``df`` and cast them to their types."""
    schema = SOURCES[name]
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing declared columns {missing}")
    cols = []
    for f in schema.fields:
        src = df[present[f.name.lower()]]
        cols.append((src if df.schema[present[f.name.lower()]].dataType == f.dataType
                     else src.try_cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def load_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read source ``name`` from a folder of Parquet tables with its declared schema.

    Only declared columns are selected, so Parquet column pruning applies to every later
    projection and extra columns in the files are ignored.
    """
    if name not in SOURCES:
        raise KeyError(f"unknown source table {name!r}")
    return conform(spark.read.parquet(table_path(location, name)), name)


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Keep one copy of rows re-delivered under the same id (a shuffle on the id only)."""
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(list(keys)) if keys else df


def rejected_row_flag(raw: DataFrame, name: str) -> Column:
    """True where some non-null source value does not survive the cast to its declared type."""
    schema = SOURCES[name]
    checks = [
        raw[f.name].isNotNull() & raw[f.name].try_cast(f.dataType).isNull()
        for f in schema.fields
        if raw.schema[f.name].dataType != f.dataType
    ]
    return reduce(lambda a, b: a | b, checks) if checks else F.lit(False)


def load_planning_tables(spark: SparkSession, location: str) -> DataFrame:
    """Rows read and rows rejected by type checks, for each of the ten planning sources.

    Each table is one aggregation job over its own scan; the union is ten one-row results.
    """
    parts = []
    for name in PLANNING_TABLES:
        raw = spark.read.parquet(table_path(location, name))
        conform(raw, name)  # fails when a declared column is missing
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(rejected_row_flag(raw, name)).alias("rejected_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "rejected_rows")
        )
    return reduce(DataFrame.unionByName, parts)


class PlanningTables:
    """Lazy bundle of the planning sources of one folder, each read with its declared schema.

    ``t.order_lines`` is the table as stored; ``t.distinct("order_lines")`` drops re-delivered
    copies.  DataFrames are built once per bundle and reused, so Spark can reuse their scans.
    """

    def __init__(self, spark: SparkSession, location: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}
        for name, df in (overrides or {}).items():
            self._cache[name] = conform(df, name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, name, self.location)
        return self._cache[name]

    def distinct(self, name: str) -> DataFrame:
        return distinct_rows(self.table(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCES:
            raise AttributeError(name)
        return self.table(name)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "PlanningTables":
        """A bundle over in-memory frames; absent sources become empty tables."""
        full = dict(frames)
        for name, schema in SOURCES.items():
            if name not in full:
                full[name] = spark.createDataFrame([], schema)
        return cls(spark, "", overrides=full)
