"""Reading document tables and saving intermediate ones where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import shared_dir
from shelfwise.sources.tables import table_path

# Documents differ in length by four orders of magnitude, so Python workers get few at a time.
ROWS_PER_BATCH = 500


def suit_long_texts(spark: SparkSession) -> None:
    """Set how many rows Python workers get at a time, for the session's next queries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def read_corpus(spark: SparkSession, location: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of a folder, with session settings suited to long texts."""
    suit_long_texts(spark)
    return spark.read.parquet(table_path(location, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so that a lost executor costs no rework."""
    path = shared_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold number 0..folds-1 of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
