"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, location), reads only what the stage before it kept, and returns a
DataFrame that is written as Parquet and read again by the next one.  All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import language, lines, packing, simhash, templates
from shelfwise.llm.corpus import read_corpus, saved, suit_long_texts


def identify_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep documents in one of the languages that their ``lang`` column names; the rest go."""
    suit_long_texts(spark)
    return language.in_known_language(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the first of each repeated line; documents left without text go, ``n_chars`` follows the text."""
    cut = lines.drop_repeated_lines(docs).where(F.col("text").rlike("\\S"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def deduplicate_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are close."""
    suit_long_texts(spark)
    return simhash.keep_one_of_each(docs, shingle=3, max_distance=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return templates.without_leaks(docs, read_corpus(spark, location, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Where every piece of the remaining documents lies in sequences of 4096 tokens."""
    suit_long_texts(spark)
    return packing.packed_pieces(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", deduplicate_lines),
    ("near-duplicate removal", deduplicate_documents),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to a folder's documents and return the packed pieces."""
    docs = read_corpus(spark, location)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, location), name.replace(" ", "_"))
    return docs
