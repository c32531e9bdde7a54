"""Draw training documents that look like a target text collection.

Every run of one or two words is a feature, hashed into a fixed number of buckets.  A bucket's gain is
how much likelier the target is to use it than the corpus, a document's weight is the mean gain of its
features, and Gumbel noise on the weights turns taking the highest scores into weighted sampling.

Corpus counts come from segments: texts are cut into lines, the features of each distinct line are
counted once and multiplied by its occurrences, and pairs of words across line ends are added separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import read_corpus, saved
from shelfwise.operators.ranking import rank_rows

BUCKETS = 10_000
PERCENT, MIN_WORDS, SEED = 25, 20, 7
# Lower-case letters, digits and bytes beyond ASCII make words; line ends stay until texts are cut.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() or c == 10 else 32 for c in bytes(range(256)).lower())


def _folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)


def pair_buckets(first: Iterable[bytes], second: Iterable[bytes]) -> Iterable[int]:
    """Checksums of "first second"; the second word goes on from the checksum of what stands before it."""
    return map(crc32, second, map(crc32, repeat(b" "), map(crc32, first)))


def feature_buckets(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbours in some texts, and the number of the text of each."""
    words = list(chain.from_iterable(texts))
    own = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    single = np.fromiter(map(crc32, words), np.int64, len(words))
    pairs = np.fromiter(pair_buckets(words[:-1], words[1:]), np.int64, max(0, len(words) - 1))
    inside = own[1:] == own[:-1]
    return np.concatenate([single, pairs[inside]]) % BUCKETS, np.concatenate([own, own[1:][inside]])


def pairs_across_lines(text: bytes) -> Iterable[int]:
    """Checksums of each line's last word with the next line's first; lines without words don't count."""
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    return pair_buckets([a.rsplit(None, 1)[-1] for a in lines[:-1]], [b.split(None, 1)[0] for b in lines[1:]])


def _bucket_rows(totals: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(totals)
    return pa.RecordBatch.from_pydict({"bucket": used, "n": totals[used].astype(np.int64)})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket's features occur in the ``text`` of all rows."""

    def within(batches):
        totals = np.zeros(BUCKETS)
        for batch in batches:
            buckets, line = feature_buckets([_folded(t).split() for t in batch.column(0).to_pylist()])
            totals += np.bincount(buckets, batch.column(1).to_numpy()[line], BUCKETS)
        yield _bucket_rows(totals)

    def across(batches):
        totals = np.zeros(BUCKETS)
        for batch in batches:
            found = chain.from_iterable(pairs_across_lines(_folded(t)) for t in batch.column(0).to_pylist())
            totals += np.bincount(np.fromiter(found, np.int64) % BUCKETS, minlength=BUCKETS)
        yield _bucket_rows(totals)

    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    rows = lines.mapInArrow(within, "bucket long, n long").unionByName(
        texts.select("text").mapInArrow(across, "bucket long, n long")).groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():  # one row per bucket at most
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat by which the target prefers each bucket; every bucket counts once more than seen."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, text_hash, n_words, n_features and weight (mean gain, rounded down) of every document."""

    def weigh(batches):
        for batch in batches:
            texts = [_folded(t).split() for t in batch.column(2).to_pylist()]
            buckets, own = feature_buckets(texts)
            n_features = np.bincount(own, minlength=len(texts))
            total = np.bincount(own, gains[buckets], len(texts)).astype(np.int64)
            columns = [np.array([len(t) for t in texts], np.int64), n_features, total // np.maximum(1, n_features)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns)], names)

    names = ["doc_id", "text_hash", "n_words", "n_features", "weight"]
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        weigh, ", ".join(f"{name} long" for name in names))


def rank_for_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                    seed: int = SEED) -> DataFrame:
    """Score ``docs`` (doc_id, text) by their likeness to ``target`` (text) and draw ``percent`` of them.

    Returns doc_id, text_hash, n_features, weight, score and rank of every row; undrawn ones have no rank.
    Only documents of ``min_words`` words or more are drawn and make up the percentage.  Equal scores go by
    doc_id, null first, and repeated rows are drawn one by one.  Null texts have no words and weight 0.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.ln(-F.ln(chance)))
    scored = saved(weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise), "weights")
    eligible = scored.where(F.col("n_words") >= min_words)
    n_drawn = percent * eligible.count() // 100
    ranked = rank_rows(eligible, [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]).withColumn(
        "rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "text_hash", "n_features", "weight", "score", "rank")


def draw_for_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                    seed: int = SEED) -> DataFrame:
    """The drawn documents with all their columns; a row that repeats a drawn one stays with it."""
    drawn = rank_for_target(docs, target, percent, min_words, seed).where("rank is not null")
    drawn = drawn.select(F.col("doc_id").alias("drawn_id"), F.col("text_hash").alias("drawn_hash"))
    return docs.join(drawn, F.expr("doc_id <=> drawn_id") & (F.xxhash64("text") == F.col("drawn_hash")), "left_semi")


def target_resampling(spark: SparkSession, location: str) -> DataFrame:
    """Rank a folder's documents for a training mix that resembles its benchmark texts."""
    ranked = rank_for_target(read_corpus(spark, location), read_corpus(spark, location, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
