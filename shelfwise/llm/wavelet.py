"""Token archive: the corpus as token ids in compressed, searchable shards.

Each shard is one row of a Parquet file holding a wavelet matrix: one bit-plane per bit of the ids,
most significant first, where every plane orders the ids by the bits above it.  With counts of ones
kept per block, a shard answers "which id stands at i", "how often does id t occur before i" and
"where is its k-th occurrence" without being unpacked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.corpus import read_corpus
from shelfwise.llm.tokens import encoder, vocabulary_path
from shelfwise.session import shared_dir

BLOCK = 512  # bits per rank entry
SHARD_TOKENS = 1 << 20
SHARD_SCHEMA = "part int, shard int, doc_ids array<long>, n_tokens array<long>, planes binary, zeros array<long>"


class WaveletMatrix:
    """Rank, select and access over a sequence of unsigned ids stored as bit-planes."""

    def __init__(self, size: int, planes: bytes, zeros: list[int]):
        self.size, self.zeros = size, list(zeros)
        width = -(-size // 8)
        self._bytes = np.frombuffer(planes, np.uint8).reshape(len(self.zeros), width) if size else None
        self._ranks: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 0
        rest = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = [], []
        for bit in range(bits - 1, -1, -1):
            ones = (rest & rest.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(ones).tobytes())
            if bit:  # nothing is ordered by the last one
                rest = np.concatenate([rest.take(np.flatnonzero(~ones)), rest.take(np.flatnonzero(ones))])
            zeros.append(len(ids) - int(np.count_nonzero(ones)))
        return cls(len(ids), b"".join(planes), zeros)

    def planes(self) -> bytes:
        return self._bytes.tobytes() if self.size else b""

    def _ones_before(self, level: int, at: int) -> int:
        """Ones of a plane before position ``at``: a stored block count plus at most one block."""
        if level not in self._ranks:
            padded = np.zeros(-(-self.size // BLOCK) * (BLOCK // 8), np.uint8)
            padded[: self._bytes.shape[1]] = self._bytes[level]
            per_block = np.bitwise_count(padded.reshape(-1, BLOCK // 8)).sum(1, dtype=np.int64)
            self._ranks[level] = np.concatenate([[0], np.cumsum(per_block)])
        block, rest = divmod(at, BLOCK)
        first = block * BLOCK // 8
        tail = np.unpackbits(self._bytes[level][first : first + -(-rest // 8)], count=rest)
        return int(self._ranks[level][block]) + int(tail.sum())

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, zeros in enumerate(self.zeros):
            one = int(self._bytes[level][at >> 3]) >> (7 - (at & 7)) & 1
            before = self._ones_before(level, at)
            at = zeros + before if one else at - before
            value = value << 1 | one
        return value

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie in the order below the last plane."""
        if token < 0 or token >> len(self.zeros) or not self.size:
            return 0, 0
        low, high = 0, min(end, self.size)
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones_before(level, low), self._ones_before(level, high)
            one = token >> (len(self.zeros) - 1 - level) & 1
            low, high = (zeros + a, zeros + b) if one else (low - a, high - b)
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (default: in the whole shard)."""
        low, high = self._span(token, self.size if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence of ``token``, from 0."""
        if not 0 <= k < self.rank(token):
            raise IndexError(k)
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > k else (middle, high)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order, undoing one plane at a time from the last."""
        ids = np.zeros(self.size, np.uint32 if len(self.zeros) > 16 else np.uint16)
        for bit, level in enumerate(range(len(self.zeros) - 1, -1, -1)):
            ones = np.unpackbits(self._bytes[level], count=self.size).view(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[: self.zeros[level]]
            above[np.flatnonzero(ones)] = ids[self.zeros[level] :] | ids.dtype.type(1 << bit)
            ids = above
        return ids.astype("<u4")


def write_token_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                        shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and write wavelet-matrix shards.

    Every document's ids end with ``end_id``; a null text has only that.  A shard closes with the
    document that fills it.  Rows with equal doc_id are ordered by text; null ids come first.
    """

    def shards(batches):
        encode, part, shard = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        doc_ids, ids = [], []

        def close():
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            row = {"part": part, "shard": shard, "doc_ids": doc_ids, "n_tokens": [len(x) // 4 for x in ids],
                   "planes": matrix.planes(), "zeros": matrix.zeros}
            return pa.RecordBatch.from_pylist([row], schema)

        held = 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                doc_ids.append(doc_id)
                ids.append(encode(text) + end)
                held += len(ids[-1]) // 4
                if held >= shard_tokens:
                    yield close()
                    shard, held, doc_ids, ids = shard + 1, 0, [], []
        if ids:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int64())), ("planes", pa.binary()), ("zeros", pa.list_(pa.int64()))])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """Ids of all shards before each one: totals per writing task first, then within each task."""
    sizes = shards.select("part", "shard", F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)").alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("total"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.sum("total").over(before.orderBy("part")).alias("earlier"))
    own = F.sum("size").over(before.partitionBy("part").orderBy("shard"))
    return sizes.select("part", "shard", own.alias("own")).join(parts, "part").select(
        "part", "shard", (F.coalesce("own", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("shard_start"))


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Documents of an archive: doc_id, start (ids before it), n_tokens, ids (little-endian uint32)."""

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["n_tokens"])
                ids = WaveletMatrix(int(ends[-1]), row["planes"], row["zeros"]).decode()
                starts = ends - row["n_tokens"]
                for at in range(0, len(ends), 256):
                    own = slice(at, at + 256)
                    n = len(ends[own])
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([row["part"]] * n, pa.int32()),
                        "shard": pa.array([row["shard"]] * n, pa.int32()),
                        "doc_id": pa.array(row["doc_ids"][own], pa.int64()),
                        "local": pa.array(starts[own], pa.int64()),
                        "n_tokens": pa.array(row["n_tokens"][own], pa.int64()),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts[own], ends[own])], pa.binary())})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return shards.mapInArrow(documents, "part int, shard int, doc_id long, local long, n_tokens long, ids binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Per shard, how often an id occurs and where it occurs first (null if nowhere)."""

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(sum(row["n_tokens"]), row["planes"], row["zeros"])
                found = matrix.rank(token)
                first = matrix.select(token, 0) if found else None
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]], pa.int32()), "shard": pa.array([row["shard"]], pa.int32()),
                    "occurrences": pa.array([found], pa.int64()), "first_at": pa.array([first], pa.int64())})

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return shards.mapInArrow(search, "part int, shard int, occurrences long, first_at long")


def token_archive_digest(spark: SparkSession, location: str) -> DataFrame:
    """Archive a folder's documents, read the archive back and return where each document's ids lie.

    Returns doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    path = shared_dir(spark, "token_archive")
    write_token_archive(read_corpus(spark, location), path, vocabulary_path(), end_id=2)
    starts = shard_starts(spark.read.schema(SHARD_SCHEMA).parquet(path))
    stored = read_token_archive(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return stored.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")
