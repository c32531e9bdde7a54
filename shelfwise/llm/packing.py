"""Packing token sequences: cut documents to pieces and fill fixed-length sequences with them.

How many pieces there are of each length says all that packing needs to know, and that histogram has
at most ``capacity`` entries however large the corpus is.  So the plan is made from the histogram:
non-negative least squares fits repeat counts to patterns of a few lengths that fill a sequence
exactly, the counts are rounded to what is in stock, and best fit places the rest.  The plan gives
each length ranges of ranks; pieces are ranked within their length where they lie and look up theirs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.corpus import read_corpus, saved
from shelfwise.llm.tokens import encoder, vocabulary_path

PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids binary, part int, nth long, piece_key long"
PARTNERS = 24  # lengths tried beside each shortest one of a three-piece pattern


class PackedCorpus(NamedTuple):
    """``pieces`` with their ids, and ``places``: piece_key, sequence_id, offset."""

    pieces: DataFrame
    places: DataFrame

    def sequences(self) -> DataFrame:
        """The packed sequences: sequence_id, and ids of its pieces in place (bounded by capacity)."""
        placed = self.pieces.select("piece_key", "ids").join(self.places, "piece_key")
        parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
        return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
            "sequence_id", F.expr("aggregate(parts.ids, X'', (a, b) -> a || b)").alias("ids"))


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Null texts count as empty.  ``nth`` numbers the pieces of one length within a task (``part``).
    """

    def pieces(batches):
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        end, width = end_id.to_bytes(4, "little"), 4 * capacity
        seen, key = np.zeros(capacity + 1, np.int64), part << 40
        for batch in batches:
            out = {name: [] for name in schema.names}
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    own = ids[at : at + width]
                    length = len(own) // 4
                    row = (doc_id, piece, at // 4, length, own, part, int(seen[length]), key)
                    for values, value in zip(out.values(), row):
                        values.append(value)
                    seen[length] += 1
                    key += 1
            yield pa.RecordBatch.from_pydict(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int32()), ("ids", pa.binary()), ("part", pa.int32()),
                        ("nth", pa.int64()), ("piece_key", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of one to three of ``lengths`` that add up to ``capacity``; 0 fills unused places."""
    stock = np.zeros(capacity + 1, bool)
    stock[lengths[lengths <= capacity]] = True
    stock[0] = True
    found = [np.array([[0, 0, capacity]])]
    for a in range(capacity // 3 + 1):
        if stock[a]:
            b = np.arange(max(a, 1), (capacity - a) // 2 + 1)
            b = b[stock[b] & stock[capacity - a - b]]
            if a and len(b) > PARTNERS:
                b = b[np.linspace(0, len(b) - 1, PARTNERS).astype(int)]
            found.append(np.stack([np.full_like(b, a), b, capacity - a - b], 1))
    patterns = np.concatenate(found)
    return patterns[stock[patterns].all(1)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to use each pattern: non-negative least squares on the histogram ``counts``.

    Solved by accelerated projected gradient steps; a pattern touches at most three lengths, so a
    step costs a few array lookups.
    """
    def used(x):
        total = np.bincount(patterns.ravel(), np.repeat(x, 3), len(counts))
        total[0] = 0
        return total

    target = counts.astype(float)
    target[0] = 0
    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = used(probe / np.linalg.norm(probe))[patterns].sum(1)
    step = 1 / (1.05 * np.linalg.norm(probe))
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        nxt = np.maximum(0, ahead - step * (used(ahead) - target)[patterns].sum(1))
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        x, ahead, pace = nxt, nxt + (pace - 1) / faster * (nxt - x), faster
    return x


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best-fit decreasing on a histogram: (sequences, [(length, pieces each), ...]) groups."""
    spaces: list[int] = []  # sorted free spaces that some open sequences have
    groups: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    done = []

    def put(space, n, pattern):
        if space == 0:
            done.append((n, pattern))
            return
        if space not in groups:
            insort(spaces, space)
        groups.setdefault(space, []).append((n, pattern))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                n, pattern = groups[space].pop()
                if not groups[space]:
                    del groups[space], spaces[at]
            else:
                space, n, pattern = capacity, left, []
            each = min(space // length, left)
            filled = min(n, left // each)
            put(space - each * length, filled, [*pattern, (length, each)])
            if n > filled and pattern:
                put(space, n - filled, pattern)
            left -= filled * each
    return done + [group for own in groups.values() for group in own]


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """The packing plan for ``counts[length]`` pieces: one row for each range of ranks of a length.

    Columns: length, first rank, first sequence, pieces per sequence, offset of the first of them.
    """
    lengths = np.flatnonzero(counts)
    patterns = full_patterns(lengths, capacity)
    left, groups = counts.astype(np.int64).copy(), []
    repeats = np.round(fit_repeats(patterns, counts)).astype(np.int64) if len(patterns) else np.zeros(0, np.int64)
    for at in np.argsort(-repeats, kind="stable"):
        if repeats[at] == 0:
            break
        parts, each = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
        n = min(repeats[at], (left[parts] // each).min())
        if n:
            left[parts] -= n * each
            groups.append((int(n), list(zip(parts.tolist(), each.tolist()))))
    groups += best_fit(left, capacity)
    rank, sequence, plan = np.zeros(capacity + 1, np.int64), 0, []
    for n, pattern in groups:
        offset = 0
        for length, each in pattern:
            plan.append((length, rank[length], sequence, each, offset))
            rank[length] += n * each
            offset += length * each
        sequence += n
    plan = np.array(plan, np.int64).reshape(-1, 5)
    return plan[np.lexsort((plan[:, 1], plan[:, 0]))]


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """piece_key, sequence_id and offset of each piece, gapless from offset 0 in every sequence."""
    per_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # capacity rows at most
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts, capacity)
    keys = plan[:, 0] << 44 | plan[:, 1]

    def look_up(batches):
        for batch in batches:
            length, rank = (batch.column(i).to_numpy().astype(np.int64) for i in (1, 2))
            own = plan[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            nth = rank - own[:, 1]
            yield pa.RecordBatch.from_pydict({
                "piece_key": batch.column(0), "sequence_id": own[:, 2] + nth // own[:, 3],
                "offset": own[:, 4] + nth % own[:, 3] * length})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.select("piece_key", "length", "part", "nth").join(bases, ["length", "part"])
    ranked = ranked.select("piece_key", "length", (F.col("base") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(look_up, "piece_key long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> PackedCorpus:
    """Pack documents (doc_id, text) into as few sequences of ``capacity`` ids as the plan finds.

    Only documents longer than a sequence are cut.  Repeated rows are packed as often as they occur;
    an empty table gives no sequences.
    """
    pieces = saved(cut_documents(docs, tokenizer, end_id, capacity), "pieces")
    return PackedCorpus(pieces, place_pieces(pieces, capacity))


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of ``docs`` lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    packed = pack_documents(docs, tokenizer or vocabulary_path(), end_id=1)
    digest = packed.pieces.select("piece_key", "doc_id", "piece", "start", F.col("length").cast("long"),
                                  F.crc32("ids").alias("ids_crc32"))
    return digest.join(packed.places, "piece_key").drop("piece_key")


def packed_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Pack a folder's documents into sequences of 4096 tokens."""
    return packed_pieces(read_corpus(spark, location))
