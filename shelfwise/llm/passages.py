"""Passages that repeat across documents: keep them in the first document, cut them from the others.

Non-overlapping blocks of every document form the index; a passage that is as long as two blocks
holds at least one whole.  Every rolling block-sized window of all documents probes that index, and
what it hits is extended: each passage-long window around a hit is looked up by its own hash, and
runs of windows that an earlier document has too are the maximal repeats.

Documents lie in groups that fit a task, and hashes in buckets.  A group asks each bucket about its
distinct hashes in one packed row and gets one bit back per hash, so neither a passage that most
documents share nor a document with countless copies makes any row or task large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import read_corpus
from shelfwise.llm.hashing import BASES, mixed, span_hashes

DOCUMENTS_PER_GROUP = 256
ASK_SCHEMA = "bucket long, grp long, hashes binary, extra binary, first_ids binary"
ANSWER_SCHEMA = "grp long, bucket long, step int, bits binary"
_NO_ID = np.iinfo(np.int64).min


class DocumentGroup:
    """The words of some documents in order of doc_id, with hashes of words and of word windows."""

    def __init__(self, table: pa.Table):
        rows = sorted(((_NO_ID if i is None else i, t or "") for i, t in
                       zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist())))
        self.ids = np.array([i for i, _ in rows], np.int64)
        texts = [t.encode("utf-8", "surrogatepass") for _, t in rows]
        self.data = b"\n".join(texts) + b"\n"
        letters = np.frombuffer(self.data, np.uint8)
        inside = (letters != 32) & ((letters < 9) | (letters > 13))
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, "right")
        self.words = span_hashes(letters.astype(np.uint64), self.starts, self.ends, BASES[0])
        first = np.searchsorted(self.doc, np.arange(len(rows) + 1))
        self.bounds = first
        self.place = np.arange(len(self.doc)) - first[self.doc]

    def windows(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words within one document."""
        at = np.arange(max(0, len(self.words) - size + 1))
        return at[self.doc[at] == self.doc[at + size - 1]]

    def window_hashes(self, at: np.ndarray, size: int, base: int) -> np.ndarray:
        return span_hashes(self.words, at, at + size, base)


class Distinct:
    """Distinct hashes in ascending order, and where each came from first and last."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        new = np.diff(hashes[order], prepend=np.uint64(0)) != 0
        new[:1] = True
        starts = np.flatnonzero(new)
        self.values = hashes[order][starts]
        self.first = order[starts]
        self.last = order[np.append(starts[1:], len(order)) - 1] if len(order) else order
        self.index = np.empty(len(order), np.int64)
        self.index[order] = np.cumsum(new) - 1

    def buckets(self, n: int):
        """(bucket, slice) of the distinct hashes; buckets are ranges of hashes."""
        bucket = ((self.values >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
        found, starts = np.unique(bucket, return_index=True)
        return zip(found.tolist(), map(slice, starts.tolist(), [*starts[1:].tolist(), len(bucket)]))


def _bits(answers: pa.Table, step: int, distinct: Distinct, n_buckets: int) -> np.ndarray:
    """The answers of one step, one for each distinct hash."""
    held = {b: bits for b, s, bits in zip(*(answers.column(c).to_pylist() for c in ("bucket", "step", "bits")))
            if s == step}
    out = np.zeros(len(distinct.values), bool)
    for bucket, own in distinct.buckets(n_buckets):
        out[own] = np.unpackbits(np.frombuffer(held[bucket], np.uint8), count=own.stop - own.start)
    return out


def _asked(grp: int, distinct: Distinct, n_buckets: int, columns) -> pa.Table:
    rows = [(bucket, grp, *(c[own].tobytes() for c in columns)) for bucket, own in distinct.buckets(n_buckets)]
    names = ["bucket", "grp", "hashes", "extra", "first_ids"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def _answered(table: pa.Table, step: int, hit: np.ndarray, sizes: list[int]) -> pa.Table:
    bits = [np.packbits(own).tobytes() for own in np.split(hit, np.cumsum(sizes)[:-1])]
    return pa.table({"grp": table.column("grp"), "bucket": table.column("bucket"),
                     "step": pa.array([step] * len(bits), pa.int32()), "bits": pa.array(bits, pa.binary())})


def cut_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove words covered by a ``window``-word sequence that also starts in a smaller doc_id.

    Returns doc_id, n_words, n_removed and text (the kept words joined by single spaces) for every row.
    Words end at ASCII white space.  Null texts have no words, a null doc_id counts as the smallest,
    and rows with equal doc_id never count as each other's source.  All windows are judged on the input.
    """
    block = (window + 1) // 2
    n_groups = max(1, -(-docs.count() // DOCUMENTS_PER_GROUP))
    n_buckets = max(1, n_groups // 4)

    def blocks_of(group):
        at = group.windows(block)
        return at, Distinct(group.window_hashes(at, block, BASES[1]))

    def near_hits(group, answers):
        """Windows that hold a block which another document has, by their hashes."""
        at, blocks = blocks_of(group)
        hit = np.zeros(len(group.words) + 1, np.int64)
        hit[at[_bits(answers, 1, blocks, n_buckets)[blocks.index]] + 1] = 1
        hits = np.cumsum(hit)
        at = group.windows(window)
        at = at[hits[at + window - block + 1] > hits[at]]
        return at, Distinct(group.window_hashes(at, window, BASES[1]))

    def ask_blocks(key, table):
        group = DocumentGroup(table)
        at, blocks = blocks_of(group)
        flags = (group.doc[at[blocks.first]] != group.doc[at[blocks.last]]).astype(np.uint8) << 1
        flags[blocks.index[group.place[at] % block == 0]] |= 1
        return _asked(key[0].as_py(), blocks, n_buckets, [blocks.values.astype(np.uint32), flags, flags[:0]])

    def answer_blocks(table):
        """A block counts if it stands in the index of one document and anywhere in another."""
        parts = [np.frombuffer(x, np.uint32) for x in table.column("hashes").to_pylist()]
        found = Distinct(np.concatenate(parts).astype(np.uint64))
        flags = np.frombuffer(b"".join(table.column("extra").to_pylist()), np.uint8)
        indexed = np.bincount(found.index, flags & 1) > 0
        shared = (found.first != found.last) | (np.bincount(found.index, flags >> 1) > 0)
        return _answered(table, 1, (indexed & shared)[found.index], [len(p) for p in parts])

    def ask_windows(key, table, answers):
        group = DocumentGroup(table)
        at, found = near_hits(group, answers)
        check = group.window_hashes(at, window, BASES[2]).astype(np.uint32)
        ids = group.ids[group.doc[at[found.first]]]
        return _asked(key[0].as_py(), found, n_buckets, [found.values, check[found.first], ids])

    def answer_windows(table):
        """A window repeats if another group has it in a document with a smaller doc_id."""
        parts = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        check = np.frombuffer(b"".join(table.column("extra").to_pylist()), np.uint32).astype(np.uint64)
        ids = np.frombuffer(b"".join(table.column("first_ids").to_pylist()), np.int64)
        found = Distinct(mixed(np.concatenate(parts) ^ check << np.uint64(32)) ^ check)
        least = np.full(len(found.values), np.iinfo(np.int64).max)
        np.minimum.at(least, found.index, ids)
        return _answered(table, 2, least[found.index] < ids, [len(p) for p in parts])

    def cut(key, table, answers):
        group = DocumentGroup(table)
        at, found = near_hits(group, answers)
        ids = group.ids[group.doc[at]]
        repeated = at[_bits(answers, 2, found, n_buckets)[found.index] | (ids > ids[found.first][found.index])]
        change = np.zeros(len(group.words) + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + window, -1)
        keep = np.cumsum(change)[:-1] == 0
        texts = []
        for a, b in zip(group.bounds[:-1].tolist(), group.bounds[1:].tolist()):
            own = np.flatnonzero(keep[a:b]) + a
            texts.append(b" ".join([group.data[s:e] for s, e in zip(group.starts[own].tolist(), group.ends[own].tolist())]))
        n_words = np.diff(group.bounds)
        kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[group.bounds])
        return pa.table({"doc_id": pa.array(group.ids, mask=group.ids == _NO_ID), "n_words": n_words,
                         "n_removed": n_words - kept, "text": pa.array(texts, pa.binary()).cast(pa.string())})

    grouped = docs.select(F.col("doc_id").cast("long"), "text",
                          F.pmod(F.xxhash64("doc_id"), F.lit(n_groups)).alias("grp")).groupBy("grp")
    blocks = grouped.applyInArrow(ask_blocks, ASK_SCHEMA).groupBy("bucket").applyInArrow(answer_blocks, ANSWER_SCHEMA)
    windows = grouped.cogroup(blocks.groupBy("grp")).applyInArrow(ask_windows, ASK_SCHEMA)
    windows = windows.groupBy("bucket").applyInArrow(answer_windows, ANSWER_SCHEMA)
    return grouped.cogroup(blocks.unionByName(windows).groupBy("grp")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of a folder's documents without repeated passages."""
    cut = cut_repeated_passages(read_corpus(spark, location))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
