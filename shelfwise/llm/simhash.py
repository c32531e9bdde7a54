"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing all fingerprints is out of the question, so they meet at anchors: the words of a Hamming
code over 63 of the 64 bits, with the last bit free.  Every 64-bit value has an anchor within one bit.
Two fingerprints at most two bits apart have a value between them within one bit of both, and so an
anchor within two bits of both.  Each fingerprint is sent to its anchors within two bits, 33 at most,
and is compared only with those it meets there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.corpus import read_corpus, saved

SEED = 42
MAX_DISTANCE = 2
_PLACES = np.arange(1, 64)
_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)  # place i of the code is bit i - 1
_CHECKS = np.array([_BIT[:63][_PLACES >> k & 1 == 1].sum() for k in range(6)], np.uint64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; a bit is set if most hashes set it.

    A-Z count as lower case and words end at ASCII white space.  Fewer words than a shingle make one
    shingle together; a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(_BIT[2 * ones > len(hashes)].sum())


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, anchor) for every anchor within two bits of each fingerprint."""
    parity = [np.bitwise_count(prints & check) & 1 for check in _CHECKS]
    fault = sum(p.astype(np.int64) << k for k, p in enumerate(parity))  # 0: its 63 bits are a code word
    top = _BIT[63]
    exact, index = np.flatnonzero(fault == 0), np.flatnonzero(fault)
    nearest = prints[index] ^ _BIT[fault[index] - 1]
    found = [(exact, prints[exact]), (exact, prints[exact] ^ top), (index, nearest), (index, nearest ^ top)]
    for i in _PLACES:  # flipping places i and j mends a fault i ^ j
        j = fault[index] ^ i
        own = j > i
        found.append((index[own], prints[index[own]] ^ _BIT[i - 1] ^ _BIT[j[own] - 1]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links within ``max_distance`` bits that connect what such links connect, without cycles."""
    left, links = np.arange(len(prints)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_distance
            links += [(at, other) for other in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def fingerprint_documents(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_hash and print (the fingerprint's 64 bits as a signed integer) of every document."""

    def prints(batches):
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0), "text_hash": batch.column(1), "print": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        prints, "doc_id long, text_hash long, print long")


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) joining all distinct fingerprints that chains of close pairs connect.

    Of the pairs at one anchor only a spanning set is returned.  At most 2081 values lie within two
    bits of an anchor, so no anchor's list outgrows a task, whatever the corpus.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"anchors cover distances up to {MAX_DISTANCE} bits")

    def spread(batches):
        for batch in batches:
            own = batch.column(0).to_numpy()
            index, anchor = anchors(own.view(np.uint64))
            yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64), "print": own[index]})

    def compare(batches):
        for batch in batches:
            pairs = [(own[a], own[b]) for own in (np.array(p.as_py(), np.int64) for p in batch.column(0))
                     for a, b in spanning_links(own.view(np.uint64), max_distance)]
            pairs = np.array(pairs, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    met = prints.select("print").distinct().mapInArrow(spread, "anchor long, print long")
    met = met.groupBy("anchor").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return met.select("prints").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, print and component_id: the smallest doc_id that chains of close documents reach.

    Equal fingerprints always belong together, also those of empty texts.  Null doc_ids are never the
    smallest; a component that has no other keeps null.
    """
    prints = saved(fingerprint_documents(docs, shingle), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    first = _with_component(first, prints, max_distance)
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = first.join(smallest, "component").select("print", "component_id")
    return prints.join(labels, "print").select("doc_id", "print", "component_id")


def _with_component(by_print: DataFrame, prints: DataFrame, max_distance: int) -> DataFrame:
    """``by_print`` (a row per fingerprint) with the smallest fingerprint of each one's component."""
    component = connected_components(near_links(prints, max_distance)).withColumnRenamed("node", "print")
    return by_print.join(component, "print", "left").withColumn("component", F.coalesce("component", "print"))


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id, with all its columns.

    Null doc_ids come last, and texts with equal doc_id go by their hash.  Of rows that repeat both, one stays.
    """
    prints = saved(fingerprint_documents(docs, shingle), "fingerprints")
    own = prints.groupBy("print", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "copies")
    first = _with_component(own.groupBy("print").agg(F.min(row).alias("first")), prints, max_distance)
    kept = saved(first.groupBy("component").agg(F.min("first").alias("k")).select(
        F.col("k.doc_id").alias("kept_id"), F.col("k.text_hash").alias("kept_hash"), F.col("k.copies").alias("copies")), "kept_documents")
    same = F.expr("doc_id <=> kept_id") & (F.xxhash64("text") == F.col("kept_hash"))
    once = docs.join(kept.where("copies = 1"), same, "left_semi")
    repeated = kept.where("copies > 1")
    if not repeated.isEmpty():
        once = once.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    return once.select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of a folder's documents."""
    groups = near_duplicates(read_corpus(spark, location))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
