"""A dataset manifest: a Merkle tree per source, joined under one root, with a proof for every document.

The tree is processed forward in time: nodes are labelled by level and place, and a priority queue
ordered by label hands every node the digests of its children just when its turn comes.  A sweep in
reversed order then hands each child what its proof needs from above.

A source can be larger than any task, so the queue is external: sweeps run over blocks of 3**7
consecutive nodes, and what leaves a block waits in a shuffled table until the block above is due.
Even the largest source is thus many equal blocks, and 10 billion documents take three rounds.
"""

from __future__ import annotations

import hashlib
import heapq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelfwise.llm.corpus import fold, read_corpus, saved
from shelfwise.operators.ranking import rank_rows

ARITY = 3
BLOCK_LEVELS = 7  # a block is 3**7 nodes, which one sweep joins to a single one
RANKS_PER_SLICE = 1 << 20
OWN = "*"  # stands for a node's own digest in a step of its proof
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*fields: Column) -> Column:
    """SHA-256 over fields in order, each with its length in bytes before it, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def _joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_above(size: int, block_levels: int) -> int:
    """Levels over ``size`` nodes of a tree, as far as one block reaches."""
    levels = 0
    while levels < block_levels and ARITY**levels < size:
        levels += 1
    return levels


def sweep_up(digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest that ``digests`` have ``levels`` higher, and (level, place, children) in order of label."""
    queue = [(0, at, at, digest) for at, digest in enumerate(digests)]  # label, then child; sorted, so a heap
    nodes = []
    while queue[0][0] < levels:
        level, place = queue[0][0] + 1, queue[0][1] // ARITY
        children = []
        while queue and queue[0][0] == level - 1 and queue[0][1] // ARITY == place:
            children.append(heapq.heappop(queue)[3])
        nodes.append((level, place, children))
        heapq.heappush(queue, (level, place, place, _joined(children)))
    return queue[0][3], nodes


def sweep_down(nodes: list[tuple[int, int, list[str]]], size: int, top: list[str]) -> list[list[str]]:
    """Each of ``size`` nodes' proof, given that of the node they lead up to: siblings, level by level."""
    waiting = {(nodes[-1][0], 0) if nodes else (0, 0): top}
    for level, place, children in reversed(nodes):
        above = waiting.pop((level, place))
        for k in range(len(children)):
            step = "".join(children[:k]) + OWN + "".join(children[k + 1 :])
            waiting[level - 1, place * ARITY + k] = [step, *above]
    return [waiting[0, at] for at in range(size)]


class Tree(NamedTuple):
    """Nodes of one or more trees (grp), block by block: grp, at (place in its level), size (of it), digest."""

    rounds: list[DataFrame]
    block_levels: int

    @property
    def roots(self) -> DataFrame:
        return self.rounds[-1].select("grp", "digest")


def _by_block(nodes: DataFrame, block_levels: int) -> GroupedData:
    return nodes.groupBy("grp", F.expr(f"at div {ARITY**block_levels}").alias("block"))


def grow(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> Tree:
    """Join the leaves of every tree until one node of each remains; a lone leaf is its tree's root."""

    def up(key, table):
        table = table.sort_by("at")
        size = table.column("size")[0].as_py()
        digest, _ = sweep_up(table.column("digest").to_pylist(), levels_above(size, block_levels))
        return pa.table({"grp": [key[0].as_py()], "at": [key[1].as_py()], "size": [-(-size // ARITY**block_levels)], "digest": [digest]})

    rounds = [leaves]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = _by_block(rounds[-1].select("grp", "at", "size", "digest"), block_levels)
        rounds.append(saved(nodes.applyInArrow(up, "grp string, at long, size long, digest string"), "tree_nodes"))
    return Tree(rounds, block_levels)


def prove(tree: Tree, above: DataFrame) -> DataFrame:
    """The leaves with their ``steps``: per level, the digests of a run of siblings, with ``*`` for the own one.

    ``above`` (grp, steps, roots) says how each root goes on to a common one, and which roots there are
    on the way; every leaf gets the ``roots`` too.
    """

    def down(_, table, above):
        table = table.sort_by("at")
        digests = table.column("digest").to_pylist()
        _, nodes = sweep_up(digests, levels_above(table.column("size")[0].as_py(), block_levels))
        steps = sweep_down(nodes, len(digests), above.column("steps")[0].as_py())
        table = table.append_column("steps", pa.array(steps, strings))
        return table.append_column("roots", pa.array([above.column("roots")[0].as_py()] * len(steps), strings))

    strings, block_levels = pa.list_(pa.string()), tree.block_levels
    if len(tree.rounds) == 1:
        return tree.rounds[0].join(above, "grp")
    proofs = above.withColumn("at", F.lit(0).cast("long"))
    for nodes in reversed(tree.rounds[:-1]):
        schema = StructType([*nodes.schema.fields, *(StructField(c, ArrayType(StringType())) for c in ("steps", "roots"))])
        proofs = _by_block(nodes, block_levels).cogroup(
            proofs.select("grp", "at", "steps", "roots").groupBy("grp", "at")).applyInArrow(down, schema)
    return proofs


def fold_proof(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(steps, digest, lambda own, step: F.sha2(F.replace(step, F.lit(OWN), own), 256))


def numbered_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their place ``at`` and number ``size`` within ``grp``, in order of doc_id, then digest."""
    ranked = rank_rows(leaves, [F.col("grp").asc(), F.col("doc_id").asc_nulls_first(), F.col("digest").asc()])
    ranked = ranked.withColumn("slice", F.expr(f"rank div {RANKS_PER_SLICE}"))
    slices = ranked.groupBy("grp", "slice").agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy("grp")  # a row for every million documents
    slices = slices.select("grp", "slice", F.min("first").over(own).alias("first"), F.sum("n").over(own).alias("size"))
    return ranked.join(slices, ["grp", "slice"]).withColumn("at", F.col("rank") - F.col("first")).drop("rank", "slice", "first")


def dataset_manifest(docs: DataFrame, altered_text: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """doc_id, leaf, subroot (of its source), root and steps of every document, repeated rows included.

    A leaf is the digest of doc_id, source, lang, n_chars and text; other columns don't count.  Sources are
    ordered by their bytes and documents by doc_id, nulls first; rows with equal doc_id by digest.
    ``altered_leaf`` is the digest with ``altered_text`` in place of the text, to test proofs with.
    """
    fields = [F.col(c) for c in LEAF_FIELDS]
    altered = F.lit(None).cast("string") if altered_text is None else record_digest(*fields[:-1], altered_text)
    sources = grow(saved(numbered_leaves(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("grp"), F.col("doc_id").cast("long").alias("doc_id"),
        record_digest(*fields).alias("digest"), altered.alias("altered_leaf"))), "leaves"), block_levels)
    subroots = rank_rows(sources.roots, [F.col("grp").asc()])
    top = grow(saved(subroots.select(
        F.lit("").alias("grp"), (F.col("rank") - 1).alias("at"), F.lit(subroots.count()).cast("long").alias("size"), "digest",
        F.col("grp").alias("source")), "subroots"), block_levels)
    no_steps = F.array().cast("array<string>")
    above = prove(top, top.roots.select("grp", no_steps.alias("steps"), F.array("digest").alias("roots"))).select(
        F.col("source").alias("grp"), "steps", F.concat(F.array("digest"), "roots").alias("roots"))
    return prove(sources, saved(above, "source_proofs")).select(
        "doc_id", F.col("digest").alias("leaf"), "altered_leaf", F.col("roots")[0].alias("subroot"),
        F.col("roots")[1].alias("root"), "steps")


def manifest_check(spark: SparkSession, location: str) -> DataFrame:
    """The manifest of a folder's documents, tested by taking the line breaks out of half of the texts.

    Returns doc_id, leaf, subroot, root, proof_sha256 (of the siblings' digests from leaf to root),
    folded_root (of the altered text by the stored proof) and verified: whether that is the root.
    """
    altered = F.when(fold(F.col("doc_id"), 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = dataset_manifest(read_corpus(spark, location), altered)
    siblings = F.replace(F.array_join("steps", ""), F.lit(OWN), F.lit(""))
    proven = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                           fold_proof(F.col("altered_leaf"), F.col("steps")).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
