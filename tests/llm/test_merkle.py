"""The dataset manifest against a tree built level by level in plain Python."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import merkle
from tests.llm.support import ODD, prose


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """All levels of a tree from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        start = at - at % 3
        yield from (d for i, d in enumerate(level[start : start + 3], start) if i != at)
        at //= 3


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_manifest_matches_plain_tree(spark, block_levels):
    rng = random.Random(12)
    texts = ODD + [prose(rng, 12).replace(" ", "\n", 1) for _ in range(70)]
    sources = [None, "", "a", "é", "b", *["hot"] * 9]
    rows = [(i, rng.choice(sources), rng.choice([None, "xx"]), rng.choice([None, 3]), t, "clash") for i, t in enumerate(texts)]
    rows += [(5, "hot", "xx", 1, "same id", "clash")] * 2 + [(None, "alone", None, None, None, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, digest string")

    trees, places = {}, {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))):
        trees.setdefault(row[1], []).append(leaf(row[:5]))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: climb(trees[name]) for name in names}
    top = climb([trees[name][-1][0] for name in names])
    expected = []
    for number, name in enumerate(names):
        for at, own in enumerate(trees[name][0]):
            path = [*siblings(trees[name], at), *siblings(top, number)]
            expected.append((own, trees[name][-1][0], top[-1][0], "".join(path)))

    found = merkle.dataset_manifest(docs, F.concat("text", F.lit("!")), block_levels).withColumn(
        "folded", merkle.fold_proof(F.col("leaf"), F.col("steps"))).withColumn(
        "misled", merkle.fold_proof(F.col("altered_leaf"), F.col("steps"))).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], "".join(r["steps"]).replace("*", "")) for r in found) == sorted(expected)
    assert all(r["folded"] == r["root"] for r in found)
    null_texts = {leaf(r[:5]) for r in rows if r[4] is None}
    assert all((r["misled"] == r["root"]) == (r["leaf"] in null_texts) for r in found)


def test_manifest_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.dataset_manifest(docs).count() == 0


def test_job_notices_altered_texts(spark, tmp_path):
    rows = [(i, "ab"[i % 2], "xx", 3, text) for i, text in enumerate([None, "", "a\nb", "a b"] * 10)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    trees = {name: climb([leaf(r) for r in rows if r[1] == name]) for name in "ab"}
    top = climb([trees[name][-1][0] for name in "ab"])
    found = merkle.manifest_check(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        i = r["doc_id"]
        path = [*siblings(trees["ab"[i % 2]], i // 2), *siblings(top, i % 2)]
        altered = rows[i][4] == "a\nb" and zlib.crc32(str(i).encode()) % 2 == 0
        assert (r["leaf"], r["root"], r["proof_sha256"]) == (leaf(rows[i]), top[-1][0], sha(*path))
        assert r["verified"] == (not altered) == (r["folded_root"] == r["root"])
