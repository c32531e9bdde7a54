"""Repeated passages, repeated lines and near-duplicates against brute force."""

import random

import numpy as np
import pytest

from shelfwise.llm import lines, passages, simhash
from tests.llm.support import ODD, documents, prose


def test_passages_match_brute_force(spark):
    rng, window = random.Random(3), 6
    shared = [prose(rng, 15).split() for _ in range(6)]
    texts = list(ODD)
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 4)):
            piece = rng.choice(shared)
            a = rng.randint(0, 8)
            words += prose(rng, rng.randint(1, 5)).split() + piece[a : a + rng.randint(3, 15)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at : at + window]), i) < i:
                keep[at : at + window] = [False] * window
        expected[i] = (len(words), len(words) - sum(keep), b" ".join(w for w, k in zip(words, keep) if k).decode())
    rows = passages.cut_repeated_passages(documents(spark, texts), window).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == expected
    assert passages.cut_repeated_passages(documents(spark, [])).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 4])
def test_lines_match_brute_force(spark, max_edits):
    rng, per_edit = random.Random(max_edits), 4
    base = ["".join(rng.choice("abé") for _ in range(rng.randint(2, 11 + 3 * max_edits))) for _ in range(15)]

    def changed(line):
        line = list(line)
        for _ in range(rng.randint(0, max_edits + 1)):
            at = rng.randrange(len(line) + 1)
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "ç"])
        return rng.choice(["", " ", "\u3000"]) + "".join(line)

    texts = [None, "", "\n\n"] + ["\n".join(changed(rng.choice(base)) for _ in range(rng.randint(0, 5))) for _ in range(60)]
    places, repeated = {}, set()
    for i, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            if line.strip():
                places.setdefault(line.strip(), (i, at))
    for a in places:
        for b in places:
            if places[b] < places[a] and edits(a, b) <= min(max_edits, min(len(a), len(b)) // per_edit):
                repeated.add(a)
    expected = {i: t and "\n".join(x for at, x in enumerate(t.split("\n")) if not x.strip() or (
        x.strip() not in repeated and places[x.strip()] == (i, at))) for i, t in enumerate(texts)}
    docs = documents(spark, texts)
    cut = lines.drop_repeated_lines(docs, max_edits, per_edit)
    assert cut.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == expected


def test_short_repeated_lines_are_removed(spark):
    cut = lines.drop_repeated_lines(documents(spark, ["Home\n \nNews", "Home\n \nHose"])).collect()
    assert {r["doc_id"]: r["text"] for r in cut} == {0: "Home\n \nNews", 1: " \nHose"}


def test_long_lines_with_a_changed_word_are_removed(spark):
    line = "The committee met on 12 March to discuss the harbour, the bridge and the new road."
    texts = [line, line.replace("12", "27") + "\nother", line.replace("met", "sat") + "\nwords"]
    cut = lines.drop_repeated_lines(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in cut} == {0: line, 1: "other", 2: "words"}


def test_many_near_copies_of_a_line_take_no_pairs(spark):
    rng = random.Random(16)
    line = prose(rng, 20)[:110]
    copies = []
    for _ in range(20000):
        at = rng.randrange(100)
        copies.append(line[:at] + rng.choice("0123456789") + line[at + 1 :])
    cut = lines.without_repeated_lines(documents(spark, copies)).where("removed = 0").collect()
    assert [r["doc"]["doc_id"] for r in cut] == [0]


def test_filter_by_hashes_loses_none(spark):
    hashes = spark.range(4000).selectExpr("id", "xxhash64(id) AS hash")
    kept = {r["id"] for r in lines.maybe_among(hashes, hashes.where("id % 4 = 0")).collect()}
    assert set(range(0, 4000, 4)) <= kept and len(kept) < 1100


def test_rows_with_equal_ids_do_not_touch_each_other(spark):
    rows = [(1, "one\ntwo\nthree"), (1, "four\nfive\nsix"), (1, "four\nfive\nsix"), (None, "one"), (None, "seven\neight"), (2, "nine\none")]
    cut = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in cut) == ["four\nfive\nsix"] * 2 + ["nine", "one", "seven\neight", "two\nthree"]


def test_close_values_share_an_anchor():
    rng = np.random.default_rng(4)
    a = rng.integers(0, 2**63, 300).astype(np.uint64)
    b = a.copy()
    for _ in range(2):
        b ^= np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    found = [simhash.anchors(x) for x in (a, b)]
    assert all(set(found[0][1][found[0][0] == i]) & set(found[1][1][found[1][0] == i]) for i in range(300))


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(40):
        words = prose(rng, 120).split()
        for _ in range(rng.randint(1, 4)):
            texts.append(" ".join(words))
            words[rng.randrange(120)] = "changed"
    prints = np.array([simhash.fingerprint(t, 3) for t in texts], np.uint64)
    group = list(range(len(texts)))
    while True:
        new = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 2)) for p in prints]
        if new == group:
            break
        group = new
    docs = documents(spark, texts)
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))
    kept = simhash.keep_one_of_each(docs.unionByName(docs))  # every row twice
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_near_duplicates_with_equal_ids_are_told_apart(spark):
    rng = random.Random(17)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, b), (1, b), (2, a), (None, c), (None, c), (None, b)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, a), (1, b), (0, c)])
