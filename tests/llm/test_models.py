"""Learned operators on held-out documents, and estimates against exact values."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import language, quality, sampling, suffix_tree, templates
from tests.llm.support import ODD, documents, prose


def test_language_of_unseen_texts(spark):
    rng = random.Random(6)
    model = language.grow_trees({lang: [prose(rng, 80, lang) for _ in range(20)] for lang in ("xx", "yy")})
    assert all(model.predict(prose(rng, 12, lang))[0] == lang for lang in ("xx", "yy") for _ in range(50))
    assert [model.predict(t)[0] for t in (None, "", "12 + 7")] == ["und"] * 3
    nobody = language.train_language_model(documents(spark, []))
    assert nobody.predict("text") == ("und", 0.0)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(7)
    good = [prose(rng, rng.randint(20, 200)) for _ in range(80)]
    bad = [" | ".join(prose(rng, 60).upper().split()) for _ in range(80)]
    described = quality.describe_documents(documents(spark, good + bad + ODD)).where("doc_id < 160")
    labelled = described.withColumn("label", (F.col("doc_id") < 80).cast("int"))
    model = quality.fit_discriminant(labelled.where("doc_id % 2 = 0"))
    rows = quality.score_quality(labelled.where("doc_id % 2 = 1"), model).collect()
    assert sum(r["predicted"] == r["label"] for r in rows) >= 78
    untrained = quality.fit_discriminant(labelled.where("false"))
    assert all(r["score"] == 0.5 for r in quality.score_quality(labelled, untrained).collect())


def test_text_scores(spark):
    rng = random.Random(8)
    texts = [" ".join(["the", w] * 3) for w in ("cat", "dog")] * 20 + [prose(rng, 50) for _ in range(80)] + ODD
    docs = documents(spark, texts).select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out"))
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 5 for w in own)
    total = sum(counts.values())
    rows = suffix_tree.score_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
    held_out = [r for r in rows if r["held_out"] and r["doc_id"] < 120]  # prose
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def answered(asked, counts):
    """(group, bucket, answer) for all messages, and the spread words that are no states."""
    spread, answers, sums = suffix_tree.SpreadWords.of(counts), [], Counter()
    for bucket, messages in asked.items():
        found, own_sums = suffix_tree.add_up_pairs([m[1] for m in messages], [m[2] for m in messages], spread)
        answers += [(at, bucket, answer) for (at, *_), answer in zip(messages, found)]
        for code, gain, covered in own_sums.tolist():
            sums[code, "gain"] += gain
            sums[code, "covered"] += covered
    rows = [(code, sums[code, "gain"], sums[code, "covered"]) for code in {code for code, _ in sums}]
    return answers, spread.plain(np.array(rows, suffix_tree.SUMS))


@pytest.mark.parametrize("spread_above", [30, 10**6])
def test_word_states_equal_plain_counts(monkeypatch, spread_above):
    monkeypatch.setattr(suffix_tree, "SPREAD_ABOVE", spread_above)
    rng = random.Random(12)
    texts = [" ".join(rng.choices(["a", "b", "c", "d", f"rare{i}"], [9, 5, 5, 3, 1], k=rng.randint(0, 30))) for i in range(60)]
    texts += ["x y"] * 3 + [None]
    tokens = [(t or "").encode().split() + [b""] for t in texts]
    learned = [own for i, own in enumerate(tokens) if i % 4]
    counts = Counter(w for own in learned for w in own)
    pairs = Counter(pair for own in learned for pair in zip([b"", *own], own))
    total, n_buckets, asked, groups = sum(counts.values()), 3, {}, []
    for start in range(0, len(texts), 16):
        ids = range(start, min(start + 16, len(texts)))
        group = suffix_tree.WordGroup(pa.table({"doc_id": ids, "held_out": [i % 4 == 0 for i in ids], "text": [texts[i] for i in ids]}), n_buckets)
        seen = np.array([counts[w] for w in group.distinct])
        own = suffix_tree.WordPairs(group, seen, n_buckets)
        for bucket, codes, n in own.asks(group, seen, total):
            asked.setdefault(bucket, []).append((len(groups), codes, n))
        groups.append((group, seen, own, {}))
    answers, plain = answered(asked, counts)
    for at, bucket, answer in answers:
        groups[at][3][bucket] = answer

    def is_state(word):
        weight = 2 * counts[word] ** 0.8
        own = {w: ((pairs[word, w] + weight * p) / (counts[word] + weight), p) for w, p in chances.items()}
        return sum(a * math.log2(a / p) for a, p in own.values()) >= suffix_tree.MIN_DIVERGENCE

    chances = {w: 2 ** (round(8 * math.log2(n / total)) / 8) for w, n in counts.items()}
    states = {w for w, n in counts.items() if n > 1 and is_state(w)}
    assert {b"a", b"x", b""} <= states
    assert len(plain) == sum(n > spread_above and w not in states for w, n in counts.items())
    for group, seen, own, answers in groups:
        found = own.log_chances(seen, np.full(len(group.at), -2.0), answers, plain)
        expected = []
        for before, word in ((b, w) for words in group.words for b, w in zip([b"", *words], words)):
            weight = 2 * counts[before] ** 0.8
            expected.append(math.log10((pairs[before, word] + weight * 0.01) / (counts[before] + weight)) if before in states else -2.0)
        assert np.allclose(found, expected)


@pytest.mark.parametrize("spread_above", [100, 10**6])
def test_frequent_words_are_states_only_if_their_followers_diverge(monkeypatch, spread_above):
    monkeypatch.setattr(suffix_tree, "SPREAD_ABOVE", spread_above)
    words = ["a", "a", "b", "b"] * 500  # after either word both are as frequent as anywhere
    group = suffix_tree.WordGroup(pa.table({"doc_id": [1], "held_out": [False], "text": [" ".join(words)]}), 3)
    counts = Counter(w for own in group.words for w in own)
    seen = np.array([counts[w] for w in group.distinct])
    pairs = suffix_tree.WordPairs(group, seen, 3)
    answers, plain = answered({bucket: [(0, codes, n)] for bucket, codes, n in pairs.asks(group, seen, len(group.at))}, counts)
    found = pairs.log_chances(seen, np.full(len(group.at), -2.0), {bucket: answer for _, bucket, answer in answers}, plain)
    assert (found == -2).all()


def test_states_are_distributions(spark):
    rng = random.Random(9)
    packed = [(bytes([32]).join(bytes(rng.choice([1, 1, 2, 3]) for _ in range(20)) for _ in range(50)),)]
    tree = suffix_tree.grow_tree(spark.createDataFrame(packed, "symbols binary"), 1000)
    assert np.allclose((10**tree.logs).sum(1), 1)


def test_likeness_estimates_weighted_jaccard(spark):
    rng = random.Random(10)
    texts = ODD + [prose(rng, rng.randint(40, 300)) for _ in range(60)]
    rows = sorted(sampling.compare_with_edited(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    errors = []
    for r, text, following in zip(rows, texts, texts[1:] + texts[:1]):
        text, following = text or "", following or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        a, b = (Counter(w for w in re.split("[ \t\n\v\f\r]+", t.lower()) if w) for t in (text, edited))
        exact = (a & b).total() / (a | b).total() if a | b else 1.0
        errors.append(abs(r["near_edited"] - exact))
        assert r["n_chars"] == len(text)
    assert np.mean(errors) < 0.06
    assert rows[3]["fingerprint"] == rows[4]["fingerprint"]
    assert sampling.compare_with_edited(documents(spark, [])).count() == 0
    same_id = spark.createDataFrame([(1, "a b c d"), (1, "e f g h"), (None, None)], "doc_id long, text string")
    rows = sampling.compare_with_edited(same_id).collect()
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in rows) == [(0, 0), (1, 7), (1, 7)]


def test_questions_with_other_values_are_found(spark):
    items = spark.createDataFrame([
        (1, "Anna has 12 apples and gives 5 apples to her friend Tom. How many apples does Anna have now?"),
        (2, "too short"), (3, None)], "item_id long, text string")
    same = "so Maria has 30 apples and gives 7 apples to her friend Paul. How many apples does Maria have now? yes"
    docs = documents(spark, [same, "Anna has apples and gives none of them to anybody at all today."] + ODD)
    found = templates.find_leaks(docs, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(0, 1)] and found[0]["changed"] >= 4
    kept = templates.without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert templates.without_leaks(docs, items.where("false")).count() == docs.count()


def test_questions_held_several_times_are_found():
    question = "{} has {} apples and gives {} apples to her friend {}. How many apples does {} have now?"
    anna, maria, ruth = (question.format(a, n, m, b, a) for a, n, m, b in (
        ("Anna", 12, 5, "Tom"), ("Maria", 30, 7, "Paul"), ("Ruth", 41, 9, "Carl")))
    index = templates.TemplateIndex([(1, anna), (2, maria)])
    for text in (f"{anna} {maria}", f"{maria} {ruth}", f"{ruth} Some words between them. {anna} {maria}"):
        assert sorted(leak.item_id for leak in index.find(text)) == [1, 2]
    mixed = question.format("Ruth", 41, 9, "Carl", "Paula").replace("gives 9 apples", "sees no pears")
    assert index.find(f"{mixed} {mixed}") == []


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    clean = ["\n".join(prose(rng, 40) for _ in range(4)) for _ in range(40)]
    item = prose(rng, 30)
    texts = clean + [clean[0], clean[1] + " changed", clean[2] + "\n" + item] + ODD
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        assert docs.columns == before.columns
        path = f"{tmp_path}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(kept.get(i) == text for i, text in enumerate(clean))
    assert 40 not in kept and 42 not in kept
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in placed.collect()} == set(kept)
