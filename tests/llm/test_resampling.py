"""Resampling towards a target against the definition in plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from shelfwise.llm import resampling
from tests.llm.support import ODD, documents, prose

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall((text or "").encode().lower())
    return words, words + [b" ".join(pair) for pair in zip(words, words[1:])]


def test_draw_matches_plain_counts(spark):
    rng = random.Random(13)
    line = prose(rng, 9)
    texts = ODD + ["Été, a_b\n\n...\nC3 é\r\nx", line + "\n" + line] + [
        "\n".join([prose(rng, rng.randint(0, 30)), line, prose(rng, 5)]) for _ in range(60)]
    target = [None, line, "a b"] + texts[20:24]
    docs = documents(spark, texts)

    s, t = (Counter(crc32(f) % 10000 for text in own for f in features(text)[1]) for own in (texts, target))
    scores = {}
    for i, text in enumerate(texts):
        words, own = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
                 for b in (crc32(f) % 10000 for f in own)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scores[i] = (len(own), weight, weight + noise, len(words))
    eligible = sorted((i for i in scores if scores[i][3] >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: n for n, i in enumerate(eligible[: 25 * len(eligible) // 100], 1)}

    rows = resampling.rank_for_target(docs, documents(spark, target)).collect()
    assert {r["doc_id"]: tuple(r)[2:] for r in rows} == {i: (*scores[i][:3], ranks.get(i)) for i in scores}
    drawn = resampling.draw_for_target(docs, documents(spark, target))
    assert drawn.columns == docs.columns and {r["doc_id"] for r in drawn.collect()} == set(ranks)


def test_nothing_to_draw(spark):
    nothing = documents(spark, [])
    assert resampling.rank_for_target(nothing, nothing).count() == 0
    rows = resampling.rank_for_target(documents(spark, ODD), nothing).collect()
    assert len(rows) == len(ODD) and [r["doc_id"] for r in rows if r["rank"]] == []
