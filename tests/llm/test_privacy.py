"""Personal data against the plain patterns, and disclosure on a small corpus.  All personal data here is made up."""

import hashlib
import random
import re

from shelfwise.llm import privacy
from tests.llm.support import ODD, documents, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_spans_match_plain_patterns():
    rng = random.Random(14)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "a", "é", "_", "7", "255", "256", "0001", "a.b@c.de", "4111 1111 1111 1111",
              "5500-0000-0000-0004", "+1 (555) 010-9999", "10.0.0.1"]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12)))
        assert privacy.personal_spans(text) == plain_spans(text), text
    for text in ("a" * 300_000, "1" * 300_000, "1.1.1;" * 50_000, "+1" * 100_000, "a@" * 100_000):  # no quadratic search
        assert privacy.personal_spans(text) == []


def test_revealing_terms_are_found_and_replaced(spark):
    rng = random.Random(15)
    texts = [f"{prose(rng, 12)} Zorvex called {prose(rng, 3)} +49 30 5550 12344 again {prose(rng, 9)}" for i in range(9)]
    texts += [f"{prose(rng, 30)} called again" for _ in range(80)] + ODD
    docs = documents(spark, texts)
    rows = {r["doc"]["doc_id"]: r for r in privacy.find_personal_data(docs, ["doc_id"]).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i]["spans"]] == plain_spans(text or "")
        terms = [text[t["start"] : t["end"]] for t in rows[i]["terms"] or []]
        assert ("Zorvex" in terms) == (i < 9) and "called" not in terms
    clean = privacy.sanitise(docs)
    assert clean.columns == docs.columns
    for r in clean.collect():
        own = r["text"]
        assert own == texts[r["doc_id"]] if r["doc_id"] >= 9 else "[phone]" in own and "Zorvex" not in own and "called" in own


def test_copies_are_no_evidence(spark):
    text = "Quillon writes from quillon@example.org about harbours"
    rows = privacy.find_personal_data(documents(spark, [text] * 5 + ["other words"] * 20), ["doc_id"]).collect()
    assert all(r["terms"] is None for r in rows)
    assert privacy.find_personal_data(documents(spark, []), ["doc_id"]).count() == 0


def test_job_lists_spans(spark, tmp_path):
    texts = ["a@b.cd or x@y.zz, 10.0.0.1 and +49 30 555 0123 or 4111 1111 1111 1111", "nobody", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in privacy.personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        listed = ",".join(":".join(map(str, s)) for s in plain_spans(text or ""))
        assert (rows[i]["spans"], rows[i]["base_sha256"]) == (listed, hashlib.sha256(listed.encode()).hexdigest())
    assert [rows[0][f"n_{kind}"] for kind in privacy.KINDS] == [2, 1, 1, 1]
