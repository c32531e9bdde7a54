"""Token archive and packing: exact round trips through their stored form."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import packing, wavelet
from shelfwise.llm.tokens import TextEncoder, encoder, vocabulary_path
from tests.llm.support import ODD, documents, prose


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + [prose(rng, rng.randint(1, 400), rng.choice(["xx", "yy"])) for _ in range(60)]


def ids_of(text, end):
    own = Tokenizer.from_file(vocabulary_path()).encode(text or "", add_special_tokens=False).ids
    return np.array(own + [end], "<u4")


@pytest.mark.parametrize("text", ["Don't WE'LL’s", "Σας ΑΣ İ", "x́ ́y", "日本語　テスト", "a\x1cb\x85c", "<|endoftext|>"])
def test_words_encode_like_whole_texts(text):
    whole = Tokenizer.from_file(vocabulary_path()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(vocabulary_path()).encode(text), "<u4").tolist() == whole


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(2).integers(0, 90, 3000)
    matrix = wavelet.WaveletMatrix.build(ids)
    stored = wavelet.WaveletMatrix(len(ids), matrix.planes(), matrix.zeros)
    assert (stored.decode() == ids).all()
    assert [stored.access(i) for i in range(0, 3000, 101)] == ids[::101].tolist()
    for token in (0, 5, 89, 127, 4000):
        places = np.flatnonzero(ids == token)
        assert stored.rank(token) == len(places) and stored.rank(token, 1234) == (places < 1234).sum()
        if len(places):
            assert stored.select(token, len(places) // 2) == places[len(places) // 2]


def test_archive_returns_every_document(spark, texts):
    path = tempfile.mkdtemp(prefix="archive-") + "/shards"
    wavelet.write_token_archive(documents(spark, texts), path, vocabulary_path(), end_id=2, shard_tokens=2000)
    rows = {r["doc_id"]: r for r in wavelet.read_token_archive(spark, path).collect()}
    assert all(rows[i]["ids"] == ids_of(t, 2).tobytes() for i, t in enumerate(texts)) and len(rows) == len(texts)
    assert wavelet.find_token(spark, path, 2).agg(F.sum("occurrences")).first()[0] >= len(texts)
    empty = tempfile.mkdtemp(prefix="archive-") + "/shards"
    wavelet.write_token_archive(documents(spark, []), empty, vocabulary_path(), end_id=2)
    assert wavelet.read_token_archive(spark, empty).count() == 0


def test_packed_sequences_hold_every_piece_without_gaps(spark, texts):
    capacity = 512
    packed = packing.pack_documents(documents(spark, texts), vocabulary_path(), end_id=1, capacity=capacity)
    rows = packed.pieces.join(packed.places, "piece_key").orderBy("sequence_id", "offset").collect()
    at, total = {}, 0
    for r in rows:
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
        total += r["length"]
    assert max(at.values()) <= capacity
    joined = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == r["piece"] * capacity
        joined[r["doc_id"]] = joined.get(r["doc_id"], b"") + r["ids"]
    assert joined == {i: ids_of(t, 1).tobytes() for i, t in enumerate(texts)}
    assert sum(len(r["ids"]) for r in packed.sequences().collect()) == 4 * total
    assert packing.packed_pieces(documents(spark, [])).count() == 0


def fewest_sequences(lengths, capacity):
    """By trying every way to put the pieces, longest first, into open or new sequences."""
    best = len(lengths)

    def place(at, room):
        nonlocal best
        if len(room) >= best:
            return
        if at == len(lengths):
            best = len(room)
            return
        for i in {r: i for i, r in enumerate(room) if r >= lengths[at]}.values():
            place(at + 1, room[:i] + [room[i] - lengths[at]] + room[i + 1 :])
        place(at + 1, [*room, capacity - lengths[at]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(4))
def test_packing_wastes_no_sequence(spark, seed):
    rng, capacity = random.Random(seed), 40
    texts = [" ".join(["the"] * rng.randint(3, 30)) for _ in range(11)]  # one token a word
    placed = packing.pack_documents(documents(spark, texts), vocabulary_path(), end_id=1, capacity=capacity)
    found = placed.places.select("sequence_id").distinct().count()
    assert found == fewest_sequences([len(t.split()) + 1 for t in texts], capacity)


def test_words_beyond_the_limit_encode_alike():
    texts = ["Some words, known. Others aren't known!", "Others follow: some known, some new."]
    small, large = TextEncoder(vocabulary_path(), max_words=3), encoder(vocabulary_path())
    assert [small.encode(t) for t in texts * 2] == [large.encode(t) for t in texts * 2]
