"""Numbered words against splitting each text."""

import pyarrow as pa
import pytest

from shelfwise.llm.words import numbered_words


@pytest.mark.parametrize("texts", [[], [None], ["", None, "  ", " a\tb\n", "x\x0b\x0cy  a", "\r\n", "é　ü \x1c q\x85r", "a\xa0b a", "b "]])
def test_numbered_words_equal_split_texts(texts):
    words, at, sizes = numbered_words(pa.array(texts, pa.string()))
    assert len(set(words)) == len(words)
    numbers = iter(at.tolist())
    assert [[words[next(numbers)] for _ in range(n)] for n in sizes] == [(t or "").encode().split() for t in texts]
    assert next(numbers, None) is None
