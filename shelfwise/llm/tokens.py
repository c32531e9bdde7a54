"""Fast exact encoding of whole texts with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np

WORD_VOCABULARY = "word_bpe_49k.json"

# Letters whose lower case and composed form don't depend on their neighbours, then ASCII marks.
_LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def vocabulary_path(name: str = WORD_VOCABULARY) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers.

    A vocabulary that never joins characters across white space gives the same ids word by word as
    for the whole text.  Then each distinct word is encoded once and remembered, up to
    ``max_words`` of them; one that also folds case and separates letters from marks needs to see
    only "word" for "Word," and "word.", and looks up plain letters without its search patterns.
    Other vocabularies encode every text whole.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = self._letters = Tokenizer.from_file(path)
        self._max_words = max_words
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {"": b""}
        one, joined = self._pack(["ab", "Été,", " ab \n\tÉté, ab"]), self._pack(["été", ","])
        self.by_word = one[2] == one[0] + one[1] + one[0]
        self.by_part = self.by_word and one[1] == b"".join(joined)
        letters = Tokenizer(self._tokenizer.model)
        letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        sample = ["a", "été", "straße", "ÿ", "unbelievably"]
        if self._pack(sample, letters) == self._pack(sample):
            self._letters = letters

    def _pack(self, texts: list[str], tokenizer=None) -> list[bytes]:
        encoded = [e.ids for e in (tokenizer or self._tokenizer).encode_batch_fast(texts, add_special_tokens=False)]
        packed = np.fromiter(chain.from_iterable(encoded), "<u4").tobytes()
        ends = list(accumulate([4 * len(ids) for ids in encoded], initial=0))
        return [packed[a:b] for a, b in pairwise(ends)]

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of some words; their letters and marks are remembered while there is room."""
        texts = [w.decode("utf-8", "replace") for w in words]
        split = [self.by_part and _LETTERS_AND_MARKS.fullmatch(t) for t in texts]
        pairs = [(m[1].lower(), m[2]) if m else (t, "") for m, t in zip(split, texts)]
        parts = self._parts if len(self._parts) <= self._max_words else {"": b""}
        letters = list({a for m, (a, _) in zip(split, pairs) if m and a not in parts})
        parts.update(zip(letters, self._pack(letters, self._letters)))
        others = list({p for pair in pairs for p in pair if p not in parts})
        parts.update(zip(others, self._pack(others)))
        return {w: parts[a] + parts[b] for w, (a, b) in zip(words, pairs)}

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; null counts as empty."""
        if not text:
            return b""
        if not self.by_word:
            return self._pack([text])[0]
        words, known = text.encode("utf-8", "surrogatepass").split(), self._words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            found = self._learn([w for w in set(words) if w not in known])
        if len(known) + len(found) <= self._max_words:
            known.update(found)
            return b"".join(map(known.__getitem__, words))
        return b"".join([found[w] if w in found else known[w] for w in words])  # the first words known are the frequent ones


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python process and vocabulary, so its words stay known between tasks."""
    return TextEncoder(path)
