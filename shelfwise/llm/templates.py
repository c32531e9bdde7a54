"""Benchmark questions in training text, also with other numbers, names and units.

Words are reduced to a template: numbers, names in mid-sentence and units after numbers become typed
placeholders, the rest lower case without marks.  Windows of template words are joined by hash between
benchmark items and documents.  Where enough of an item's windows occur, its slots are compared: a
re-parameterised question replaces each value by one other value everywhere, a chance match doesn't.
A document can hold a question several times with different values, so each occurrence is also
compared on its own.
"""

from __future__ import annotations

import re
import struct
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import read_corpus
from shelfwise.llm.hashing import BASES, span_hashes

WINDOW = 5  # words
MIN_SHARE = 0.8  # of an item's windows, and of its slots that are replaced consistently
ITEMS_PER_PASS = 20_000  # bounds what is sent to every executor; more items take more passes

# Units that count as such after a number.
UNITS = frozenset("""mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs ms d day days week weeks
month months year years hour hours minute minutes second seconds kb mb gb tb hz khz mhz ghz w kw kwh v a j kj cal
kcal n pa bar k c f % ° $ € £ usd eur gbp dollars euros pounds cents meters metres miles feet inches litres liters
grams kilograms kilometers kilometres percent degrees mph kmh km/h m/s""".split())

_PLAIN, _TITLE, _NUMBER, _UNIT, _ENDS = 0, 1, 2, 4, 8
_TOKEN = np.dtype([("hash", "<u8"), ("kind", "u1")])
_PACKED = struct.Struct("<QB")
_PLACEHOLDER = {_NUMBER: np.uint64(1), _TITLE: np.uint64(2), _UNIT: np.uint64(3)}
_DIGIT, _END = re.compile(r"\d"), re.compile("[.!?:]")
_CORE = re.compile(r"[^\W_](?:.*[^\W_])?|[%°$€£]", re.DOTALL)


class Words:
    """Template words of texts; what a word can be is worked out once and remembered."""

    def __init__(self, max_words: int = 500_000):
        self._known: dict[bytes, bytes] = {}
        self._max_words = max_words

    @staticmethod
    def value(word: bytes) -> str:
        """A word in lower case without the marks around it."""
        core = _CORE.search(word.decode("utf-8", "replace"))
        return core[0].lower() if core else ""

    def _learn(self, words: list[bytes]) -> None:
        for word in words:
            text = word.decode("utf-8", "replace")
            core = _CORE.search(text)
            if not core:  # marks alone are no word, but may end a sentence
                self._known[word] = _PACKED.pack(0, _ENDS if text[-1] in ".!?:" else _PLAIN)
                continue
            value = core[0].lower()
            kind = _NUMBER if _DIGIT.search(value) else _UNIT if value in UNITS else _PLAIN
            if kind == _PLAIN and core[0][0].isupper() and not core[0][1:].isupper():
                kind = _TITLE
            if _END.search(text, core.end()):
                kind |= _ENDS
            self._known[word] = _PACKED.pack(xxhash.xxh64_intdigest(value) | 4, kind)

    def template(self, text: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Raw words, positions of those that count, and their template hashes."""
        words = text.encode("utf-8", "replace").split()
        missing = [w for w in set(words) if w not in self._known]
        if missing:
            if len(self._known) + len(missing) > self._max_words:
                self._known.clear()
                missing = list(set(words))
            self._learn(missing)
        tokens = np.frombuffer(b"".join(map(self._known.__getitem__, words)), _TOKEN)
        kind, code = tokens["kind"], tokens["hash"].copy()
        starts = np.concatenate([[True], (kind[:-1] & _ENDS) > 0])[: len(kind)]
        number = (kind & _NUMBER) > 0
        code[number] = _PLACEHOLDER[_NUMBER]
        code[((kind & _TITLE) > 0) & ~starts] = _PLACEHOLDER[_TITLE]
        code[((kind & _UNIT) > 0) & np.concatenate([[False], number[:-1]])[: len(kind)]] = _PLACEHOLDER[_UNIT]
        at = np.flatnonzero(code)
        return words, at, code[at]


def template_windows(codes: np.ndarray) -> np.ndarray:
    """Hashes of all windows of template words; 0 for windows of placeholders alone."""
    at = np.arange(max(0, len(codes) - WINDOW + 1))
    words = np.concatenate([[0], np.cumsum(codes > 3)])
    return np.where(words[at + WINDOW] > words[at], span_hashes(codes, at, at + WINDOW, BASES[1]), np.uint64(0))


class Leak(NamedTuple):
    item_id: int
    share: float  # of the item's template windows
    changed: int  # distinct slot values that the document replaces


class TemplateIndex:
    """Template windows of benchmark items, found in documents."""

    def __init__(self, items: list[tuple[int, str]]):
        self._words = Words()
        self.items = [(item_id, *self._words.template(text or "")) for item_id, text in items]
        hashes = [template_windows(codes) for *_, codes in self.items]
        self.sizes = [len(np.unique(h[h > 0])) for h in hashes]
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes] or [np.zeros(0, int)])
        every = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        order = order[every[order] > 0]
        self.hashes, self.owner, self.place = every[order], owner[order], place[order]
        self.screen = np.zeros(1 << 20, bool)  # rules most windows out with one look
        self.screen[self.hashes & np.uint64((1 << 20) - 1)] = True

    def find(self, text: str | None) -> list[Leak]:
        """Items that the text holds, by share of template windows and consistent slots."""
        words, at, codes = self._words.template(text or "")
        windows = template_windows(codes)
        maybe = np.flatnonzero(self.screen[windows & np.uint64((1 << 20) - 1)])
        low, high = (np.searchsorted(self.hashes, windows[maybe], side) for side in ("left", "right"))
        met = defaultdict(list)
        for i, a, b in zip(maybe[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            for k in range(a, b):
                met[int(self.owner[k])].append((i, int(self.place[k]), int(self.hashes[k])))
        leaks = []
        for item, hits in met.items():
            for own in self._occurrences(item, hits):
                share = len({h for *_, h in own}) / self.sizes[item]
                if share >= MIN_SHARE:
                    consistent, changed = self._slots(item, own, words, at, codes)
                    if consistent >= MIN_SHARE:
                        leaks.append(Leak(self.items[item][0], share, changed))
                        break
        return leaks

    def _occurrences(self, item, hits):
        """All hits, as an item may be spread over the text; then those around each place where it may start."""
        yield hits
        needed = MIN_SHARE * self.sizes[item]
        if len({h for *_, h in hits}) < needed:
            return
        slack = len(self.items[item][3]) // 2  # words put in or left out; the next occurrence is further off
        offsets = np.array([i - j for i, j, _ in hits])
        order = np.argsort(offsets, kind="stable")
        starts, n = np.unique(offsets, return_counts=True)
        low = np.searchsorted(offsets[order], starts - slack)
        high = np.searchsorted(offsets[order], starts + slack, "right")
        for k in np.argsort(-n, kind="stable"):
            if high[k] - low[k] >= needed:
                near = order[low[k] : high[k]]
                far_first = near[np.argsort(-np.abs(offsets[near] - starts[k]), kind="stable")]
                yield list({hits[h][0]: hits[h] for h in far_first}.values())  # the nearest for each window

    def _slots(self, item, hits, words, at, codes) -> tuple[float, int]:
        """Share of slots whose value is replaced as elsewhere in the item, and values replaced."""
        _, own_words, own_at, own_codes = self.items[item]
        found = {(j + k, i + k) for i, j, _ in hits for k in range(WINDOW) if own_codes[j + k] <= 3}
        pairs = [(int(own_codes[j]), Words.value(own_words[own_at[j]]), Words.value(words[at[i]])) for j, i in sorted(found)]
        if not pairs:
            return 1.0, 0
        by_value = defaultdict(Counter)
        for kind, value, other in pairs:
            by_value[kind, value][other] += 1
        usual = {key: own.most_common(1)[0] for key, own in by_value.items()}
        return sum(n for _, n in usual.values()) / len(pairs), sum(key[1] != other for key, (other, _) in usual.items())


def template_indexes(benchmark: DataFrame):
    """Indexes over all items of ``benchmark`` (item_id, text), some at a time."""
    part = []
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        part.append((row["item_id"], row["text"]))
        if len(part) == ITEMS_PER_PASS:
            yield TemplateIndex(part)
            part = []
    if part:
        yield TemplateIndex(part)


def leaks_in(spark: SparkSession, index: TemplateIndex, text: Column) -> Column:
    """array<struct(item_id, share, changed)> of the benchmark items in a text."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item_id: long, share: double, changed: int>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[leak._asdict() for leak in shared.value.find(t)] for t in texts], dtype=object)

    return found(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, share, changed for every document and benchmark item that it holds.

    Null texts hold nothing.  Items with fewer than five words, or with placeholders only, can't be told
    from chance and are never found.  A repeated item or document is reported each time.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double, changed int")
    for index in template_indexes(benchmark):
        own = docs.select(F.col("doc_id").cast("long"), leaks_in(docs.sparkSession, index, docs["text"]).alias("leaks"))
        found = found.unionByName(own.select("doc_id", F.inline("leaks")))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in template_indexes(benchmark):
        docs = docs.where(F.size(leaks_in(docs.sparkSession, index, docs["text"])) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items found in a folder's documents."""
    return find_leaks(read_corpus(spark, location), read_corpus(spark, location, "benchmark"))
