"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to three bytes holds what followed each context in
labelled text.  A byte unseen in a context costs that context's escape probability and is looked up in
the next shorter one.  The trees are frozen after training, so the cost of every byte in every context
is a table entry, and a text's exact code length in a language is a sum of table entries.  The language
that codes the text shortest is the prediction.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.corpus import fold, read_corpus

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1500  # labelled documents that a language's tree is grown from
SLICES = 64
MIN_CONTEXT = 8  # occurrences that a three-byte context needs to be kept
_LETTER = re.compile(r"[^\W\d_]")
_BLANK = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _folded(text: str) -> np.ndarray:
    """Bytes of a text in lower case, with a space for everything that isn't part of a letter."""
    return np.frombuffer(b"   " + text.lower().encode("utf-8", "replace").translate(_BLANK) + b" ", np.uint8)


class LanguageModel(NamedTuple):
    languages: list[str]
    symbol: np.ndarray  # byte -> symbol, 0 for bytes never seen
    state: np.ndarray  # three symbols -> longest context kept
    cost: np.ndarray  # [context and next symbol, language] -> nats

    def code_lengths(self, text: str) -> np.ndarray:
        """Nats that each language needs for the text."""
        size = int(round(len(self.state) ** (1 / 3)))
        total = np.zeros(len(self.languages))
        symbols = self.symbol[_folded(text)]
        for at in range(0, len(symbols) - 3, 1 << 20):
            own = symbols[at : at + (1 << 20) + 3]
            context = (own[:-3] * size + own[1:-2]) * size + own[2:-1]
            total += self.cost[self.state[context] * size + own[3:]].sum(0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code and its posterior probability under equal priors."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp(lengths[best] - lengths).sum())


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of next symbols per context: counts, or escape to the shorter context's."""
    total = counts.sum(-1, keepdims=True)
    kinds = (counts > 0).sum(-1, keepdims=True)
    escape = np.where(total > 0, kinds / np.maximum(1, total + kinds), 1.0)
    return np.where(counts > 0, counts / np.maximum(1, total + kinds), escape * shorter)


def grow_trees(texts: dict[str, list[str]]) -> LanguageModel:
    """Context trees of each language from its labelled texts."""
    languages = sorted(texts)
    folded = {lang: [_folded(t) for t in texts[lang]] for lang in languages}
    used = np.zeros(256, bool)
    for own in folded.values():
        for text in own:
            used[text] = True
    symbol = np.where(used, np.cumsum(used), 0).astype(np.int64)
    size = int(used.sum()) + 1
    grams = []
    for lang in languages:
        codes = [((s[:-3] * size + s[1:-2]) * size + s[2:-1]) * size + s[3:] for s in (symbol[t] for t in folded[lang])]
        grams.append(np.unique(np.concatenate(codes or [np.zeros(0, np.int64)]), return_counts=True))
    seen = np.zeros(size**3, np.int64)
    for codes, counts in grams:
        np.add.at(seen, codes // size, counts)
    kept = np.flatnonzero(seen >= MIN_CONTEXT)
    state = np.arange(size**3) % size**2
    state[kept] = size**2 + np.arange(len(kept))
    cost = np.empty(((size**2 + len(kept)) * size, len(languages)), np.float32)
    for at, (codes, counts) in enumerate(grams):
        def following(length, codes=codes, counts=counts):
            return np.bincount(codes % size ** (length + 1), counts, size ** (length + 1)).reshape(-1, size)

        zero = _blend(following(0), np.full((1, size), 1 / size))
        one = _blend(following(1), np.broadcast_to(zero, (size, size)))
        two = _blend(following(2), np.tile(one, (size, 1)))
        own = np.zeros((len(kept), size))
        rows = state[codes // size] - size**2
        np.add.at(own, (rows[rows >= 0], codes[rows >= 0] % size), counts[rows >= 0])
        three = _blend(own, two[kept % size**2])
        cost[:, at] = -np.log(np.concatenate([two, three])).ravel()
    return LanguageModel(languages, symbol, state, cost)


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model from labelled documents (doc_id, text, lang); rows with null text or lang teach nothing.

    Each language's tree grows from about ``per_language`` documents at most.  A hash of doc_id deals
    them to slices and picks as many from each, so no task has to order a whole language.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    own = rows.select("doc_id", "lang").withColumn("order", F.xxhash64("doc_id")).withColumn("slice", F.pmod("order", F.lit(SLICES)))
    nth = F.row_number().over(Window.partitionBy("lang", "slice").orderBy("order", "doc_id"))
    chosen = own.withColumn("nth", nth).where(F.col("nth") <= -(-per_language // SLICES)).select("doc_id", "lang")
    texts: dict[str, list[str]] = {}
    for row in rows.join(chosen.distinct(), ["doc_id", "lang"], "left_semi").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return grow_trees({lang: sorted(own) for lang, own in texts.items()})


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """struct(lang, score): the predicted language, ``und`` for texts without a letter, and 0 to 1."""
    shared = spark.sparkContext.broadcast(tuple(model))  # bounded by the alphabet and the sample

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        own = LanguageModel(*shared.value)
        return pd.DataFrame([own.predict(t) for t in texts], columns=["lang", "score"])

    return predicted(text)


def in_known_language(docs: DataFrame, folds: int = 4, held_out: int = 2, min_score: float = 0.5) -> DataFrame:
    """Documents whose text is in one of the languages that ``lang`` names, with all their columns.

    Learns from the folds other than ``held_out``.  Rejects null texts, texts without a letter and
    texts that no single language explains with probability ``min_score``.
    """
    model = train_language_model(docs.where(fold(F.col("doc_id"), folds) != held_out))
    found = language_of(docs.sparkSession, model, docs["text"])
    return docs.where(found["score"] >= min_score)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of a folder's documents; every fourth teaches nothing."""
    docs = read_corpus(spark, location)
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
