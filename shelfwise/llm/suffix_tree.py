"""Text probability under a probabilistic suffix tree, beside a plain word-frequency baseline.

A word's probability depends on the longest state that is a suffix of what came before it.  The longest
states are real words: each one that occurs twice or more is kept if what follows it diverges from the
words' overall frequencies, so their number grows with the corpus.  Shorter ones are of word classes: each
frequent word is a class, and all others share one.  Contexts of up to four classes are grown level by
level, and stay if they are frequent and diverge from their suffix.  Each distribution is smoothed with the
next shorter one, and within the shared class words go by their frequency, with a part for words never seen.

Counts come from all training documents.  Documents lie in groups, and words and pairs of words in buckets:
a group sends each bucket what it has once and gets the counts back, so no task or executor holds the whole
vocabulary.  The followers of very frequent words are spread over several buckets, whose sums are added up
to decide whether the word is a state.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import fold, read_corpus, saved
from shelfwise.llm.hashing import mixed
from shelfwise.llm.words import numbered_words

DOCUMENTS_PER_GROUP = 256
MAX_CONTEXT = 4  # symbols
MIN_CONTEXT_SHARE = 1e-3  # of all symbols that follow a context, so each length has 1000 contexts at most
MIN_WORD_SHARE = 0.004  # of all tokens, so symbols fit a byte
MIN_DIVERGENCE = 0.005  # bits
SPREAD_ABOVE = 1 << 18  # occurrences of a word for each bucket that its followers go to
FOLLOWER_BITS = 28  # of a pair's code; the others tell the first word
OTHER, EDGE = 1, 32  # symbols of all other words and of a text's start and end
_COUNTS_SCHEMA = "bucket long, grp long, words binary, counts binary"


class Sequence:
    """The symbols of some texts, each with its context: the symbols before it back to the text's start."""

    def __init__(self, texts: bytes):
        self._symbols = np.frombuffer(bytes([EDGE]) + texts + bytes([EDGE]), np.uint8).astype(np.int64)
        edges = self._symbols == EDGE
        last = np.maximum.accumulate(np.where(edges, np.arange(len(edges)), 0))[:-1]
        self.next = self._symbols[1:]
        self.depth = np.arange(1, len(edges)) - last

    def contexts(self):
        """Codes of the contexts of length 0, 1, ... of every symbol; only right up to its depth."""
        code = np.zeros(len(self.next), np.int64)
        for length in range(MAX_CONTEXT + 1):
            yield code
            before = np.concatenate([np.ones(length, np.int64), self._symbols[: len(code) - length]])[: len(code)]
            code = code | before << 8 * length


def _positions(sorted_codes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where codes stand in a sorted array, and whether they do."""
    at = np.minimum(np.searchsorted(sorted_codes, codes), max(0, len(sorted_codes) - 1))
    return at, (sorted_codes[at] == codes if len(sorted_codes) else np.zeros(len(codes), bool))


class SuffixTree(NamedTuple):
    contexts: list[np.ndarray]  # sorted codes of the states of each length
    first_row: list[int]  # of each length in logs
    logs: np.ndarray  # [state, next symbol] -> log10 probability

    def symbol_scores(self, texts: bytes) -> np.ndarray:
        """log10 probability of each symbol of some texts, separated by ``EDGE``, and of their ends."""
        symbols = Sequence(texts)
        row = np.zeros(len(symbols.next), np.int64)
        for length, codes in enumerate(symbols.contexts()):
            at, found = _positions(self.contexts[length], codes)
            found &= symbols.depth >= length
            row[found] = self.first_row[length] + at[found]
        return self.logs[row, symbols.next]


def _count_following(texts: DataFrame, length: int, parents: np.ndarray) -> DataFrame:
    """context, total and following (symbol, n) for contexts of one length whose suffix is in ``parents``."""

    def counted(batches):
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                symbols = Sequence(packed)
                codes = list(symbols.contexts())
                kept = symbols.depth >= length
                if length:
                    kept &= _positions(parents, codes[length - 1])[1]
                keys, n = np.unique(codes[length][kept] << 8 | symbols.next[kept], return_counts=True)
                yield pa.RecordBatch.from_pydict({"context": keys >> 8, "symbol": keys & 255, "n": n})

    rows = texts.mapInArrow(counted, "context long, symbol long, n long")
    rows = rows.groupBy("context", "symbol").agg(F.sum("n").alias("n"))
    return rows.groupBy("context").agg(F.sum("n").alias("total"), F.collect_list(F.struct("symbol", "n")).alias("following"))


def grow_tree(texts: DataFrame, n_tokens: int) -> SuffixTree:
    """The tree for packed symbol strings (one binary column, texts separated by ``EDGE``)."""
    flat = np.full(256, 1 / 256)
    parents, smooth = np.zeros(0, np.int64), {}
    contexts, first_row, logs = [], [], []
    for length in range(MAX_CONTEXT + 1):
        frequent = F.col("total") >= (max(1.0, MIN_CONTEXT_SHARE * n_tokens) if length else 0)
        rows = sorted(_count_following(texts, length, parents).where(frequent).collect())
        own, states = {}, []
        for row in rows:
            shorter = smooth[row["context"] & ((1 << 8 * (length - 1)) - 1)] if length else flat
            counts = np.zeros(256)
            for symbol, n in row["following"]:
                counts[symbol] = n
            kinds = len(row["following"])
            chances = own[row["context"]] = (counts + kinds * shorter) / (row["total"] + kinds)
            if not length or (chances * np.log2(chances / shorter)).sum() >= MIN_DIVERGENCE:
                states.append(row["context"])
        if not length and not rows:  # nothing to learn from
            own, states = {0: flat}, [0]
        first_row.append(sum(map(len, contexts)))
        contexts.append(np.array(states, np.int64))
        logs += [np.log10(own[c]) for c in states]
        parents, smooth = np.array(sorted(own), np.int64), own
    return SuffixTree(contexts, first_row, np.stack(logs))


def smoothing(occurrences: np.ndarray) -> np.ndarray:
    """Weight of the shorter context beside a word's own followers, which grow in kind with its occurrences."""
    return 2 * np.maximum(occurrences, 1) ** 0.8


class WordGroup:
    """Documents of a group in a fixed order, and their distinct words by bucket."""

    def __init__(self, table: pa.Table, n_buckets: int):
        table = table.select(["doc_id", "held_out", "text"]).combine_chunks()
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"))
        self.rows = table.select(["doc_id", "held_out"])
        texts = pa.concat_arrays(table.column("text").chunks or [pa.array([], pa.string())])
        words, at, sizes = numbered_words(pc.ascii_lower(texts))
        self.distinct, self.end = [*words, b""], len(words)
        self.at = np.insert(at, np.cumsum(sizes), self.end)
        self.text = np.repeat(np.arange(len(sizes)), sizes + 1)
        self.learned = ~table.column("held_out").to_numpy().astype(bool)[self.text]
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.distinct), np.uint64, len(self.distinct))
        self.buckets = _places(self.hashes % np.uint64(n_buckets), n_buckets)

    @property
    def words(self) -> list[list[bytes]]:
        """The words of each text, with its end."""
        starts = np.flatnonzero(np.diff(self.text, prepend=-1))[1:]
        return [[self.distinct[at] for at in own.tolist()] for own in np.split(self.at, starts)]

    def total_counts(self, answers: dict[int, bytes]) -> np.ndarray:
        """The training count of each distinct word, from the buckets' answers."""
        seen = np.zeros(len(self.distinct), np.int64)
        for bucket, own in self.buckets.items():
            seen[own] = np.frombuffer(answers[bucket], np.int64)
        return seen


class WordPairs:
    """Which word follows which in a group, each pair once, by bucket.

    A text's first word follows the end of another.  Words seen once or never are no context.
    """

    def __init__(self, group: WordGroup, seen: np.ndarray, n_buckets: int):
        self.before = np.concatenate([[group.end], group.at[:-1]])
        self.asked = np.flatnonzero(seen[self.before] > 1)
        pairs, self.which = np.unique(self.before[self.asked] * len(seen) + group.at[self.asked], return_inverse=True)
        self.first, self.then = pairs // len(seen), pairs % len(seen)
        follower = mixed(group.hashes[self.then])
        context = mixed(group.hashes[self.first])
        bits = np.uint64(FOLLOWER_BITS)
        self.codes = context >> bits << bits | follower >> np.uint64(64 - FOLLOWER_BITS)
        spread = np.flatnonzero(seen[self.first] > SPREAD_ABOVE)
        part = follower[spread] % (seen[self.first[spread]] // SPREAD_ABOVE + 1).astype(np.uint64)
        context[spread] = mixed(context[spread] + part)
        self.buckets = _places(context % np.uint64(n_buckets), n_buckets)

    def asks(self, group: WordGroup, seen: np.ndarray, n_tokens: int):
        """For each bucket the pairs' codes, with how rare the follower is, and their counts in this group."""
        n = np.bincount(self.which, group.learned[self.asked], len(self.codes)).astype(np.uint32)
        rare = np.clip(np.round(-8 * np.log2(np.maximum(seen[self.then], 1) / max(1, n_tokens))), 1, 255)
        rare = rare.astype(np.uint8)
        for bucket, own in self.buckets.items():
            yield bucket, _planes(self.codes[own]) + rare[own].tobytes(), _planes(n[own])

    def log_chances(self, seen: np.ndarray, shorter: np.ndarray, answers: dict[int, bytes], plain: np.ndarray) -> np.ndarray:
        """log10 probability of every word, from that by the shorter contexts and the buckets' answers.

        ``plain`` are the codes of spread words that are no states.
        """
        answer = np.zeros(len(self.codes), np.int64)
        for bucket, own in self.buckets.items():
            answer[own] = _from_planes(answers[bucket], np.uint32)
        if len(plain):
            answer[np.isin(self.codes >> np.uint64(FOLLOWER_BITS), plain)] = 0
        known = answer[self.which]
        known, at = known[known > 0] - 1, self.asked[known > 0]
        occurrences = seen[self.before[at]]
        weight = smoothing(occurrences)
        chances = shorter.copy()
        chances[at] = np.log10((known + weight * 10 ** shorter[at]) / (occurrences + weight))
        return chances


class SpreadWords(NamedTuple):
    """Words whose followers lie in several buckets."""

    codes: np.ndarray  # sorted, as in the codes of pairs
    counts: np.ndarray

    @classmethod
    def of(cls, counts: dict[bytes, int]) -> SpreadWords:
        found = sorted((xxhash.xxh64_intdigest(w), n) for w, n in counts.items() if n > SPREAD_ABOVE)
        codes = mixed(np.array([h for h, _ in found], np.uint64)) >> np.uint64(FOLLOWER_BITS)
        order = np.argsort(codes)
        return cls(codes[order], np.array([n for _, n in found], np.int64)[order])

    def plain(self, sums: np.ndarray) -> np.ndarray:
        """Codes of those that are no states, by the sums of all buckets (code, gain, covered)."""
        at, _ = _positions(self.codes, sums["code"])
        return sums["code"][divergence(sums["gain"], sums["covered"], self.counts[at]) < MIN_DIVERGENCE]


SUMS = np.dtype([("code", np.uint64), ("gain", np.float64), ("covered", np.float64)])


def divergence(gain: np.ndarray, covered: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Bits by which words' smoothed followers diverge from the overall frequencies.

    ``gain`` is the part of the followers seen, ``covered`` their overall frequency.
    """
    left = smoothing(total) / (total + smoothing(total))
    return gain + np.maximum(0, 1 - covered) * left * np.log2(left)


def add_up_pairs(asked: list[bytes], counts: list[bytes], spread: SpreadWords) -> tuple[list[bytes], np.ndarray]:
    """For each message and pair: 0 if the first word is no state, else 1 more than the pair's count in all groups.

    A word is a state if its smoothed followers diverge from the words' overall frequencies.  For spread words
    that takes the sums of all buckets: they are answered as states, and this bucket's sums are returned too.
    """
    sizes = [len(message) // 9 for message in asked]
    codes = np.concatenate([_from_planes(message[: 8 * n], np.uint64) for message, n in zip(asked, sizes)])
    rare = np.concatenate([np.frombuffer(message, np.uint8, n, 8 * n) for message, n in zip(asked, sizes)])
    codes, first, which = np.unique(codes, return_index=True, return_inverse=True)
    n = np.bincount(which, np.concatenate([_from_planes(c, np.uint32) for c in counts]))
    chance = 2.0 ** (rare[first] / -8.0)
    words, context = np.unique(codes >> np.uint64(FOLLOWER_BITS), return_inverse=True)
    total = np.bincount(context, n)
    at, is_spread = _positions(spread.codes, words)
    total[is_spread] = spread.counts[at[is_spread]]
    weight = smoothing(total)
    own = (n + weight[context] * chance) / (total + weight)[context]
    gain = np.bincount(context, np.where(n > 0, own * np.log2(own / chance), 0))
    covered = np.bincount(context, np.where(n > 0, chance, 0))
    state = is_spread | (divergence(gain, covered, total) >= MIN_DIVERGENCE)
    answer = np.where(state[context], n + 1, 0).astype(np.uint32)[which]
    sums = np.zeros(is_spread.sum(), SUMS)
    sums["code"], sums["gain"], sums["covered"] = words[is_spread], gain[is_spread], covered[is_spread]
    return [_planes(part) for part in np.split(answer, np.cumsum(sizes)[:-1])], sums


def _places(buckets: np.ndarray, n_buckets: int) -> dict[int, np.ndarray]:
    """For each bucket where it stands among ``buckets``, in ascending order."""
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")  # fast for short numbers
    own, starts = np.unique(buckets[order], return_index=True)
    return dict(zip(own.tolist(), np.split(order, starts[1:])))


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses better."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(planes: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class Vocabulary(NamedTuple):
    """What is known of the training words as a whole."""

    n_tokens: int
    n_kinds: int
    n_once: int
    symbols: dict[bytes, int]  # of frequent words
    frequent: int  # tokens that are frequent words
    spread: SpreadWords

    def encode(self, words: list[bytes]) -> bytes:
        """The symbol string of a text's words."""
        return bytes([self.symbols.get(w, OTHER) for w in words])

    def within_other(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of a word that isn't frequent, given that it isn't.

        Words never seen get the share that words seen once have of these tokens.
        """
        rest = max(1, self.n_tokens - self.frequent)
        unseen = min(0.5, max(self.n_once, 0.5) / rest)
        return np.log10(np.where(counts > 0, np.maximum(counts, 1) / rest * (1 - unseen), unseen))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals and frequent words of packed word counts."""

    def totals(batches):
        for batch in batches:
            own = [np.frombuffer(c, np.int64) for c in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"n": [int(c.sum()) for c in own], "kinds": [len(c) for c in own],
                                              "once": [int((c == 1).sum()) for c in own]})

    row = counts.select("counts").mapInArrow(totals, "n long, kinds long, once long").agg(
        F.sum("n"), F.sum("kinds"), F.sum("once")).first()
    n_tokens, n_kinds, n_once = (x or 0 for x in row)

    def frequent(batches):
        for batch in batches:
            for words, own in zip(*(c.to_pylist() for c in batch.columns)):
                found = [(w, n) for w, n in zip(words.split(b" "), np.frombuffer(own, np.int64).tolist())
                         if n > SPREAD_ABOVE or n >= MIN_WORD_SHARE * n_tokens]
                yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.binary()),
                                                  pa.array([n for _, n in found], pa.int64())], ["word", "n"])

    found = {bytes(w): n for w, n in counts.select("words", "counts").mapInArrow(frequent, "word binary, n long").collect()}
    words = sorted((w, n) for w, n in found.items() if w and n >= MIN_WORD_SHARE * n_tokens)
    free = [s for s in range(OTHER + 1, 256) if s != EDGE]
    return Vocabulary(n_tokens, n_kinds, n_once, {w: s for (w, _), s in zip(words, free)}, sum(n for _, n in words),
                      SpreadWords.of(found))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score documents (doc_id, text, held_out); those not held out are learned from.

    Tokens are words between ASCII white space, A-Z as lower case, and one end per text; null texts have
    only that.  Returns doc_id, held_out, n_tokens, n_known (seen in training), train_tokens, base_score
    (log10, smoothed word frequencies) and score (log10, suffix tree).  Each row gets its own scores, also
    when ids or texts repeat; without rows there are none.
    """
    n_groups = max(1, -(-docs.count() // DOCUMENTS_PER_GROUP))
    n_buckets = max(1, n_groups // 4)

    def ask(key, table):
        group = WordGroup(table, n_buckets)
        counts = np.bincount(group.at[group.learned], minlength=len(group.distinct))
        rows = []
        for bucket, own in group.buckets.items():
            rows.append((bucket, key[0].as_py(), b" ".join([group.distinct[at] for at in own.tolist()]), counts[own].tobytes()))
        return _packed(rows)

    def add_up(key, table):
        """Each group's words with their counts in all groups, and the bucket's vocabulary (no group)."""
        asked = [words.split(b" ") for words in table.column("words").to_pylist()]
        total = defaultdict(int)
        for words, counts in zip(asked, table.column("counts").to_pylist()):
            for word, n in zip(words, np.frombuffer(counts, np.int64).tolist()):
                total[word] += n
        bucket = key[0].as_py()
        rows = [(bucket, grp, None, np.array([total[w] for w in words], np.int64).tobytes())
                for grp, words in zip(table.column("grp").to_pylist(), asked)]
        seen = {w: n for w, n in total.items() if n}
        if seen:
            rows.append((bucket, None, b" ".join(seen), np.array(list(seen.values()), np.int64).tobytes()))
        return _packed(rows)

    grouped = docs.select(F.col("doc_id").cast("long"), "held_out", "text", F.pmod(
        F.xxhash64("doc_id"), F.lit(n_groups)).alias("grp")).groupBy("grp")
    counts = saved(grouped.applyInArrow(ask, _COUNTS_SCHEMA).groupBy("bucket").applyInArrow(add_up, _COUNTS_SCHEMA), "word_counts")
    known = _vocabulary(counts.where("grp is null"))
    norm = float(np.log10(known.n_tokens + 0.1 * (known.n_kinds + 1)))

    def encode(batches):
        for batch in batches:
            words, at, sizes = numbered_words(pc.ascii_lower(batch.column(0)))
            symbols = np.frombuffer(known.encode(words), np.uint8)[at]
            texts = np.insert(symbols, np.cumsum(sizes)[:-1], EDGE).tobytes()
            yield pa.RecordBatch.from_pydict({"symbols": pa.array([texts] if len(sizes) else [], pa.binary())})

    tree = grow_tree(saved(docs.where(~F.col("held_out")).select("text").mapInArrow(encode, "symbols binary"), "symbols"), known.n_tokens)

    def ask_pairs(key, table, answers):
        group = WordGroup(table, n_buckets)
        seen = group.total_counts(_by_bucket(answers))
        asks = WordPairs(group, seen, n_buckets).asks(group, seen, known.n_tokens)
        return _packed([(bucket, key[0].as_py(), codes, n) for bucket, codes, n in asks])

    def answer_pairs(key, table):
        """Answers to each group, and the bucket's sums for spread words (no group).

        Their bucket numbers are negative, to tell them from those about words.
        """
        answers, sums = add_up_pairs(table.column("words").to_pylist(), table.column("counts").to_pylist(), known.spread)
        bucket = -1 - key[0].as_py()
        rows = [(bucket, grp, None, own) for grp, own in zip(table.column("grp").to_pylist(), answers)]
        return _packed(rows + [(bucket, None, None, sums.tobytes())] * (len(sums) > 0))

    word_counts = counts.where("grp is not null")
    pairs = grouped.cogroup(word_counts.groupBy("grp")).applyInArrow(ask_pairs, _COUNTS_SCHEMA)
    pairs = saved(pairs.groupBy("bucket").applyInArrow(answer_pairs, _COUNTS_SCHEMA), "pair_counts")

    plain = known.spread.plain(_added_sums(pairs.where("grp is null")))
    pairs = pairs.where("grp is not null")

    def score(key, table, answers):
        group, answers = WordGroup(table, n_buckets), _by_bucket(answers)
        seen = group.total_counts(answers)
        pairs = WordPairs(group, seen, n_buckets)
        base, within = np.log10(seen + 0.1) - norm, known.within_other(seen)
        within[[not w or w in known.symbols for w in group.distinct]] = 0
        classes = np.frombuffer(known.encode(group.distinct), np.uint8).copy()
        classes[group.end] = EDGE
        shorter = tree.symbol_scores(classes[group.at[:-1]].tobytes()) + within[group.at]
        chances = pairs.log_chances(seen, shorter, {-1 - bucket: own for bucket, own in answers.items() if bucket < 0}, plain)
        n = group.rows.num_rows
        doc_ids, held_out = group.rows.columns
        columns = [doc_ids, held_out, np.bincount(group.text, minlength=n), np.bincount(group.text[seen[group.at] > 0], minlength=n),
                   np.full(n, known.n_tokens), np.bincount(group.text, base[group.at], n), np.bincount(group.text, chances, n)]
        return pa.table([c.cast(kind) if isinstance(c, pa.ChunkedArray) else pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    return grouped.cogroup(word_counts.unionByName(pairs).groupBy("grp")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _added_sums(packed: DataFrame) -> np.ndarray:
    """The buckets' sums for spread words, added up; one row per such word."""

    def unpacked(batches):
        for batch in batches:
            for own in batch.column(0).to_pylist():
                sums = np.frombuffer(own, SUMS)
                yield pa.RecordBatch.from_pydict({"code": sums["code"].astype(np.int64), "gain": sums["gain"].copy(), "covered": sums["covered"].copy()})

    rows = packed.select("counts").mapInArrow(unpacked, "code long, gain double, covered double").groupBy("code").agg(
        F.sum("gain"), F.sum("covered")).collect()
    return np.array([tuple(r) for r in rows], SUMS)


def _by_bucket(answers: pa.Table) -> dict[int, bytes]:
    return dict(zip(answers.column("bucket").to_pylist(), answers.column("counts").to_pylist()))


def _packed(rows: list[tuple]) -> pa.Table:
    kinds = {"bucket": pa.int64(), "grp": pa.int64(), "words": pa.binary(), "counts": pa.binary()}
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """Scores of a folder's documents; every tenth is held out of training."""
    docs = read_corpus(spark, location)
    return score_texts(docs.select("doc_id", "text", (fold(F.col("doc_id"), 10) == 0).alias("held_out")))
