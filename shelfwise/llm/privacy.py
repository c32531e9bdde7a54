"""Personal data in texts, together with the terms near it that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern.  Removing them isn't
enough if the words around them still tell whose they were.  How much a term reveals is measured over the
whole corpus: the pointwise mutual information of term and entity, as a share of the information that
the entity itself carries.  It is 1 for a term that stands nowhere but near that entity, and low for common
words.  Terms above a first threshold are generalised, those above a second one are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.llm.corpus import read_corpus, saved

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
NEARBY = 10  # terms before and after an entity that may give it away
MIN_CONTEXTS = 2  # one meeting of term and entity is no evidence
GENERALISE, REMOVE = 0.7, 0.9
WORDS_HELD = 500_000  # distinct words that a task counts before it passes them on

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERMS = re.compile(r"[^\W_]{3,}")
_FOUND_SCHEMA = ("spans array<struct<kind: string, start: int, end: int>>, "
                 "nearby array<struct<term: string, entity: string, context: long, start: int, end: int>>")
_PLACE = [("start", pa.int32()), ("end", pa.int32())]
_SPAN = pa.struct([("kind", pa.string()), *_PLACE])
_NEARBY = pa.struct([("term", pa.string()), ("entity", pa.string()), ("context", pa.int64()), *_PLACE])


class Span(NamedTuple):
    kind: str
    start: int  # code points
    end: int


def emails(text: str) -> list[Span]:
    """Addresses from left to right; looks back from each @, so long runs of letters cost one pass."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        if domain:
            while start > free and text[start - 1] in _MAILBOX:
                start -= 1
            if start < at:
                spans.append(Span("email", start, domain.end()))
                free = domain.end()
        at = text.find("@", max(at + 1, free))
    return spans


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def personal_spans(text: str) -> list[Span]:
    """Spans of all kinds, by kind, then start.  Matches that fail their check are dropped."""
    spans = emails(text)
    spans += [Span("ip", *m.span()) for m in _ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.groups())]
    for kind, pattern, fewest, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = "".join(filter(str.isdecimal, match[0]))
            if fewest <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                spans.append(Span(kind, *match.span()))
    return spans


def terms_nearby(text: str, spans: list[Span]) -> list[tuple[str, str, int, int, int]]:
    """(term, entity, context, start, end) for the terms around each span, outside of all spans.

    ``context`` is a hash of the terms around, so that copies of a text count as one piece of evidence.
    """
    if not spans:
        return []
    taken = sorted((s.start, s.end) for s in spans)
    free, reach, k = [], 0, 0
    for match in _TERMS.finditer(text):
        while k < len(taken) and taken[k][0] < match.end():
            reach, k = max(reach, taken[k][1]), k + 1
        if match.start() >= reach:
            free.append((match[0].lower(), *match.span()))
    starts = [start for _, start, _ in free]
    found = []
    for kind, start, end in spans:
        at = bisect_left(starts, start)
        own = free[max(0, at - NEARBY) : at + NEARBY]
        context = xxhash.xxh64_intdigest(" ".join(term for term, *_ in own)) - (1 << 63)
        value = text[start:end].lower() if kind == "email" else "".join(c for c in text[start:end] if c not in " ()-")
        found += [(term, f"{kind}:{value}", context, a, b) for term, a, b in own]
    return found


def _with_findings(docs: DataFrame) -> DataFrame:
    """``docs`` (with a text) as a struct ``doc``, their spans of personal data and the terms nearby."""

    def search(batches):
        for batch in batches:
            spans, nearby = [], []
            for text in batch.column(1).to_pylist():
                own = personal_spans(text or "")
                spans.append([s._asdict() for s in own])
                nearby.append([dict(zip(names, found)) for found in terms_nearby(text or "", own)])
            found = [pa.array(spans, pa.list_(_SPAN)), pa.array(nearby, pa.list_(_NEARBY))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["doc", "spans", "nearby"])

    names = [field.name for field in _NEARBY]
    return docs.mapInArrow(search, StructType([docs.schema["doc"], *StructType.fromDDL(_FOUND_SCHEMA).fields]))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """term and n_docs: how many rows have the term in their ``text``."""

    def count(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(set(_TERMS.findall((text or "").lower())))
            if len(held) > WORDS_HELD:
                yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["term", "n"])
                held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n_docs"))


def revealing_terms(nearby: DataFrame, frequencies: DataFrame, n_docs: int) -> DataFrame:
    """term, entity and disclosure (at least ``GENERALISE``) from terms near entities and their frequencies.

    Disclosure is the mutual information of term and entity over the entity's own information.
    """
    contexts = nearby.select("term", "entity", "context").distinct()
    met = contexts.groupBy("term", "entity").agg(F.count("*").alias("n_met")).where(F.col("n_met") >= MIN_CONTEXTS)
    entities = contexts.select("entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    known = met.join(entities, "entity").join(frequencies, "term")
    # A term can meet an entity several times in one text, but can't reveal more than all of it.
    ambiguity = F.ln(F.greatest(F.col("n_docs"), F.col("n_met")) / F.col("n_met"))
    information = F.ln(F.lit(float(n_docs)) / F.col("n_entity"))
    disclosure = F.when(information > 0, 1 - ambiguity / information)
    return known.select("term", "entity", disclosure.alias("disclosure")).where(F.col("disclosure") >= GENERALISE)


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of all ``docs`` as a struct ``doc``, with base spans and those of revealing terms.

    ``spans`` (kind, start, end) and ``terms`` (start, end, disclosure) are arrays in order; a null text has
    none.  Each row is judged by itself, so repeated and null ids do no harm.
    """
    found = _with_findings(docs.select(F.struct(*keep).alias("doc"), "text"))
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "personal_data")
    nearby = found.select("row", F.inline("nearby"))
    risky = saved(revealing_terms(nearby, document_frequencies(docs), docs.count()), "revealing_terms")
    terms = nearby.join(risky, ["term", "entity"]).groupBy("row", "start", "end").agg(F.max("disclosure").alias("disclosure"))
    terms = terms.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "disclosure"))).alias("terms"))
    return found.drop("nearby").join(terms, "row", "left").select("doc", "spans", "terms")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with placeholders for personal data in ``text``, and revealing terms generalised or removed."""

    def clean(batches):
        for batch in batches:
            texts = []
            for text, spans, terms in zip(*(c.to_pylist() for c in batch.columns[1:])):
                changes = [(s["start"], s["end"], f"[{s['kind']}]") for s in spans]
                for t in terms or []:
                    changes.append((t["start"], t["end"], "" if t["disclosure"] >= REMOVE else generalised(text[t["start"] : t["end"]])))
                parts, at = [], 0
                for start, end, instead in sorted(changes):
                    if start >= at:
                        parts += [text[at:start], instead]
                    at = max(at, end)
                texts.append(text if not changes else "".join(parts) + text[at:])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc", "text"])

    found = find_personal_data(docs, docs.columns)
    cleaned = found.select("doc", "doc.text", "spans", "terms").mapInArrow(
        clean, StructType([found.schema["doc"], StructField("text", StringType())]))
    return cleaned.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def generalised(term: str) -> str:
    """What kind of word a term is, in place of the term."""
    return "[number]" if any(c.isdigit() for c in term) else "[name]" if term[0].isupper() else "[word]"


def _number(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in a folder's documents: counts by kind and all spans as kind:start:end."""
    found = find_personal_data(read_corpus(spark, location), ["doc_id"])
    terms = F.transform(F.coalesce("terms", F.array()), lambda t: F.struct(
        F.lit(TERM).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    counts = [_number(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
                        _listed(F.concat("spans", terms)).alias("spans"))
