"""Document fingerprints by consistent weighted sampling, built from Spark's own functions.

A text is a set of words weighted by their counts.  For each sample, every word draws two gamma
variables and an offset from hashes of itself; the word and quantised weight with the smallest
resulting value is the sample.  Two texts draw the same sample with a probability equal to the
generalised Jaccard similarity of their weighted words: the sum of smaller over that of larger weights.

Words are dealt to groups by hash, and each group has samples of its own, so a word takes part in a few
samples instead of all.  The fingerprint also holds each group's weight.  From a group's collision rate
and the two weights follow its sums of smaller and larger weights, which add up over the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import read_corpus, saved
from shelfwise.operators.ranking import rank_rows

GROUPS = 8
SAMPLES = 16  # per group
WEIGHT_DIGITS, SAMPLE_DIGITS = 8, 4  # hexadecimal digits in a fingerprint
GROUP_DIGITS = WEIGHT_DIGITS + SAMPLES * SAMPLE_DIGITS
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _uniforms(seed: Column) -> list[Column]:
    """Three numbers between 0 and 1, without either, from 63 bits of a hash."""
    return [((F.shiftright(seed, 21 * i).bitwiseAND((1 << 21) - 1)) + 0.5) / (1 << 21) for i in range(3)]


def _sample(word: Column, weight: Column, number: int) -> Column:
    """A word's candidate for one sample: its value in the upper bits, so that the minimum wins, and
    a hash of word and quantised weight in the lower ones."""
    first, second = F.xxhash64(word, F.lit(2 * number)), F.xxhash64(word, F.lit(2 * number + 1))
    (a, b, shift), (c, d, _) = _uniforms(first), _uniforms(second)
    rate, scale = -F.ln(a * b), -F.ln(c * d)  # gamma variables of shape 2
    step = F.floor(F.ln(weight) / rate + shift)
    value = F.ln(scale) - rate * (step - shift + 1)
    ordered = F.floor((F.greatest(F.lit(-500.0), F.least(F.lit(500.0), value)) + 500) * (1 << 20))
    mask = (1 << 4 * SAMPLE_DIGITS) - 1
    return F.shiftleft(ordered, 4 * SAMPLE_DIGITS).bitwiseOR(F.xxhash64(word, step).bitwiseAND(mask))


def _hex(value: Column, digits: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), digits, "0")


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the fingerprint of each row's ``text``; keys must tell the rows apart.

    Letter case doesn't count, and words end at ASCII white space.  Texts without words, null ones
    included, have a fingerprint of zeros.  Rows already partitioned by keys are not shuffled.
    """
    word = F.explode(F.concat(F.split(F.lower(F.coalesce("text", F.lit(""))), WHITE_SPACE), F.array(F.lit(""))))
    words = texts.select(*keys, word.alias("word")).select(*keys, F.xxhash64("word").alias("word"), F.expr(
        "if(word = '', 0L, 1L)").alias("one"))
    words = words.groupBy(*keys, "word").agg(F.sum("one").alias("weight"))
    samples = [F.min(F.when(F.col("weight") > 0, _sample(F.col("word"), F.col("weight"), n))).alias(f"s{n}")
               for n in range(SAMPLES)]
    groups = words.groupBy(*keys, F.pmod("word", F.lit(GROUPS)).alias("group")).agg(F.sum("weight").alias("weight"), *samples)
    mask = (1 << 4 * SAMPLE_DIGITS) - 1
    digits = F.concat(_hex(F.col("weight"), WEIGHT_DIGITS),
                      *[_hex(F.coalesce(F.col(f"s{n}"), F.lit(0)).bitwiseAND(mask), SAMPLE_DIGITS) for n in range(SAMPLES)])
    held = F.map_from_entries(F.collect_list(F.struct("group", digits.alias("digits"))))
    empty = F.lit("0" * GROUP_DIGITS)
    return groups.groupBy(*keys).agg(held.alias("held")).select(*keys, F.concat(
        *[F.coalesce(F.try_element_at("held", F.lit(g).cast("long")), empty) for g in range(GROUPS)]).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two texts from their fingerprints; 1 if both are empty."""

    def group(pair: Column) -> Column:
        both = [pair["a"], pair["b"]]
        weights = [F.conv(F.substring(x, 1, WEIGHT_DIGITS), 16, 10).cast("double") for x in both]
        samples = F.sequence(F.lit(WEIGHT_DIGITS + 1), F.lit(GROUP_DIGITS - SAMPLE_DIGITS + 1), F.lit(SAMPLE_DIGITS))
        equal = F.filter(samples, lambda at: F.substring(both[0], at, F.lit(SAMPLE_DIGITS)) == F.substring(
            both[1], at, F.lit(SAMPLE_DIGITS)))
        return F.struct((weights[0] + weights[1]).alias("weight"), (F.size(equal) / SAMPLES).alias("rate"))

    starts = F.sequence(F.lit(1), F.lit((GROUPS - 1) * GROUP_DIGITS + 1), F.lit(GROUP_DIGITS))
    pairs = F.transform(starts, lambda at: F.struct(F.substring(a, at, F.lit(GROUP_DIGITS)).alias("a"),
                                                    F.substring(b, at, F.lit(GROUP_DIGITS)).alias("b")))
    sums = F.struct(F.lit(0.0).alias("smaller"), F.lit(0.0).alias("larger"))
    return F.when(a == b, 1.0).otherwise(F.aggregate(
        F.transform(pairs, group), sums,
        lambda total, g: F.struct((total["smaller"] + g["weight"] * g["rate"] / (1 + g["rate"])).alias("smaller"),
                                  (total["larger"] + g["weight"] / (1 + g["rate"])).alias("larger")),
        lambda total: F.when(total["larger"] > 0, total["smaller"] / total["larger"]).otherwise(1.0)))


def next_documents(docs: DataFrame) -> DataFrame:
    """key, next_key and n_chars for documents in order of key; the first follows the last."""
    order = rank_rows(docs.select("key", F.length("text").alias("n_chars")), [F.col("key").asc()], "at")
    total = max(1, order.count())
    after = order.select(F.col("key").alias("next_key"), F.col("at").alias("next_at"))
    return saved(order.join(after, F.col("next_at") == F.col("at") % total + 1).select(
        "key", "next_key", "n_chars"), "next_documents")


def borrowed_endings(docs: DataFrame, following: DataFrame) -> DataFrame:
    """key, text and edited: the text whose last quarter gives way to as much of the next one's start.

    The replacement is shorter if the next text is.  Both joins leave the rows partitioned by key.
    """
    lent = following.select(F.col("next_key").alias("key"), F.col("key").alias("to"), F.floor(F.col("n_chars") / 4).cast("int").alias("n"))
    starts = docs.join(lent.hint("merge"), "key").select(F.col("to").alias("key"), F.expr("left(text, n)").alias("start"))
    kept = F.expr("left(text, cast(length(text) - floor(length(text) / 4) as int))")
    return docs.join(starts.hint("merge"), "key").select("key", "text", F.concat(kept, "start").alias("edited"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (doc_id, text), its edited text, and compare both and the next one.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    Null texts count as empty and a null doc_id comes first.  Rows with equal doc_id follow each other in
    order of their text.
    """
    no_id = F.lit(-(1 << 63)).cast("long")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    ids = None
    if not docs.groupBy("key").count().where("count > 1").isEmpty():  # then places in that order tell rows apart
        ranked = rank_rows(docs.withColumnRenamed("key", "id"), [F.col("id").asc(), F.col("text").asc()], "key")
        docs, ids = ranked.select("key", "text"), ranked.select("key", "id")
    following = next_documents(docs)
    edited = borrowed_endings(docs, following)
    both = edited.select("key", F.inline(F.array(F.struct(F.lit(False).alias("changed"), "text"),
                                                 F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))))
    prints = fingerprints(both, "key", "changed").groupBy("key").agg(
        F.max(F.when(~F.col("changed"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("changed"), F.col("fingerprint"))).alias("edited_fingerprint"))
    digest = edited.select("key", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    prints = digest.join(prints.hint("merge"), "key").join(following.select("key", "next_key"), "key")
    prints = saved(prints, "fingerprints")
    others = prints.select(F.col("key").alias("next_key"), F.col("fingerprint").alias("next_fingerprint"))
    compared = prints.join(others, "next_key")
    compared = compared.withColumn("id", F.col("key")) if ids is None else compared.join(ids, "key")
    return compared.select(
        F.nullif("id", no_id).alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of a folder's documents and of their edited texts, with likenesses."""
    return compare_with_edited(read_corpus(spark, location))
