"""Lines that repeat across documents, exactly or with a few characters changed.

Exact repeats are found by hash, whatever their length.  How many edits two lines may be apart follows
the length of the shorter one.  Lines within k edits agree on one of k + 1 segments of the shorter one,
with at most as many edits before it as there are segments before it, and likewise after it.  So every
line is known by the hashes of its segments, the first half by their distance from the start and the others
by that from the end, and of the substrings at those distances, give or take the edits.

Of a line only one thing matters: whether an earlier one is close.  Lines that share a hash therefore look
through the others block by block and stop at the first close one, compared by edit distance near the
diagonal.  Thousands of near copies of one line take a few comparisons each, and no pairs are written.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.corpus import read_corpus, saved

MAX_EDITS = 3
CHARS_PER_EDIT = 10  # shorter lines say too little to count as copied when they differ
BLOCK_CHARS = 1 << 17  # of lines that a line is compared with at a time
LINES_PER_PART = 10_000  # that visit one copy of a block
FILTER_BITS = 1 << 26  # 8 MB
BITMAP_BITS = 1 << 15  # of each of Spark's bitmaps
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def allowed_edits(size: Column, max_edits: int, chars_per_edit: int) -> Column:
    """Edits that a line of ``size`` characters may be away from one at least as long."""
    return F.least(F.floor(size / chars_per_edit), F.lit(max_edits)).cast("int")


def segment_keys(lines: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """hash and key: each ``line`` shares a key with all lines close to it.

    Lines are cut by their length in steps of ``chars_per_edit``.  A line that is only just in its step is
    also cut like those in the step below.  Every segment is taken at its own place and shifted by as many
    edits as there are segments between it and the nearer end.
    """
    own = F.floor(F.col("size") / chars_per_edit).cast("int")
    below = F.when(F.col("size") % chars_per_edit < F.least(own - 1, F.lit(max_edits)), own - 1)
    cuts = lines.withColumn("size", F.length("line")).select(
        "hash", "line", "size", F.explode(F.array_compact(F.array(own, below))).alias("step")).where("step > 0")
    edits = F.least("step", F.lit(max_edits))
    cuts = cuts.withColumn("edits", edits).withColumn(
        "width", F.floor(F.col("step") * chars_per_edit / (edits + 1)).cast("int"))
    from_start = F.shiftright("edits", 1)  # number of the last segment that is placed from the start
    keys = []
    for from_end, segments in ((False, max_edits // 2 + 1), (True, max_edits - max_edits // 2)):
        for number in range(segments):
            present = F.col("edits") - from_start > number if from_end else from_start >= number
            place = F.col("size") - F.col("width") * (number + 1) if from_end else F.col("width") * number
            for shift in range(-number, number + 1):
                start = place + shift + 1
                inside = (start >= 1) & (start + F.col("width") <= F.col("size") + 1)
                segment = F.substring("line", start, F.col("width"))
                keys.append(F.when(present & inside, F.xxhash64(F.lit(from_end), F.lit(number), "step", segment)))
    return cuts.select("hash", F.explode(F.array(*keys)).alias("key")).where("key is not null")


def document_lines(docs: DataFrame) -> DataFrame:
    """place (doc_id, text_hash, at), hash, check and line of every line with more than white space.

    Lines lose white space at both ends.  Rows are told apart by doc_id and text.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    blank = F.lit(WHITE_SPACE)
    ends = (F.instr(blank, F.left("line", F.lit(1))) > 0) | (F.instr(blank, F.right("line", F.lit(1))) > 0)
    lines = lines.withColumn("line", F.when(ends, F.btrim("line", blank)).otherwise(F.col("line"))).where("line <> ''")
    return lines.select(F.struct("doc_id", "text_hash", "at").alias("place"), F.xxhash64("line").alias("hash"),
                        F.xxhash64(F.lit(1), "line").alias("check"), "line")


def maybe_among(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """The ``rows`` whose hash is in ``hashes``, and a few others: a test against one bit for each hash.

    The bits are of fixed size, so every task can hold them however many hashes there are.
    """
    bit = F.pmod("hash", F.lit(FILTER_BITS))
    part, at = F.floor(bit / BITMAP_BITS).alias("part"), bit % BITMAP_BITS
    bitmaps = hashes.groupBy(part).agg(F.bitmap_construct_agg(at).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.withColumn("part", part).join(F.broadcast(bitmaps), "part").where(is_set).drop("part", "bitmap")


def lines_that_meet(lines: DataFrame, max_edits: int, chars_per_edit: int) -> tuple[DataFrame, DataFrame]:
    """Which different lines share a key (key, hash), and those lines (hash, check, line, size, first place)."""
    lines = lines.where(F.length("line") >= chars_per_edit)
    sharing = Window.partitionBy("key")
    keys = segment_keys(lines, max_edits, chars_per_edit).select(
        "key", "hash", (F.min("hash").over(sharing) < F.max("hash").over(sharing)).alias("shared"))
    members = saved(keys.where("shared").select("key", "hash").distinct(), "segment_members")
    met = maybe_among(lines, members).groupBy("hash", "check").agg(F.min("place").alias("place"), F.first("line").alias("line"))
    return members, saved(met.withColumn("size", F.length("line")), "met_lines")


def close_to_earlier(lines: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """hash and check of the lines that have an earlier one within the allowed edits, but unlike them."""
    members, texts = lines_that_meet(lines, max_edits, chars_per_edit)
    members = members.join(texts.select("hash", "check", "size"), "hash")
    groups = members.groupBy("key").agg(F.sum("size").alias("chars"), F.count("*").alias("n"), F.bit_xor("hash").alias("whose"))
    groups = groups.groupBy("chars", "n", "whose").agg(F.min("key").alias("key"))  # near copies share most keys; one is enough
    groups = groups.select("key", F.ceil(F.col("chars") / BLOCK_CHARS).alias("blocks"), F.ceil(F.col("n") / LINES_PER_PART).alias("parts"))
    members = saved(members.drop("size").join(groups, "key"), "sized_members")

    others = members.join(texts, ["hash", "check"]).groupBy(
        "key", F.pmod("check", "blocks").alias("block"), "parts").agg(F.collect_list(F.struct("place", "size", "line")).alias("others"))
    others = others.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts")

    def close(other: Column) -> Column:
        allowed = allowed_edits(F.least("size", other["size"]), max_edits, chars_per_edit)
        edits = F.pmod(F.levenshtein(F.col("line"), other["line"], max_edits), F.lit(max_edits + 2))  # -1 means more than that
        return (F.abs(F.col("size") - other["size"]) <= allowed) & (other["place"] < F.col("place")) & (edits <= allowed)

    found, low, high = [], 0, 1
    most = members.agg(F.max("blocks")).first()[0] or 0
    while low < most:  # first one block each, then four times as many every time
        searching = members.where(F.col("blocks") > low)
        for earlier in found:
            searching = searching.join(earlier, ["hash", "check"], "left_anti")
        visits = searching.join(texts, ["hash", "check"]).select(
            "hash", "check", "place", "size", "line", "key", F.pmod("hash", "parts").alias("part"),
            F.explode(F.expr(f"sequence({low}L, least({high}L, blocks) - 1)")).alias("block"))
        near = visits.join(others, ["key", "block", "part"]).where(F.exists("others", close))
        found.append(saved(near.select("hash", "check").distinct(), "close_lines"))
        low, high = high, 4 * high
    if not found:
        return lines.select("hash", "check").where("false")
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """doc_id, text_hash and the positions (from 0) of a text's lines that an earlier line repeats.

    Lines may differ by one edit for every ``chars_per_edit`` characters of the shorter one, and by
    ``max_edits`` (at most ``chars_per_edit``) in all.  Lines are ordered by doc_id, then position; null
    doc_ids come first, and texts with equal doc_id go by their hash.  Blank lines never count.
    """
    if max_edits > chars_per_edit:
        raise ValueError("max_edits must not exceed chars_per_edit")
    lines = document_lines(docs.select("doc_id", "text"))
    changed = close_to_earlier(lines, max_edits, chars_per_edit).withColumn("changed", F.lit(True))
    lines = saved(lines.drop("line"), "line_hashes")
    known = lines.groupBy("hash", "check").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    known = known.join(changed, ["hash", "check"], "left").where("n > 1 or changed")
    repeated = lines.join(known, ["hash", "check"]).where("changed or place <> first")
    return repeated.groupBy("place.doc_id", "place.text_hash").agg(F.collect_set("place.at").alias("repeated"))


def without_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Each row as a struct ``doc``, the ``text`` that is left of it, and how many lines it lost (``removed``)."""
    found = repeated_lines(docs, max_edits, chars_per_edit).select(
        F.col("doc_id").alias("owner"), F.col("text_hash").alias("owner_hash"), "repeated")
    others = [c for c in docs.columns if c != "text"]
    split = docs.select(F.struct(*others).alias("doc"), F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    joined = split.join(found, F.expr("doc.doc_id <=> owner and text_hash = owner_hash"), "left")
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeated"), lambda at: F.get("lines", at))
    text = F.array_join(F.when(F.col("repeated").isNull(), F.col("lines")).otherwise(left), "\n")
    return joined.select("doc", text.alias("text"), F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("removed"))


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """``docs`` with the same columns and rows, and with repeated lines taken out of ``text``.

    The first occurrence of each line stays.  Null texts stay null.  Rows with equal doc_id and equal text
    count as one document, so they lose the same lines; other rows don't touch each other.
    """
    cut = without_repeated_lines(docs, max_edits, chars_per_edit)
    return cut.select(*["text" if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """doc_id, text without repeated lines and the number of removed_lines of a folder's documents."""
    cut = without_repeated_lines(read_corpus(spark, location).select("doc_id", "text"))
    return cut.select("doc.doc_id", "text", F.col("removed").alias("removed_lines"))
