"""Internal SKUs that marketplace listings without one may belong to."""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

GRAM = 3  # characters
TOGETHER = 4  # runs of characters that two codes must agree on to be compared
LONG = 30  # runs of characters above which a code has too many combinations
WEIGHTS = np.array([1, 3, 5, 7], np.uint64)  # of a key's runs


def normal_code(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def grams(code: Column) -> Column:
    """The different runs of ``GRAM`` characters of a code; a shorter code is its own only one."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(code) - GRAM + 1, F.lit(1))), lambda at: F.substring(code, at, GRAM))
    return F.when(F.length(code) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of two codes' different runs of characters that both have; 0 when either code is null or empty."""

    def runs(code: str) -> set[str]:
        return {code[at:at + GRAM] for at in range(max(1, len(code) - GRAM + 1))}

    pairs = ((runs(x), runs(y)) if x and y else (set(), {""}) for x, y in zip(a, b))
    return pd.Series([len(x & y) / len(x | y) for x, y in pairs], dtype="float64")


@cache
def combinations_of(n: int, size: int) -> np.ndarray:
    """All ways to pick ``size`` of the first ``n`` places, one in each row."""
    return np.array(list(combinations(range(n), size)))


def meeting_keys(runs: np.ndarray, min_similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a code meets longer ones, and shorter ones, that are similar enough.

    ``runs`` are hashes of its runs of characters, the rarest first.  Two codes agree on the first few runs that
    they share, and these are among the rarest of each: all but those that they must share after them.  The
    shorter code decides how many runs make a key: fewer if it has few, one if it has very many.
    """
    def shared(n: int, share: float) -> int:
        return max(1, math.ceil(n * share - 1e-9))

    def together(n: int) -> int:
        return 1 if n > LONG else min(TOGETHER, shared(n, of_shorter))

    def keys(size: int, share: float) -> np.ndarray:
        picked = runs[combinations_of(min(n, n - shared(n, share) + size), size)]
        return (picked * WEIGHTS[:size]).sum(axis=1, dtype=np.uint64)

    n, of_shorter = len(runs), 2 * min_similarity / (1 + min_similarity)
    sizes = {together(other) for other in range(shared(n, min_similarity), n + 1)}
    return keys(together(n), of_shorter), np.concatenate([keys(size, min_similarity) for size in sorted(sizes)])


def similar_codes(left: DataFrame, right: DataFrame, min_similarity: float) -> DataFrame:
    """left_code, right_code and similarity of all pairs of distinct codes (column ``code``) at least that similar.

    Only codes that agree on several of their rarest runs of characters are compared.  One would not do: there
    are few different runs, so the codes that have one in common grow in number with all codes.
    """
    codes = left.select("code", F.lit(True).alias("is_left")).unionByName(right.select("code", F.lit(False).alias("is_left")))
    runs = codes.where("code <> ''").select("code", "is_left", F.explode(grams(F.col("code"))).alias("gram"))
    known = runs.join(runs.groupBy("gram").agg(F.count("*").alias("n")), "gram")
    known = known.groupBy("code", "is_left").agg(F.array_sort(F.collect_list(F.struct("n", F.xxhash64("gram").alias("run")))).alias("runs"))

    def keyed(batches):
        for batch in batches:
            runs = batch.column("runs")
            ends, flat = runs.offsets.to_numpy(), runs.values.to_numpy().view(np.uint64)
            found = [keys for start, end in pairwise(ends) for keys in meeting_keys(flat[start:end], min_similarity)]
            sizes = np.array([len(keys) for keys in found], np.int64)
            row = np.repeat(np.arange(len(found)), sizes)
            at = pa.array(row // 2)
            yield pa.RecordBatch.from_pydict({
                "code": batch.column("code").take(at), "is_longer": pa.array(row % 2 == 1),
                "n": pa.array(np.diff(ends)[row // 2], pa.int32()), "key": np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)})

    sides = [known.where(which).select("code", F.col("runs.run").alias("runs")).mapInArrow(keyed, "code string, is_longer boolean, n int, key long").select(
        "key", F.col("is_longer").alias(f"{side}_longer"), F.col("code").alias(f"{side}_code"), F.col("n").alias(f"{side}_n"))
             for side, which in (("left", "is_left"), ("right", "not is_left"))]
    pairs = sides[0].join(sides[1].withColumn("left_longer", ~F.col("right_longer")), ["key", "left_longer"]).where(
        F.least("left_n", "right_n") >= F.greatest("left_n", "right_n") * min_similarity - 1e-9).select("left_code", "right_code").distinct()
    pairs = pairs.withColumn("similarity", likeness("left_code", "right_code"))
    return pairs.where(F.col("similarity") >= min_similarity)


def listing_suggestions(listings: DataFrame, sku_master: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """SKUs with a similar code, or of the same product, for each listing whose code is no internal SKU.

    Codes are compared without case and outer spaces, products exactly.  Codes meet as distinct values, so
    many listings with one code, or with none, are no hot group.
    """
    skus = sku_master.where("sku_no is not null").select("sku_no", normal_code("sku_no").alias("code"), "spu_no")
    codes = skus.select("code").distinct()
    listed = listings.select("listing_id", "spu_no", normal_code("marketplace_sku_no").alias("listed_code"))
    unknown = listed.where("listed_code is not null").select(F.col("listed_code").alias("code")).distinct().join(codes, "code", "left_anti")
    coded = listed.join(unknown.withColumnRenamed("code", "listed_code"), "listed_code", "left_semi")
    unmatched = coded.unionByName(listed.where("listed_code is null"))

    close = similar_codes(unknown, codes, min_similarity).withColumnsRenamed({"left_code": "listed_code", "right_code": "code"})
    by_code = coded.join(close, "listed_code").join(skus.select("sku_no", "code").distinct(), "code").select(
        "listing_id", "sku_no", "similarity", F.lit(False).alias("same_product"))
    by_product = unmatched.where("spu_no is not null").join(skus.where("spu_no is not null").distinct(), "spu_no").select(
        "listing_id", "sku_no", likeness("listed_code", "code").alias("similarity"),
        F.lit(True).alias("same_product"))
    return by_code.unionByName(by_product).groupBy("listing_id", "sku_no").agg(
        F.max("similarity").alias("similarity"), F.bool_or("same_product").alias("same_product"))
