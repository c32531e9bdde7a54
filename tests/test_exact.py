"""Property tests of the exact order formulas against fractions."""

import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.exact import round_ratio, round_up_to_multiple, shortfall_units

ints = st.integers(min_value=-500, max_value=5000)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(ints, st.integers(0, 200), st.integers(0, 300), ints, st.integers(0, 50)),
                min_size=50, max_size=80))
def test_order_formulas(spark, cases):
    df = spark.createDataFrame(cases, "q long, h long, promo long, pos long, moq long")
    out = df.select("*", shortfall_units(F.col("q"), F.col("h"), F.col("promo"), F.col("pos"), 60).alias("raw")) \
        .withColumn("rec", round_up_to_multiple(F.col("raw"), F.col("moq"))).collect()
    for r in out:
        exact = max(0, math.ceil(Fraction(r["q"] * r["h"], 60) + r["promo"] - r["pos"]))
        assert r["raw"] == exact
        assert r["rec"] >= r["raw"]
        if r["moq"] > 0:
            assert r["rec"] % r["moq"] == 0 and r["rec"] - r["raw"] < r["moq"]


def test_more_stock_never_raises_the_order(spark):
    df = spark.range(0, 200).select((F.col("id") - 50).alias("pos"))
    rows = df.select("pos", shortfall_units(F.lit(31), F.lit(89), F.lit(0), F.col("pos"), 60).alias("raw")) \
        .orderBy("pos").collect()
    raws = [r["raw"] for r in rows]
    assert all(a >= b for a, b in zip(raws, raws[1:]))


def test_rounding_half_away_from_zero(spark):
    cases = [(1, 8, 2), (-1, 8, 2), (5, 10, 0), (-5, 10, 0), (31, 60, 4), (2, 3, 1)]
    df = spark.createDataFrame(cases, "n long, d long, s int")
    got = [df.where(F.col("n") == n).where(F.col("d") == d).select(round_ratio(F.col("n"), F.col("d"), s)).first()[0]
           for n, d, s in cases]
    assert [str(g.normalize()) if g is not None else None for g in got] == ["0.13", "-0.13", "1", "-1", "0.5167", "0.7"]
