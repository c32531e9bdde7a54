"""Made-up documents for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {"xx": "ka lo mi tu ra se no vi", "yy": "sch ung ber ich eln orf ust"}


def prose(rng: random.Random, n_words: int, lang: str = "xx") -> str:
    """Random words of one invented language, in sentences."""
    parts = SYLLABLES[lang].split()
    words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n_words)]
    return " ".join(w + "." if rng.random() < 0.1 else w for w in words)


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Documents 0, 1, ... with a column whose name the operators use themselves."""
    rows = [(i, t, "xx", i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


ODD = [None, "", "   \n\t ", "word", "word", "word " * 5000, "\x1c …"]
