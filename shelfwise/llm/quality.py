"""Text quality by regularised quadratic discriminant analysis.

Each document is described by a few statistics of its characters, words and lines, transformed so that
they spread roughly normally.  Each class gets a mean and a covariance shrunk towards its diagonal; the
score compares the two normal densities through Mahalanobis distances from cached Cholesky factors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import fold, read_corpus, saved

SHRINKAGE = 0.1  # weight of the diagonal in each class covariance
MIN_VARIANCE = 0.01  # keeps a statistic that one class never varies from deciding alone
THRESHOLD = 0.7
_UPPER, _DIGIT, _SPACE, _STOP = (np.isin(np.arange(256), list(s)) for s in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:!?"))
_SYMBOL = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)]) & ~_STOP


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    size, n = max(1, len(data)), max(1, len(words))
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    shares = [counts[_UPPER].sum() / size, counts[_DIGIT].sum() / size, counts[_SPACE].sum() / size,
              counts[_STOP].sum() / n, counts[_SYMBOL].sum() / n, counts[128:].sum() / size,
              len(set(lines)) / len(lines)]
    return [*np.sqrt(shares).tolist(), np.log1p(len(words)), np.log1p(len(set(words))) - np.log1p(len(words)),
            np.log1p(lengths.mean()), np.log1p(lengths.std()), np.log1p(n / len(lines))]


class Discriminant(NamedTuple):
    """Per class (0, 1): log prior less half the log determinant, mean, inverse Cholesky factor."""

    offsets: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for o, m, f in zip(*self)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def describe_documents(docs: DataFrame) -> DataFrame:
    """doc_id and the array of statistics of every document."""

    def described(batches):
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, "doc_id long, x array<double>")


def fit_discriminant(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both classes to all rows of ``labelled`` (x, label 0 or 1); other labels are left out.

    Tasks add up products of the statistics, so only their sums, a few hundred numbers, reach the driver.
    A class without rows takes the mean and covariance of the other; without any row all scores are 0.5.
    """
    def sums(batches):
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            rows = np.array([[1.0, *x.as_py()] for x in batch.column(0)])
            for own in np.unique(label):
                product = rows[label == own].T @ rows[label == own]
                yield pa.RecordBatch.from_pydict({"label": [int(own)], "sums": [product.ravel().tolist()]}, schema)

    schema = pa.schema([("label", pa.int32()), ("sums", pa.list_(pa.float64()))])
    rows = labelled.where("label in (0, 1)").select("x", F.col("label").cast("int"))
    parts = rows.mapInArrow(sums, "label int, sums array<double>").select("label", F.posexplode("sums"))
    found: dict[int, dict[int, float]] = {}
    for row in parts.groupBy("label", "pos").agg(F.sum("col").alias("total")).collect():
        found.setdefault(row["label"], {})[row["pos"]] = row["total"]
    width = len(statistics("")) + 1
    totals = {label: np.array([own[i] for i in range(width * width)]).reshape(width, width) for label, own in found.items()}
    totals = totals or {0: np.eye(width)}
    n_all = sum(t[0, 0] for t in totals.values())
    offsets, means, factors = [], [], []
    for label in (0, 1):
        own = totals.get(label, next(iter(totals.values())))
        n = own[0, 0]
        mean = own[0, 1:] / n
        covariance = own[1:, 1:] / n - np.outer(mean, mean)
        diagonal = np.diag(np.diag(covariance))
        covariance = (1 - shrinkage) * covariance + shrinkage * diagonal + MIN_VARIANCE * np.eye(width - 1)
        factor = np.linalg.inv(np.linalg.cholesky(covariance))
        offsets.append(float(np.log(n / n_all) + np.log(np.diag(factor)).sum()))
        means.append(mean)
        factors.append(factor)
    return Discriminant(offsets, means, factors)


def score_quality(described: DataFrame, model: Discriminant, threshold: float = THRESHOLD) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from ``threshold`` on) to documents with statistics ``x``."""

    @F.pandas_udf("double")
    def scored(x: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(x.to_numpy())) if len(x) else [], dtype=float)

    return described.withColumn("score", scored("x")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """doc_id, held_out, score and predicted of a folder's documents, learned from its labels table.

    Every fourth document is held out of training.
    """
    described = saved(describe_documents(read_corpus(spark, location)), "statistics")
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = read_corpus(spark, location, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_discriminant(described.where(~held_out).join(labels, "doc_id"))
    return score_quality(described, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
