"""Score the quality of documents with a regularised quadratic discriminant.

Each text is reduced to a few statistics, transformed so that both classes are
roughly normal. Each class gets a mean and a covariance, shrunk towards its own
diagonal and the pooled one. A score is the difference of the two log densities,
from Mahalanobis distances by Cholesky factors that are computed once, put on a
probability scale by a logistic fit to the binned differences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import map_text, stored

#: Shrinkage towards the pooled covariance, then towards its diagonal.
TO_POOLED, TO_DIAGONAL = 0.1, 0.05
ACCEPT = 0.3
#: How many statistics describe a text.
STATISTICS = 8
#: Log density differences beyond this count as this much.
FAR = 60.0
KINDS = np.zeros(256, np.uint8)
KINDS[[*range(97, 123)]] = 1
KINDS[[*range(65, 91)]] = 2
KINDS[[*range(48, 58)]] = 3
KINDS[[9, 10, 11, 12, 13, 32]] = 4
KINDS[[*b".,;:'\"()-?"]] = 5
KINDS[128:] = 6
#: Shares of these kinds in plain prose; short texts lean towards them.
PROSE = np.array([0, 0.8, 0.03, 0, 0.15, 0.02, 0])


def statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of a whole text; all defined for an empty one."""
    text = text or b""
    n = len(text)
    counts = np.bincount(KINDS[np.frombuffer(text, np.uint8)], minlength=7)
    other, lower, upper, digits, _, marks, _ = ((counts + PROSE * 50) / (n + 50)).tolist()
    words = text.split()
    distinct = len(set(words))
    root = np.sqrt
    return [
        float(np.log1p(len(words))),
        float(np.log1p((n + 120) / (len(words) + 20))),
        float(root(other)),
        float(root(upper / (lower + upper))),
        float(root(digits)),
        float(root(marks)),
        float(np.log1p(distinct) / np.log1p(max(len(words), 1))) if words else 1.0,
        float(root(repeats(words))),
    ]


def repeats(words: list[bytes]) -> float:
    """The share of words that equal the word before them."""
    return sum(a == b for a, b in zip(words, words[1:])) / max(len(words) - 1, 1)


@dataclass
class Discriminant:
    """Class means (two rows), inverse Cholesky factors, and the logistic scale."""

    means: np.ndarray
    factors: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, for each row."""
        far = [(((x - m) @ f.T) ** 2).sum(axis=1) for m, f in zip(self.means, self.factors)]
        return np.clip((far[0] - far[1]) / 2 + self.offset, -FAR, FAR)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.difference(x) + self.shift)))


def fit_discriminant(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Discriminant:
    """Fit from each class's row count, sum and sum of outer products."""
    size = sums.shape[1]
    means = sums / counts[:, None]
    own = squares / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = (own * counts[:, None, None]).sum(axis=0) / counts.sum()
    factors, logs = [], []
    for covariance in own:
        mixed = (1 - TO_POOLED) * covariance + TO_POOLED * pooled
        mixed = (1 - TO_DIAGONAL) * mixed + TO_DIAGONAL * np.diag(np.diag(mixed)) + 1e-6 * np.eye(size)
        lower = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(lower))
        logs.append(np.log(np.diag(lower)).sum())
    prior = np.log(counts[1] / counts[0])
    return Discriminant(means, np.array(factors), float(prior + logs[0] - logs[1]))


def fit_logistic_scale(centres: np.ndarray, negative: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through binned class counts, by
    Newton steps on the likelihood with a weak pull towards slope 1, shift 0."""
    x, n = np.stack([centres, np.ones(len(centres))]), negative + positive
    w, start = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -FAR, FAR)))
        gradient = x @ (positive - n * p) - (w - start)
        step = np.linalg.solve((x * (n * p * (1 - p))) @ x.T + np.eye(2), gradient)
        w = w + step * min(1.0, 1 / max(np.abs(step).max(), 1e-9))
    return float(w[0]), float(w[1])


def train(features: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on all of ``features`` (doc_id, x) whose ``labels`` (doc_id, quality) are 0 or 1.

    Sums and products are added up by Spark. Documents with contradicting labels
    are left out. Without documents of both classes every score is one half.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    rows = stored(features.join(known, "doc_id").select("quality", "x"), "quality-training")
    x = [F.col("x")[i] for i in range(STATISTICS)]
    products = [x[i] * x[j] for i in range(STATISTICS) for j in range(STATISTICS)]
    sums = {r[0]: np.array(r[1:], float) for r in rows.groupBy("quality").agg(
        F.count(F.lit(1)), *map(F.sum, x), *map(F.sum, products)).collect()}
    if len(sums) < 2:
        none = np.zeros((2, STATISTICS, STATISTICS))
        return Discriminant(none[:, 0], none, 0.0, 0.0, 0.0)
    both = np.stack([sums[0], sums[1]])
    model = fit_discriminant(both[:, 0], both[:, 1:STATISTICS + 1],
                             both[:, STATISTICS + 1:].reshape(2, STATISTICS, STATISTICS))

    @F.pandas_udf("int")
    def bin_of(x: pd.Series) -> pd.Series:
        return pd.Series(np.floor(model.difference(np.stack(x)) * 2).astype(int))

    bins = rows.groupBy("quality", bin_of("x").alias("bin")).count().toPandas()
    table = bins.pivot_table(index="bin", columns="quality", values="count", fill_value=0)
    model.slope, model.shift = fit_logistic_scale(
        table.index.to_numpy() / 2 + 0.25, table[0].to_numpy(), table[1].to_numpy())
    return model


def score_quality(docs: DataFrame, labels: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add ``score`` (0 to 1, higher: good quality likelier) and ``predicted``
    (1 from ACCEPT on) to each document, learning from ``labels``.

    Every text is scored, null like empty. Rows without a doc_id teach nothing.
    Columns of ``docs`` named like an added one are replaced.
    """
    features = map_text(docs.drop("score", "predicted", "_x"), lambda t: (statistics(t),), "_x array<double>", keep_text)
    if not keep_text:
        features = stored(features, "quality-statistics")
    taught = features if not keep_text else map_text(
        docs.select("doc_id", "text").join(labels.select("doc_id").distinct(), "doc_id", "semi"),
        lambda t: (statistics(t),), "_x array<double>")
    model = train(taught.select("doc_id", F.col("_x").alias("x")), labels)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x)) if len(x) else [], dtype=float)

    return features.withColumn("score", score("_x")).drop("_x").withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int"))
