"""Seeded sampling and splitting decided by each record's key.

``DataFrame.sample`` and ``randomSplit`` draw per partition, so their result
changes with the partitioning. Hashing (seed, key) to a uniform number gives
the same sample or split wherever a record lands, on any cluster size, and
costs one column expression (no shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def key_uniform(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the key: 53 bits of the
    64-bit xxHash of (seed, key)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed), k).bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | None = "record_id") -> DataFrame:
    """Sample without replacement: each row kept with probability
    ``fraction``. With ``key`` the decision depends on the seed and key
    alone; without it Spark's partition-local sampler is used."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(key_uniform(key, seed) < fraction)


def assign_parts(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                 key: str = "record_id", names: Sequence[str] = ("train", "test"),
                 col: str = "part") -> DataFrame:
    """Label each row with one part, chosen with the given weights by the
    seed and the row's key; parts are disjoint and cover every row."""
    total = float(sum(weights))
    u = key_uniform(key, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    part = F.lit(names[-1])
    for b, name in reversed(list(zip(bounds, names[:-1]))):
        part = F.when(u < b, F.lit(name)).otherwise(part)
    return df.withColumn(col, part)


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                     key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test parts by weight and seed."""
    parts = assign_parts(df, weights, seed, key)
    return (parts.filter(F.col("part") == "train").drop("part"),
            parts.filter(F.col("part") == "test").drop("part"))


def assign_folds(df: DataFrame, folds: int, seed: int, key: str = "record_id", col: str = "fold") -> DataFrame:
    """A cross-validation fold 0..folds-1 per row, fixed by seed and key."""
    return df.withColumn(col, F.least(F.floor(key_uniform(key, seed) * folds), F.lit(folds - 1)).cast("int"))
