"""Model metrics as aggregates: exact AUC, accuracy and RMSE.

Exact AUC uses the average-rank identity: every positive earns one point
per negative scored below it and half a point per tied negative. Rows are
first counted per (group, score, label), so the ordered window that
accumulates negatives runs over distinct scores, not over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def auc(df: DataFrame, score: str, label: str, by: str | None = None, overall: bool = True) -> DataFrame:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``, with
    ties given half credit; NULL when a class is empty.

    With ``by``, one row per group and (if ``overall``) one row with ``by``
    NULL for all rows together, both from one counting aggregate via
    grouping sets."""
    keys = [by] if by else []
    sets = [[F.col(by), F.col(score)]] + ([[F.col(score)]] if overall else []) if by else [[F.col(score)]]
    counts = (df.select(*keys, score, label)
                .groupingSets(sets, *keys, score)
                .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
                     F.grouping_id().alias("_gid")))
    part = [F.col("_gid"), *[F.col(k) for k in keys]]
    w = Window.partitionBy(*part).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    credit = F.col("pos") * (F.coalesce(F.sum("neg").over(w), F.lit(0)) + 0.5 * F.col("neg"))
    per_score = counts.withColumn("_credit", credit)
    out = per_score.groupBy("_gid", *keys).agg(F.sum("_credit").alias("_c"), F.sum("pos").alias("n_pos"),
                                                F.sum("neg").alias("n_neg"))
    value = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                   F.col("_c") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return out.select(*keys, value.alias("auc"), "n_pos", "n_neg")


def accuracy(df: DataFrame, prediction: str | Column, label: str, by: str | None = None) -> DataFrame:
    """Share of rows whose prediction equals the label, per group and
    overall (``by`` NULL)."""
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    correct = F.count_if(pred == F.col(label))
    aggs = [(correct / F.count(F.lit(1))).cast("double").alias("accuracy"), F.count(F.lit(1)).alias("n")]
    if by is None:
        return df.agg(*aggs)
    return df.groupingSets([[F.col(by)], []], by).agg(*aggs)


def rmse(df: DataFrame, prediction: str | Column, label: str) -> DataFrame:
    """Root mean squared error of a numeric prediction, and the row count."""
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    return df.agg(F.sqrt(F.avg(F.pow(pred - F.col(label), 2))).alias("rmse"), F.count(F.lit(1)).alias("n"))
