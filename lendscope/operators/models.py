"""Approval models: naive Bayes, logistic regression, linear SVM and a
random forest, fitted with ``pyspark.ml`` on distributed rows.

The comparison fits every model on one keyed 80/20 split; categories are
learned from the training part only. The fitted pipelines run as plain
``transform`` steps, so scoring many rows is one distributed job.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.features import category_pipeline, slot_names

COMPARE_NUMERIC = ("loan_amount", "applicant_income")
#: Training rows of one task, as ``spread_rows`` deals them.
ROWS_PER_TASK = 200_000
COMPARE_CATEGORIES = ("applicant_sex", "state_abbr", "race_ethnicity")


def spread_rows(rows: DataFrame, per_task: int = ROWS_PER_TASK, key: str = "record_id") -> DataFrame:
    """Training rows in parts of about ``per_task``. Fits that keep their rows in memory
    read them part by part, and a small part of a stored file can hold millions of rows,
    which take far more room as feature vectors. Few rows stay as they are."""
    n = rows.count()
    return rows.repartition(-(-n // per_task), key).sortWithinPartitions(key) if n > per_task else rows


def fit_pipeline(train: DataFrame, estimator, numeric: Sequence[str] = COMPARE_NUMERIC,
                 categorical: Sequence[str] = COMPARE_CATEGORIES) -> PipelineModel:
    """Index, encode and assemble features, then fit ``estimator``."""
    stages = category_pipeline(numeric, categorical) + [estimator]
    return Pipeline(stages=stages).fit(train)


def feature_names(model: PipelineModel, numeric: Sequence[str] = COMPARE_NUMERIC,
                  categorical: Sequence[str] = COMPARE_CATEGORIES) -> list[str]:
    return slot_names(model.stages[0], numeric, categorical)


def evaluate_auc(predictions: DataFrame, score_col: str = "probability", label: str = "label") -> float:
    """Exact area under the ROC curve (no binning of scores)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label,
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(predictions))


def evaluate_accuracy(predictions: DataFrame, label: str = "label") -> float:
    ev = MulticlassClassificationEvaluator(predictionCol="prediction", labelCol=label, metricName="accuracy")
    return float(ev.evaluate(predictions))


def evaluate_rmse(predictions: DataFrame, label: str = "label") -> float:
    ev = RegressionEvaluator(predictionCol="prediction", labelCol=label, metricName="rmse")
    return float(ev.evaluate(predictions))


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes; features must be non-negative."""
    return NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="label", featuresCol="features")


def logistic(max_iter: int = 5, elastic_net: float = 1.0, reg: float = 0.0) -> LogisticRegression:
    """Logistic regression; with ``reg`` 0 the elastic-net mix has no effect."""
    return LogisticRegression(maxIter=max_iter, elasticNetParam=elastic_net, regParam=reg,
                              labelCol="label", featuresCol="features")


def linear_svc(max_iter: int = 1, reg: float = 0.1) -> LinearSVC:
    """Linear SVM; it gives a margin (rawPrediction), not a probability."""
    return LinearSVC(maxIter=max_iter, regParam=reg, labelCol="label", featuresCol="features")


def random_forest() -> RandomForestRegressor:
    """Default random forest regressor on the 0/1 label."""
    return RandomForestRegressor(labelCol="label", featuresCol="features", seed=42)


def positive_probability(predictions: DataFrame, col: str = "probability") -> DataFrame:
    """Adds ``p_approved`` and ``p_denied`` from a probability vector."""
    arr = vector_to_array(F.col(col))
    return predictions.withColumn("p_approved", arr[1]).withColumn("p_denied", arr[0])


def log_odds(rows: DataFrame, model: PipelineModel, name: str, prior: bool = True) -> DataFrame:
    """``rows`` with ``name``: the log odds of approval that a naive Bayes pipeline gives to their fields.

    These are a sum with one term per field, and a field that ``rows`` lack adds nothing. So rows to
    be scored in all their pairings need only be scored once each: a pair has the sum of both sides,
    one of them taken without the ``prior``."""
    indexer, encoder, assembler, bayes = model.stages
    numeric = set(assembler.getInputCols()) - set(encoder.getOutputCols())
    absent = {c: F.lit(0.0) for c in numeric} | {c: F.lit(None).cast("string") for c in indexer.getInputCols()}
    scored = model.transform(rows.withColumns({c: v for c, v in absent.items() if c not in rows.columns}))
    raw, known = vector_to_array("rawPrediction"), 0.0 if prior else float(bayes.pi[1] - bayes.pi[0])
    return scored.select(*rows.columns, (raw[1] - raw[0] - known).alias(name))


def _last_stage(model):
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def coefficient_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """Weights of a fitted linear model (or a pipeline ending in one) by
    feature name, plus its intercept. The coefficient vector is small: one
    entry per feature slot."""
    m = _last_stage(model)
    rows = [(n, float(w)) for n, w in zip(names, m.coefficients.toArray())]
    rows.append(("(intercept)", float(m.intercept)))
    return spark.createDataFrame(rows, "feature_name string, coefficient double")


def naive_bayes_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """Log prior and log feature weights of a fitted naive Bayes model (or a
    pipeline ending in one), one row per (label, feature)."""
    m = _last_stage(model)
    pi = m.pi.toArray()
    theta = m.theta.toArray()
    # Class c of the fitted model is label value c (0 denied, 1 approved).
    rows = [(c, j, names[j], float(pi[c]), float(theta[c][j]))
            for c in range(len(pi)) for j in range(len(names))]
    return spark.createDataFrame(rows, "label int, feature_index int, feature_name string, "
                                       "log_prior double, log_theta double")


def tune_model(rows: DataFrame, estimator, grid: list, folds: int = 4, numeric: Sequence[str] = COMPARE_NUMERIC,
               categorical: Sequence[str] = COMPARE_CATEGORIES, score_col: str = "probability",
               fold_col: str = "fold") -> tuple[list[float], int, PipelineModel]:
    """Cross-validate ``estimator`` over a parameter ``grid`` by exact AUC.

    ``rows`` carry a ``fold_col`` in 0..folds-1 (see ``sampling.assign_folds``),
    so folds do not depend on partitioning. The feature stages are fitted once
    per fold, then all settings in parallel. Returns the mean AUC of each
    setting, the place of the best one (the first on a tie), and the pipeline
    with that setting fitted on every row."""
    totals = [0.0] * len(grid)
    for fold in range(folds):
        train, test = rows.where(F.col(fold_col) != fold), rows.where(F.col(fold_col) == fold)
        stages = Pipeline(stages=category_pipeline(numeric, categorical)).fit(train)
        train, test = stages.transform(train).cache(), stages.transform(test).cache()
        train.count(), test.count()
        with ThreadPoolExecutor(max_workers=len(grid)) as pool:
            aucs = pool.map(lambda setting: evaluate_auc(estimator.fit(train, setting).transform(test), score_col), grid)
            totals = [t + auc for t, auc in zip(totals, aucs)]
        train.unpersist()
        test.unpersist()
    best = totals.index(max(totals))
    return [t / folds for t in totals], best, fit_pipeline(rows, estimator.copy(grid[best]), numeric, categorical)


def save_model(model: PipelineModel, path: str) -> str:
    """Store a fitted pipeline, replacing any earlier version at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
