"""Model jobs: features, naive Bayes weights, model fits and comparison,
tuning, metrics, sampling and the lender approval model."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import digits_int, state_fips, state_postal
from lendscope.operators import evaluation, features, models, sampling
from lendscope.operators.clean import filter_model_range
from lendscope.plans.cleaning import SQL_AMOUNT, SQL_STATE
from lendscope.session import run_dir
from lendscope.sources import tables

MODEL_INPUT = ("as_of_year", "action_taken", "loan_amount_000s", "applicant_income_000s", "state_code",
               "applicant_sex", "applicant_race_1", "applicant_ethnicity", "agency_code", "respondent_id")

# Category columns of the full-feature table, in block order.
ASSEMBLE_CATEGORIES = ("state_code", "as_of_year", "applicant_sex", "applicant_race_1", "applicant_ethnicity")


def _model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.model_rows(tables.applications(spark, data_dir, *MODEL_INPUT))


INDEX_CATEGORIES_SQL = f"""
WITH d AS (
  SELECT DISTINCT record_id, as_of_year, applicant_sex, applicant_race_1, applicant_ethnicity, agency_code,
         respondent_id, {SQL_STATE.format(c='state_code')} AS state_code
  FROM loan_applications
  WHERE action_taken IN (1, 2, 3) AND applicant_race_1 IN (1, 2, 3, 4, 5) AND applicant_ethnicity IN (1, 2)
    AND applicant_sex IN (1, 2) AND {SQL_AMOUNT.format(c='loan_amount_000s')} IS NOT NULL
    AND {SQL_AMOUNT.format(c='applicant_income_000s')} IS NOT NULL),
v AS (
  SELECT 'state_code' AS column_name, state_code AS value FROM d
  UNION ALL SELECT 'as_of_year', as_of_year::VARCHAR FROM d
  UNION ALL SELECT 'applicant_sex', applicant_sex::VARCHAR FROM d
  UNION ALL SELECT 'applicant_race_1', applicant_race_1::VARCHAR FROM d
  UNION ALL SELECT 'applicant_ethnicity', applicant_ethnicity::VARCHAR FROM d
  UNION ALL SELECT 'agency_code', agency_code::VARCHAR FROM d
  UNION ALL SELECT 'respondent_id', respondent_id FROM d),
c AS (SELECT column_name, value, count(*)::BIGINT AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::INTEGER AS category_index, n
FROM c
"""


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of every category value of the model columns."""
    rows = _model_table(spark, data_dir).withColumn("state_code", state_fips("state_code"))
    return features.index_categories(rows, ["state_code", "as_of_year", "applicant_sex", "applicant_race_1",
                                            "applicant_ethnicity", "agency_code", "respondent_id"])


def _assembled(spark: SparkSession, data_dir: str):
    rows = (_model_table(spark, data_dir).withColumn("state_code", state_fips("state_code"))
            .filter(F.col("state_code").isNotNull()))
    return features.assemble(rows, ["loan_amount", "applicant_income"], list(ASSEMBLE_CATEGORIES))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's vector: amount, income, then one indicator block per
    category column (state, year, sex, race, ethnicity)."""
    assembled, _ = _assembled(spark, data_dir)
    return assembled.select("record_id", vector_to_array("features").alias("features"), "label")


FIT_NAIVE_BAYES_SQL = f"""
WITH d AS (
  SELECT DISTINCT record_id, as_of_year, applicant_sex, applicant_race_1, applicant_ethnicity,
         {SQL_STATE.format(c='state_code')} AS state_code,
         {SQL_AMOUNT.format(c='loan_amount_000s')}::DOUBLE AS amt,
         {SQL_AMOUNT.format(c='applicant_income_000s')}::DOUBLE AS inc,
         CASE WHEN action_taken IN (1, 2) THEN 1 ELSE 0 END AS label
  FROM loan_applications
  WHERE action_taken IN (1, 2, 3) AND applicant_race_1 IN (1, 2, 3, 4, 5) AND applicant_ethnicity IN (1, 2)
    AND applicant_sex IN (1, 2)),
r AS (SELECT * FROM d WHERE amt IS NOT NULL AND inc IS NOT NULL AND state_code IS NOT NULL),
v AS (
  SELECT 1 AS blk, 'state_code' AS col, state_code AS value, label FROM r
  UNION ALL SELECT 2, 'as_of_year', as_of_year::VARCHAR, label FROM r
  UNION ALL SELECT 3, 'applicant_sex', applicant_sex::VARCHAR, label FROM r
  UNION ALL SELECT 4, 'applicant_race_1', applicant_race_1::VARCHAR, label FROM r
  UNION ALL SELECT 5, 'applicant_ethnicity', applicant_ethnicity::VARCHAR, label FROM r),
slots AS (
  SELECT blk, col, value, row_number() OVER (PARTITION BY blk ORDER BY count(*) DESC, value) AS pos
  FROM v GROUP BY blk, col, value),
idx AS (SELECT *, 2 + (SELECT count(*) FROM slots s2 WHERE s2.blk < slots.blk) + pos - 1 AS feature_index FROM slots),
classes AS (SELECT * FROM (VALUES (0), (1)) c(label)),
sums AS (
  SELECT c.label, 0 AS feature_index, 'loan_amount' AS feature_name,
         coalesce((SELECT sum(amt) FROM r WHERE r.label = c.label), 0) AS s FROM classes c
  UNION ALL SELECT c.label, 1, 'applicant_income',
         coalesce((SELECT sum(inc) FROM r WHERE r.label = c.label), 0) FROM classes c
  UNION ALL SELECT c.label, i.feature_index, i.col || '=' || i.value,
         (SELECT count(*) FROM v WHERE v.blk = i.blk AND v.value = i.value AND v.label = c.label)
  FROM classes c, idx i),
tot AS (SELECT label, sum(s) AS total FROM sums GROUP BY label),
dims AS (SELECT count(*) AS dd FROM (SELECT DISTINCT feature_index FROM sums))
SELECT s.label, s.feature_index::INTEGER AS feature_index, s.feature_name,
       ln(((SELECT count(*) FROM r WHERE r.label = s.label) + 1.0) / ((SELECT count(*) FROM r) + 2.0)) AS log_prior,
       ln((s.s + 1.0) / (t.total + (SELECT dd FROM dims))) AS log_theta
FROM sums s JOIN tot t USING (label)
"""


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on the full features: its log
    prior and log feature weights per (label, feature)."""
    assembled, names = _assembled(spark, data_dir)
    return models.naive_bayes_table(spark, models.naive_bayes(1.0).fit(assembled), names)


def compare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the model comparison: decided model-cohort records after
    2010 with amount and income inside the trimmed ranges; features amount,
    income, sex, postal state and the race-ethnicity cross."""
    apps = tables.applications(spark, data_dir, *MODEL_INPUT)
    rows = features.model_rows(apps).withColumn("loan_amount_000s", digits_int("loan_amount_000s")) \
        .withColumn("applicant_income_000s", digits_int("applicant_income_000s"))
    rows = filter_model_range(rows)
    return rows.select(
        "record_id", "label", "loan_amount", "applicant_income",
        F.col("applicant_sex").cast("string").alias("applicant_sex"),
        state_postal("state_code").alias("state_abbr"),
        F.concat_ws("-", F.col("applicant_race_1").cast("string"),
                    F.col("applicant_ethnicity").cast("string")).alias("race_ethnicity"))


def _split(spark: SparkSession, data_dir: str, seed: int = 42):
    rows = compare_rows(spark, data_dir)
    return sampling.train_test_split(rows, (0.8, 0.2), seed)


@contextmanager
def _cached_split(spark: SparkSession, data_dir: str, seed: int) -> Iterator[tuple[DataFrame, DataFrame, int, int]]:
    """Both parts, cached for as long as they are used, and their sizes."""
    train, test = (part.cache() for part in _split(spark, data_dir, seed))
    try:
        yield train, test, train.count(), test.count()
    finally:
        train.unpersist()
        test.unpersist()


def _holdout(model, test: DataFrame, score_col: str = "probability"):
    pred = model.transform(test)
    return models.evaluate_auc(pred, score_col), models.evaluate_accuracy(pred)


def fit_logistic(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Logistic regression (5 iterations, no penalty) on the comparison
    rows; hold-out AUC of the approval probability and the part sizes."""
    with _cached_split(spark, data_dir, seed) as (train, test, n_train, n_test):
        auc = models.evaluate_auc(models.fit_pipeline(train, models.logistic()).transform(test), "probability")
    return spark.createDataFrame([(auc, n_train, n_test)], "auc double, n_train bigint, n_test bigint")


def fit_linear_svc(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Linear SVM (regularisation 0.1, 1 iteration); hold-out AUC of its
    margin and accuracy of its sign."""
    with _cached_split(spark, data_dir, seed) as (train, test, n_train, n_test):
        auc, acc = _holdout(models.fit_pipeline(train, models.linear_svc()), test, "rawPrediction")
    return spark.createDataFrame([(auc, acc, n_train, n_test)],
                                 "auc double, accuracy double, n_train bigint, n_test bigint")


def fit_random_forest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Default random forest regressor on the 0/1 label; hold-out RMSE."""
    with _cached_split(spark, data_dir, seed) as (train, test, n_train, n_test):
        train, test = (part.withColumn("label", F.col("label").cast("double")) for part in (train, test))
        rmse = models.evaluate_rmse(models.fit_pipeline(train, models.random_forest()).transform(test))
    return spark.createDataFrame([(rmse, n_train, n_test)], "rmse double, n_train bigint, n_test bigint")


def compare_approval_models(spark: SparkSession, data_dir: str, seed: int = 42,
                            out_dir: str | None = None) -> DataFrame:
    """Naive Bayes, logistic regression and linear SVM on one shared split:
    hold-out AUC (probability; margin for the SVM), accuracy and part
    sizes. Each model's coefficients or parameters are stored as a table.
    The three models are fitted and evaluated concurrently over the cached
    split (each fit is itself a distributed job)."""
    out_dir = out_dir or run_dir(spark, "model_comparison")
    estimators = {
        "naive_bayes": (models.naive_bayes(), "probability"),
        "logistic_regression": (models.logistic(), "probability"),
        "linear_svm": (models.linear_svc(), "rawPrediction"),
    }

    def run(name: str, train: DataFrame, test: DataFrame) -> tuple:
        estimator, score_col = estimators[name]
        model = models.fit_pipeline(train, estimator)
        auc, acc = _holdout(model, test, score_col)
        names = models.feature_names(model)
        table = (models.naive_bayes_table(spark, model, names) if name == "naive_bayes"
                 else models.coefficient_table(spark, model, names))
        table.write.mode("overwrite").parquet(f"{out_dir}/parameters/{name}")
        return name, auc, acc

    with (_cached_split(spark, data_dir, seed) as (train, test, *sizes),
          ThreadPoolExecutor(max_workers=len(estimators)) as pool):
        results = [(*r, *sizes) for r in pool.map(lambda name: run(name, train, test), estimators)]
    return spark.createDataFrame(results, "model string, auc double, accuracy double, n_train bigint, n_test bigint")


def model_coefficients(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Weights and intercept of the logistic model fitted as in
    :func:`fit_logistic`, named by feature."""
    train, _ = _split(spark, data_dir, seed)
    model = models.fit_pipeline(train, models.logistic())
    return models.coefficient_table(spark, model, models.feature_names(model))


def tune_logistic_model(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 4,
                        out_dir: str | None = None) -> DataFrame:
    """Cross-validated AUC of logistic regression over regularisation
    {0.1, 0.01} x elastic-net {0, 0.5, 1}; folds are assigned by seed and
    key. The best setting is refitted on all rows and saved."""
    out_dir = out_dir or run_dir(spark, "tuned_logistic")
    rows = sampling.assign_folds(compare_rows(spark, data_dir), folds, seed).cache()
    lr = models.logistic(max_iter=10)
    # Of equal settings the first is chosen, so weaker penalties come first.
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1])
            .addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0]).build())
    grid.sort(key=lambda m: (m[lr.regParam], m[lr.elasticNetParam]))
    aucs, best, model = models.tune_model(rows, lr, grid, folds)
    rows.unpersist()
    models.save_model(model, f"{out_dir}/model")
    results = [(float(m[lr.regParam]), float(m[lr.elasticNetParam]), auc, i == best)
               for i, (m, auc) in enumerate(zip(grid, aucs))]
    return spark.createDataFrame(results,
                                 "reg_param double, elastic_net double, mean_auc double, best boolean")


# Stand-in scores for the metric jobs: decided records with a valid income.
SQL_SCORED = f"""
  SELECT DISTINCT record_id, as_of_year, CASE WHEN action_taken IN (1, 2) THEN 1 ELSE 0 END AS label,
         {SQL_AMOUNT.format(c='applicant_income_000s')} AS income
  FROM loan_applications WHERE action_taken IN (1, 2, 3)"""


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = tables.applications(spark, data_dir, "as_of_year", "action_taken", "applicant_income_000s")
    return (apps.filter(F.col("action_taken").isin(1, 2, 3))
                .select("as_of_year", F.when(F.col("action_taken").isin(1, 2), 1).otherwise(0).alias("label"),
                        digits_int("applicant_income_000s").alias("income"))
                .filter(F.col("income").isNotNull()))


EVALUATE_AUC_SQL = f"""
WITH s AS (SELECT * FROM ({SQL_SCORED}) WHERE income IS NOT NULL),
c AS (SELECT as_of_year, income, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY GROUPING SETS ((as_of_year, income), (income))),
g AS (SELECT DISTINCT as_of_year FROM c),
pairs AS (
  SELECT p.as_of_year, sum(p.pos * n.neg * CASE WHEN n.income < p.income THEN 1.0
                                                WHEN n.income = p.income THEN 0.5 ELSE 0 END) AS credit
  FROM c p JOIN c n ON p.as_of_year IS NOT DISTINCT FROM n.as_of_year GROUP BY p.as_of_year),
tot AS (SELECT as_of_year, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg FROM c GROUP BY as_of_year)
SELECT tot.as_of_year, CASE WHEN n_pos > 0 AND n_neg > 0 THEN credit / (n_pos::DOUBLE * n_neg) END AS auc,
       n_pos, n_neg
FROM tot JOIN pairs ON tot.as_of_year IS NOT DISTINCT FROM pairs.as_of_year
"""


def evaluate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of income as a stand-in approval score, per year and overall."""
    return evaluation.auc(_scored(spark, data_dir), "income", "label", by="as_of_year")


EVALUATE_ACCURACY_SQL = f"""
WITH s AS (SELECT * FROM ({SQL_SCORED}) WHERE income IS NOT NULL)
SELECT as_of_year, (count(*) FILTER (WHERE (income >= 50)::INT = label))::DOUBLE / count(*) AS accuracy,
       count(*)::BIGINT AS n
FROM s GROUP BY GROUPING SETS ((as_of_year), ())
"""


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the rule 'approve when income is at least 50', per year
    and overall."""
    pred = F.when(F.col("income") >= 50, 1).otherwise(0)
    return evaluation.accuracy(_scored(spark, data_dir), pred, "label", by="as_of_year").select(
        "as_of_year", "accuracy", "n")


EVALUATE_RMSE_SQL = f"""
WITH s AS (SELECT * FROM ({SQL_SCORED}) WHERE income IS NOT NULL)
SELECT sqrt(avg(power(least(income / 100.0, 1.0) - label, 2))) AS rmse, count(*)::BIGINT AS n FROM s
"""


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of min(income / 100, 1) as a stand-in prediction of approval."""
    pred = F.least(F.col("income") / 100.0, F.lit(1.0))
    return evaluation.rmse(_scored(spark, data_dir), pred, "label")


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.002, seed: int = 42) -> DataFrame:
    """A seeded sample of the applications, fixed by seed and record id."""
    apps = tables.applications(spark, data_dir, "as_of_year", "respondent_id", "action_taken")
    return sampling.sample_rows(apps, fraction, seed).select("record_id", "as_of_year", "respondent_id",
                                                             "action_taken")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each decided application's part, 'train' (80%) or 'test' (20%)."""
    apps = tables.applications(spark, data_dir, "action_taken").filter(F.col("action_taken").isin(1, 2, 3))
    return sampling.assign_parts(apps, (0.8, 0.2), seed).select("record_id", "part")
