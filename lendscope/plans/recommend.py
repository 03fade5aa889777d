"""Approval model training and lender recommendation jobs.

The approval model is a naive Bayes pipeline over amount, income, state,
year, sex, race, ethnicity, agency and lender id, trained on the approval
training table. It is saved with its scoring grid under a shared folder;
scoring jobs load it once and score whole request tables in one plan.

The scores describe past decisions without controls: they support the
study of lending patterns and are not for deciding credit.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from lendscope import __version__
from lendscope.operators import models, recommend, sampling
from lendscope.operators.clean import valid_requests_in_thousands
from lendscope.operators.lenders import lender_names
from lendscope.plans.cleaning import SQL_STATE
from lendscope.plans.lenders import BUILD_TRAINING_TABLE_SQL, TRAINING_FIELDS, training_table
from lendscope.session import shared_dir
from lendscope.sources import tables
from lendscope.sources.writers import write_csv

APPROVAL_NUMERIC = ("loan_amount", "applicant_income")
APPROVAL_CATEGORIES = ("state_abbr", "as_of_year", "applicant_sex", "applicant_race_1", "applicant_ethnicity",
                       "agency_code", "respondent_id")


def _path(spark: SparkSession, path: str):
    """A folder's path and the file system that holds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def stored_files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of change of a stored table's files."""
    found, fs = _path(spark, path)
    return sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in fs.listStatus(found))


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the approval model trained on the tables now in ``data_dir``
    with the current feature layout and library version; a change to any of
    them gives a new folder, so an outdated model is never reused."""
    files = [f for t in (tables.APPLICATIONS, tables.PANEL)
             for f in stored_files(spark, tables.table_path(data_dir, t))]
    spec = "|".join([data_dir.rstrip("/"), *files, __version__, *APPROVAL_NUMERIC, *APPROVAL_CATEGORIES])
    tag = hashlib.sha1(spec.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/approval_model/{tag}"


def train_lender_approval_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                k: int = 20, seed: int = 42) -> DataFrame:
    """Build the training table, fit the naive Bayes approval model on 80%
    and record its hold-out AUC, refit on all rows, save it with the top-k
    lender-by-year scoring grid, and return the grid."""
    model_dir = model_dir or default_model_dir(spark, data_dir)
    panel = tables.panel(spark, data_dir)
    training = training_table(tables.applications(spark, data_dir, *TRAINING_FIELDS), panel).cache()
    training.count()  # fills the cache before two fits read it at once
    train, test = sampling.train_test_split(training, (0.8, 0.2), seed)

    def held_out_auc() -> float:
        held = models.fit_pipeline(train, models.naive_bayes(), APPROVAL_NUMERIC, APPROVAL_CATEGORIES)
        return models.evaluate_auc(held.transform(test))

    # The hold-out fit and the fit on all rows are independent jobs over
    # the cached table; run them concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        auc_future = pool.submit(held_out_auc)
        full = models.fit_pipeline(training, models.naive_bayes(), APPROVAL_NUMERIC, APPROVAL_CATEGORIES)
        auc = auc_future.result()
    models.save_model(full, f"{model_dir}/model")
    grid = recommend.lender_year_grid(training, lender_names(panel), k)
    grid.write.mode("overwrite").parquet(f"{model_dir}/grid")
    write_csv(spark.read.parquet(f"{model_dir}/grid"), f"{model_dir}/grid_csv", single_file=True)
    spark.createDataFrame([(auc,)], "holdout_auc double").write.mode("overwrite").json(f"{model_dir}/metrics")
    training.unpersist()
    return spark.read.parquet(f"{model_dir}/grid")


TRAIN_LENDER_APPROVAL_MODEL_SQL = f"""
WITH t AS ({BUILD_TRAINING_TABLE_SQL}),
top AS (SELECT respondent_id, agency_code, count(*) AS n FROM t GROUP BY ALL
        ORDER BY n DESC, respondent_id, agency_code LIMIT 20),
names AS (SELECT respondent_id, agency_code,
                 arg_max(trim(respondent_name), (panel_year, trim(respondent_name))) AS respondent_name
          FROM lender_panel GROUP BY ALL)
SELECT top.respondent_id, top.agency_code, names.respondent_name, y.as_of_year
FROM top JOIN names USING (respondent_id, agency_code) CROSS JOIN (SELECT DISTINCT as_of_year FROM t) y
"""


def load_approval_model(spark: SparkSession, data_dir: str, model_dir: str | None = None):
    """The saved model and its grid. They are trained first if absent, and
    only then: any other failure to read them is raised."""
    model_dir = model_dir or default_model_dir(spark, data_dir)
    finished, fs = _path(spark, f"{model_dir}/metrics/_SUCCESS")  # written last
    if not fs.exists(finished):
        train_lender_approval_model(spark, data_dir, model_dir)
    return models.load_model(f"{model_dir}/model"), spark.read.parquet(f"{model_dir}/grid")


def _valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.distinct_records(tables.requests(spark, data_dir), key="applicant_id")
    return valid_requests_in_thousands(reqs)


EXPAND_APPLICANTS_SQL = f"""
WITH grid AS ({TRAIN_LENDER_APPROVAL_MODEL_SQL}),
r AS (SELECT DISTINCT applicant_id, {SQL_STATE.format(c='state_code')} AS state_code, income, loan_amount,
             applicant_sex, applicant_race_1, applicant_ethnicity FROM applicant_requests),
v AS (SELECT r.* FROM r JOIN state_shapes s ON s.statefp = r.state_code AND s.region <> '9'
      WHERE income > 0 AND loan_amount > 0 AND applicant_sex IN (1, 2) AND applicant_race_1 IN (1, 2, 3, 4, 5)
        AND applicant_ethnicity IN (1, 2))
SELECT v.applicant_id, g.respondent_id, g.agency_code, g.as_of_year, v.state_code,
       v.income / 1000.0 AS income_000s, v.loan_amount / 1000.0 AS loan_amount_000s,
       v.applicant_sex, v.applicant_race_1, v.applicant_ethnicity
FROM v CROSS JOIN grid g
"""


# Reference SQL for scoring: the multinomial naive Bayes model in closed form
# (smoothing 1) from the training table, applied to every valid request and
# grid row. A category never seen in training adds nothing. Summation
# order differs from the model's, so results agree to about 1e-10.
_CATEGORY_TEXT = {"state_abbr": "state_abbr", "as_of_year": "as_of_year::VARCHAR",
                  "applicant_sex": "applicant_sex::VARCHAR", "applicant_race_1": "applicant_race_1::VARCHAR",
                  "applicant_ethnicity": "applicant_ethnicity::VARCHAR", "agency_code": "agency_code::VARCHAR",
                  "respondent_id": "respondent_id"}

SCORE_APPLICANTS_SQL = f"""
WITH t AS ({BUILD_TRAINING_TABLE_SQL}),
grid AS ({TRAIN_LENDER_APPROVAL_MODEL_SQL}),
cls AS (SELECT * FROM (VALUES (0), (1)) c(label)),
cats AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, {e} AS value, label FROM t" for c, e in _CATEGORY_TEXT.items())}),
vocab AS (SELECT DISTINCT col, value FROM cats),
dims AS (SELECT 2 + count(*) AS dd FROM vocab),
cnt AS (SELECT v.col, v.value, c.label, coalesce(k.s, 0) AS s
        FROM vocab v CROSS JOIN cls c
        LEFT JOIN (SELECT col, value, label, count(*) AS s FROM cats GROUP BY ALL) k
          ON k.col = v.col AND k.value = v.value AND k.label = c.label),
tot AS (SELECT c.label, coalesce(count(t.label), 0) AS n_c, coalesce(sum(t.loan_amount), 0) AS s_amt,
               coalesce(sum(t.applicant_income), 0) AS s_inc
        FROM cls c LEFT JOIN t ON t.label = c.label GROUP BY c.label),
base AS (SELECT label, ln((n_c + 1.0) / ((SELECT count(*) FROM t) + 2.0)) AS prior,
                ln((s_amt + 1.0) / (s_amt + s_inc + {len(_CATEGORY_TEXT)} * n_c + dd)) AS th_amt,
                ln((s_inc + 1.0) / (s_amt + s_inc + {len(_CATEGORY_TEXT)} * n_c + dd)) AS th_inc,
                s_amt + s_inc + {len(_CATEGORY_TEXT)} * n_c + dd AS denom
         FROM tot, dims),
w AS (SELECT cnt.col, cnt.value, cnt.label, ln((cnt.s + 1.0) / base.denom) AS theta
      FROM cnt JOIN base USING (label)),
r AS (SELECT DISTINCT applicant_id, {SQL_STATE.format(c='state_code')} AS state_code, income, loan_amount,
             applicant_sex, applicant_race_1, applicant_ethnicity FROM applicant_requests),
v AS (SELECT r.*, s.stusps AS state_abbr FROM r JOIN state_shapes s ON s.statefp = r.state_code AND s.region <> '9'
      WHERE income > 0 AND loan_amount > 0 AND applicant_sex IN (1, 2) AND applicant_race_1 IN (1, 2, 3, 4, 5)
        AND applicant_ethnicity IN (1, 2)),
p AS (SELECT v.applicant_id, v.state_abbr, v.income / 1000.0 AS inc, v.loan_amount / 1000.0 AS amt,
             v.applicant_sex, v.applicant_race_1, v.applicant_ethnicity,
             g.respondent_id, g.agency_code, g.as_of_year
      FROM v CROSS JOIN grid g),
scored AS (
  SELECT p.applicant_id, p.respondent_id, p.agency_code, p.as_of_year, b.label,
         b.prior + p.amt * b.th_amt + p.inc * b.th_inc
         {" ".join(f"+ coalesce(w{i}.theta, 0)" for i in range(len(_CATEGORY_TEXT)))} AS joint
  FROM p CROSS JOIN base b
  {" ".join(f"LEFT JOIN w w{i} ON w{i}.label = b.label AND w{i}.col = '{c}' AND w{i}.value = p.{e}"
            for i, (c, e) in enumerate(_CATEGORY_TEXT.items()))})
SELECT applicant_id, respondent_id, agency_code, as_of_year,
       1.0 / (1.0 + exp(max(joint) FILTER (WHERE label = 0) - max(joint) FILTER (WHERE label = 1))) AS p_approved,
       1.0 / (1.0 + exp(max(joint) FILTER (WHERE label = 1) - max(joint) FILTER (WHERE label = 0))) AS p_denied
FROM scored GROUP BY applicant_id, respondent_id, agency_code, as_of_year
"""


def expand_applicants(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every valid request paired with every lender-year row of the grid."""
    _, grid = load_approval_model(spark, data_dir, model_dir)
    pairs = recommend.expand_applicants(_valid_requests(spark, data_dir), grid)
    return pairs.select("applicant_id", "respondent_id", "agency_code", "as_of_year", "state_code", "income_000s",
                        "loan_amount_000s", "applicant_sex", "applicant_race_1", "applicant_ethnicity")


def scored_requests(spark: SparkSession, requests: DataFrame, model, grid) -> DataFrame:
    """Approval probability of each (valid request, lender, year)."""
    scored = recommend.score_pairs(recommend.scoring_features(requests), model, grid)
    return scored.select("applicant_id", "respondent_id", "agency_code", "respondent_name", "as_of_year",
                         "p_approved", "p_denied")


def score_applicants(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Approval probabilities for every valid request, lender and year."""
    model, grid = load_approval_model(spark, data_dir, model_dir)
    return scored_requests(spark, _valid_requests(spark, data_dir), model, grid).select(
        "applicant_id", "respondent_id", "agency_code", "as_of_year", "p_approved", "p_denied")


def recommend_lenders(spark: SparkSession, data_dir: str, model_dir: str | None = None, top: int = 5) -> DataFrame:
    """For every valid request, the ``top`` grid lenders by peak approval
    probability over the years."""
    model, grid = load_approval_model(spark, data_dir, model_dir)
    scores = scored_requests(spark, _valid_requests(spark, data_dir), model, grid)
    ranked = recommend.rank_lenders(recommend.peak_by_lender(scores), top)
    return ranked.select("applicant_id", "rank", "respondent_id", "agency_code", "respondent_name",
                         "peak_probability")


def lender_trends(spark: SparkSession, data_dir: str, model_dir: str | None = None, top: int = 3) -> DataFrame:
    """Yearly probabilities and peak of each request's top lenders."""
    model, grid = load_approval_model(spark, data_dir, model_dir)
    scores = scored_requests(spark, _valid_requests(spark, data_dir), model, grid)
    return recommend.lender_trends(scores, top)


def compare_demographics(spark: SparkSession, data_dir: str, model_dir: str | None = None, top: int = 5) -> DataFrame:
    """How each recommended lender's approval probability would change if only
    the applicant's sex, race or ethnicity were different."""
    model, grid = load_approval_model(spark, data_dir, model_dir)
    requests = _valid_requests(spark, data_dir)
    ranked = recommend.rank_lenders(recommend.peak_by_lender(scored_requests(spark, requests, model, grid)), top)
    varied = recommend.score_requests(recommend.scoring_features(recommend.vary_demographics(requests)), model)
    pairs = recommend.pair_recommended(ranked, varied, recommend.score_grid(grid, model))
    return recommend.compare_demographics(recommend.pair_probability(pairs))
