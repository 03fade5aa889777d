"""Lender recommendations for whole tables of applicants.

Every valid request is paired with each (lender, year) row of the scoring
grid, and lenders are ranked by their peak approval probability over the
years. The saved approval pipeline scores requests and grid rows once each;
their pairs only add up both scores. Requests are shuffled once,
by applicant and before they multiply; the grid (the top ``k`` lenders times
the years of the data) is broadcast to them, and ranking needs no further
shuffle.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.codes import STATE_FIPS_TO_POSTAL
from lendscope.functions.columns import literal_map
from lendscope.operators.lenders import sized_broadcast, top_by_count
from lendscope.operators.models import log_odds

GRID_FIELDS = ("respondent_id", "agency_code", "respondent_name", "as_of_year")


def lender_year_grid(training: DataFrame, names: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` lenders with most training rows (ties by id, then agency)
    times every year present in the training rows, with each lender's name.

    Both sides are bounded (``k`` rows and the distinct years), so their
    product is a small broadcast nested-loop join."""
    counts = training.groupBy("respondent_id", "agency_code").agg(F.count(F.lit(1)).alias("n"))
    top = top_by_count(counts, k, [F.col("respondent_id"), F.col("agency_code")])
    years = training.select("as_of_year").distinct()
    keys = ["respondent_id", "agency_code"]
    named = names.join(F.broadcast(top.select(*keys)), keys)
    lenders = top.join(F.broadcast(named), keys, "left")
    return lenders.join(F.broadcast(years), how="cross").select(*GRID_FIELDS)


def spread_by_applicant(requests: DataFrame) -> DataFrame:
    """Requests in as many tasks as the session shuffles to, for steps that multiply them."""
    return requests.repartition(int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")), "applicant_id")


def expand_applicants(requests: DataFrame, grid: DataFrame) -> DataFrame:
    """Every request paired with every grid row (requests x grid rows).

    Requests are spread by applicant before they multiply; an applicant's
    pairs stay together."""
    return spread_by_applicant(requests).join(sized_broadcast(grid), how="cross")


def scoring_features(requests: DataFrame) -> DataFrame:
    """Columns the approval pipeline reads, from requests."""
    return (requests.withColumn("loan_amount", F.col("loan_amount_000s"))
                 .withColumn("applicant_income", F.col("income_000s"))
                 .withColumn("state_abbr", F.try_element_at(literal_map(STATE_FIPS_TO_POSTAL), F.col("state_code"))))


def score_requests(requests: DataFrame, model) -> DataFrame:
    """Requests (with the columns the pipeline reads) and ``request_odds``, their part of the log odds of approval."""
    return log_odds(requests, model, "request_odds")


def score_grid(grid: DataFrame, model) -> DataFrame:
    """The grid with ``grid_odds``, what each lender and year adds to a request's log odds."""
    return log_odds(grid.select(*GRID_FIELDS), model, "grid_odds", prior=False)


def pair_probability(pairs: DataFrame) -> DataFrame:
    """Adds ``p_approved`` and ``p_denied`` to pairs of scored requests and grid rows."""
    odds = F.col("request_odds") + F.col("grid_odds")
    return pairs.withColumns({"p_approved": 1 / (1 + F.exp(-odds)), "p_denied": 1 / (1 + F.exp(odds))})


def score_pairs(requests: DataFrame, model, grid: DataFrame) -> DataFrame:
    """Every request paired with every grid row, with its probabilities."""
    return pair_probability(expand_applicants(score_requests(requests, model), score_grid(grid, model)))


def peak_by_lender(scores: DataFrame) -> DataFrame:
    """Each applicant's peak approval probability per lender over the years."""
    return (scores.groupBy("applicant_id", "respondent_id", "agency_code", "respondent_name")
                  .agg(F.max("p_approved").alias("peak_probability")))


def rank_lenders(peaks: DataFrame, top: int = 5) -> DataFrame:
    """Per applicant, lenders by peak probability (ties by id, then agency),
    ranks 1..top."""
    w = Window.partitionBy("applicant_id").orderBy(F.col("peak_probability").desc(), "respondent_id", "agency_code")
    return (peaks.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top))


#: Every combination of the demographic codes that a valid request can have.
DEMOGRAPHICS = {"applicant_sex": (1, 2), "applicant_race_1": (1, 2, 3, 4, 5), "applicant_ethnicity": (1, 2)}


def vary_demographics(requests: DataFrame) -> DataFrame:
    """Each request with every combination of DEMOGRAPHICS. ``own`` marks the codes
    of the request itself; all other columns are as requested."""
    combinations = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(DEMOGRAPHICS, codes)])
                             for codes in product(*DEMOGRAPHICS.values())])
    varied = spread_by_applicant(requests).withColumn("_codes", F.explode(combinations))
    own = reduce(and_, [F.col(c) == F.col(f"_codes.{c}") for c in DEMOGRAPHICS])
    return varied.withColumn("own", own).withColumns({c: F.col(f"_codes.{c}") for c in DEMOGRAPHICS}).drop("_codes")


def pair_recommended(recommended: DataFrame, requests: DataFrame, grid: DataFrame) -> DataFrame:
    """Requests paired with every year of the lenders recommended to their applicant.
    Both come partitioned by applicant, so neither is shuffled again. Requests may have been
    multiplied beyond what their stored size tells, so they must not be broadcast."""
    lenders = recommended.select("applicant_id", "respondent_id", "agency_code").hint("merge")
    return lenders.join(requests.hint("merge"), "applicant_id").join(sized_broadcast(grid), ["respondent_id", "agency_code"])


def compare_demographics(scores: DataFrame) -> DataFrame:
    """Peak approval probability over the years for each applicant, lender and
    combination of codes, and its difference from that of the applicant's own."""
    keys = ["applicant_id", "respondent_id", "agency_code"]
    peaks = scores.groupBy(*keys, *DEMOGRAPHICS, "own").agg(F.max("p_approved").alias("peak_probability"))
    own_peak = F.max(F.when(F.col("own"), F.col("peak_probability"))).over(Window.partitionBy(*keys))
    return peaks.withColumn("difference", F.col("peak_probability") - own_peak)


def lender_trends(scores: DataFrame, top: int = 3) -> DataFrame:
    """Yearly probabilities of each applicant's ``top`` lenders with their
    peak. Both windows (per lender and per applicant) use the partitioning by
    applicant that the scores come with."""
    lender_w = Window.partitionBy("applicant_id", "respondent_id", "agency_code")
    with_peak = scores.withColumn("peak_probability", F.max("p_approved").over(lender_w))
    rank_w = Window.partitionBy("applicant_id").orderBy(F.col("peak_probability").desc(), "respondent_id",
                                                       "agency_code")
    ranked = with_peak.withColumn("rank", F.dense_rank().over(rank_w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select(
        "applicant_id", "rank", "respondent_id", "agency_code", "as_of_year",
        F.col("p_approved").alias("probability"), "peak_probability")
