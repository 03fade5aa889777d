"""Denial rates: approved, denied, total and rate per group.

Every report here is one conditional aggregate over distinct applications:
``count_if`` replaces the per-outcome self-joins, grouping sets build several
grains from one scan, and partial (map-side) aggregation means a lender or
state holding a large share of the rows never concentrates in one task.
Labels are attached after aggregating, to the small result only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.codes import FIXED_INCOME_CUTS
from lendscope.functions.columns import (
    band_of, cohort_condition, digits_int, is_approved, is_decided, is_denied, rate,
    state_fips, state_postal,
)


def rate_counts(policy: str) -> list[Column]:
    """Aggregate expressions counting approved and denied rows of a policy."""
    return [F.count_if(is_approved(policy)).alias("approved"),
            F.count_if(is_denied(policy)).alias("denied")]


def with_totals(df: DataFrame) -> DataFrame:
    """Adds ``total`` and ``denial_rate`` to approved/denied counts."""
    return (df.withColumn("total", F.col("approved") + F.col("denied"))
              .withColumn("denial_rate", rate("denied", "total")))


def denial_rate(df: DataFrame, by: Sequence[str | Column], policy: str = "decided",
                cohort: str | None = None) -> DataFrame:
    """Approved, denied, total and denial_rate per ``by`` group.

    Rows whose action the policy does not decide are dropped; ``cohort``
    restricts race, ethnicity and sex codes. The rate is
    denied / (approved + denied) over applications, never a mean of rates.
    """
    rows = df.filter(is_decided(policy))
    if cohort:
        rows = rows.filter(cohort_condition(cohort))
    return with_totals(rows.groupBy(*by).agg(*rate_counts(policy)))


GRAINS = {
    "year_state": ("as_of_year", "state_code"),
    "race_ethnicity": ("applicant_race_1", "applicant_ethnicity"),
    "year_state_race_ethnicity": ("as_of_year", "state_code", "applicant_race_1", "applicant_ethnicity"),
}


def denial_rate_grains(apps: DataFrame, policy: str = "decided", cohort: str = "rates",
                       grains: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Several report grains in one scan and one shuffle, via grouping sets.

    ``apps`` holds distinct applications with raw ``state_code``; the state
    is normalised to its padded FIPS code (missing or malformed codes form
    the NULL group). ``grouping_id`` tells a rolled-up column from a real
    NULL group, and names each row's grain.
    """
    grains = grains or GRAINS
    dims = ["as_of_year", "state_code", "applicant_race_1", "applicant_ethnicity"]
    rows = (apps.filter(is_decided(policy) & cohort_condition(cohort))
                .select("as_of_year", state_fips("state_code").alias("state_code"),
                        "applicant_race_1", "applicant_ethnicity", "action_taken"))
    sets = [[F.col(c) for c in cols] for cols in grains.values()]
    agg = rows.groupingSets(sets, *dims).agg(*rate_counts(policy), F.grouping_id().alias("_gid"))
    # grouping_id sets bit (n-1-i) when dims[i] is rolled up.
    names = F.lit(None).cast("string")
    for name, cols in grains.items():
        gid = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in cols)
        names = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(names)
    return with_totals(agg.withColumn("grain", names).drop("_gid")).select(
        "grain", *dims, "approved", "denied", "total", "denial_rate")


def denial_by_year_state(apps: DataFrame) -> DataFrame:
    """The flagship grain alone: per (year, padded state FIPS)."""
    return denial_rate(
        apps.filter(cohort_condition("rates")).withColumn("state_code", state_fips("state_code")),
        ["as_of_year", "state_code"], policy="decided")


def demographic_denial(apps: DataFrame, cuts: Sequence[int] = FIXED_INCOME_CUTS) -> DataFrame:
    """Per-year rates by sex, race, ethnicity and income band in one pass.

    Under the ``with_preapproval`` policy each record is unpivoted into one
    (field, category) row per field whose own cohort it belongs to, so each
    field filters only on itself; one aggregate then serves all four reports.
    """
    policy = "with_preapproval"
    income = digits_int("applicant_income_000s")
    sex = F.when(F.col("applicant_sex").isin(1, 2, 4), F.col("applicant_sex"))
    race = F.when(F.col("applicant_race_1").isin(1, 2, 3, 4, 5, 7), F.col("applicant_race_1"))
    eth = F.when(F.col("applicant_ethnicity").isin(1, 2, 4), F.col("applicant_ethnicity"))
    band = band_of(income, cuts)
    rows = (apps.filter(is_decided(policy))
                .select("as_of_year", "action_taken",
                        F.explode(F.array(
                            F.struct(F.lit("sex").alias("field"), sex.alias("category")),
                            F.struct(F.lit("race").alias("field"), race.alias("category")),
                            F.struct(F.lit("ethnicity").alias("field"), eth.alias("category")),
                            F.struct(F.lit("income_band").alias("field"), band.alias("category")),
                        )).alias("fc"))
                .select("as_of_year", "action_taken", "fc.field", "fc.category")
                .filter(F.col("category").isNotNull()))
    out = with_totals(rows.groupBy("field", "as_of_year", "category").agg(*rate_counts(policy)))
    return out.select("field", "as_of_year", F.col("category").cast("int").alias("category"),
                      "approved", "denied", "total", "denial_rate")


def state_denial_map(apps: DataFrame) -> DataFrame:
    """Rate per (year, known state) under ``with_preapproval``, no cohort,
    keeping only rates strictly between 0 and 1 (the map's colour scale)."""
    rows = apps.withColumn("state_abbr", state_postal("state_code")).filter(F.col("state_abbr").isNotNull())
    r = denial_rate(rows, ["as_of_year", "state_abbr"], policy="with_preapproval")
    return (r.filter((F.col("denial_rate") > 0) & (F.col("denial_rate") < 1))
             .select("as_of_year", "state_abbr", "denial_rate"))


def report_coverage(report: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Report rows per value of each dimension, fewest first, to expose gaps."""
    sets = [[F.col(d)] for d in dims]
    agg = report.groupingSets(sets, *dims).agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid"))
    dim_name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = sum(1 << (len(dims) - 1 - j) for j in range(len(dims)) if j != i)
        dim_name = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dim_name)
        value = F.when(F.col("_gid") == gid, F.col(d).cast("string")).otherwise(value)
    return (agg.select(dim_name.alias("dimension"), value.alias("value"), "rows")
               .orderBy("rows", "dimension", "value"))


def pivot_rates(rates_df: DataFrame, field_col: str, values: dict[int, str],
                index: str = "as_of_year") -> DataFrame:
    """One row per ``index`` and one rate column per category value."""
    p = rates_df.groupBy(index).pivot(field_col, list(values)).agg(F.first("denial_rate"))
    return p.select(index, *[F.col(str(k)).alias(v) for k, v in values.items()])


def sex_rate_pivot(apps: DataFrame) -> DataFrame:
    """Rates per year for male, female and not-applicable sex, side by side."""
    r = denial_rate(apps, ["as_of_year", "applicant_sex"], policy="with_preapproval", cohort="sex")
    return pivot_rates(r, "applicant_sex", {1: "male", 2: "female", 4: "not_applicable"})


def share_of_total(counts: DataFrame, n_col: str = "n") -> DataFrame:
    """Each row's fraction of the whole table's ``n``.

    The grand total comes from an un-partitioned window over the already
    aggregated rows, whose number is bounded by the group domain."""
    total = F.sum(n_col).over(Window.partitionBy())
    return counts.withColumn("fraction", F.col(n_col) / total)


def group_share(apps: DataFrame) -> DataFrame:
    """Fraction of decided rates-cohort applications per (year, state, race, ethnicity)."""
    dims = ["as_of_year", "state_code", "applicant_race_1", "applicant_ethnicity"]
    counts = (apps.filter(is_decided("decided") & cohort_condition("rates"))
                  .withColumn("state_code", state_fips("state_code"))
                  .groupBy(*dims).agg(F.count(F.lit(1)).alias("n")))
    return share_of_total(counts)


def lender_denial_rates(apps: DataFrame) -> DataFrame:
    """Rate per (lender id, agency, year); the hot lender is just one group,
    pre-aggregated map-side before the shuffle."""
    return denial_rate(apps, ["respondent_id", "agency_code", "as_of_year"], policy="decided")


def clustered_rates(apps: DataFrame, by: Sequence[str], cluster: Column, groups: int = 20) -> DataFrame:
    """Denial rate per ``by`` group with its standard error and 95% interval, where
    applications of the same ``cluster`` may share their outcome.

    Clusters are dealt into ``groups`` by their hash, and the rate is taken again
    without each of them (a jackknife). One pass counts applications per group; what
    follows sees at most ``groups`` rows per rate. The error is NULL if all
    applications fall in one of them."""
    dealt = F.conv(F.substring(F.md5(cluster), 1, 8), 16, 10).cast("long") % groups
    counts = apps.where(is_decided("decided")).groupBy(*by, dealt.alias("part")).agg(*rate_counts("decided"))
    whole = with_totals(counts.groupBy(*by).agg(
        F.sum("approved").alias("approved"), F.sum("denied").alias("denied"),
        F.collect_list(F.struct("denied", (F.col("approved") + F.col("denied")).alias("total"))).alias("parts")))
    without = lambda p: (F.col("denied") - p["denied"]) / (F.col("total") - p["total"])
    squares = F.aggregate("parts", F.lit(0.0), lambda s, p: s + (without(p) - F.col("denial_rate")) ** 2)
    error = F.when(F.size("parts") > 1, F.sqrt(squares * ((groups - 1) / groups)))
    rates = whole.withColumn("std_error", error)
    return rates.select(*by, "total", "denied", "denial_rate", "std_error",
                        F.greatest(F.lit(0.0), F.col("denial_rate") - 1.96 * F.col("std_error")).alias("lower"),
                        F.least(F.lit(1.0), F.col("denial_rate") + 1.96 * F.col("std_error")).alias("upper"))


def lender_market_share(apps: DataFrame) -> DataFrame:
    """Each lender's share of the decided applications of a (year, known
    state), with its own denial rate there. Counts are partial aggregates;
    the share divides by a window total over the lenders of one
    (year, state), a group bounded by the number of lenders."""
    rows = apps.withColumn("state_abbr", state_postal("state_code")).filter(F.col("state_abbr").isNotNull())
    per_lender = denial_rate(rows, ["as_of_year", "state_abbr", "respondent_id", "agency_code"], policy="decided")
    market = Window.partitionBy("as_of_year", "state_abbr")
    return per_lender.select("as_of_year", "state_abbr", "respondent_id", "agency_code",
                             F.col("total").alias("n"), (F.col("total") / F.sum("total").over(market)).alias("share"),
                             "denial_rate")


def income_counts(apps: DataFrame, policy: str = "with_preapproval") -> DataFrame:
    """Approved and denied applications per year and exact income."""
    rows = apps.filter(is_decided(policy)).withColumn("income", digits_int("applicant_income_000s"))
    return rows.filter("income IS NOT NULL").groupBy("as_of_year", "income").agg(*rate_counts(policy))


def income_cuts(counts: DataFrame, probs: Sequence[float]) -> list[int]:
    """Income quantiles over all applications of :func:`income_counts`, in order.

    Exact, from how often each income occurs: the state has one entry per
    different income in whole thousands, not one per application."""
    found = counts.agg(F.percentile("income", list(probs), F.col("approved") + F.col("denied"))).first()[0]
    return [math.ceil(c) for c in found or []]


def income_band_denial(counts: DataFrame, cuts: Sequence[int]) -> DataFrame:
    """Rate per (year, income band) with given cuts, from :func:`income_counts`;
    ``lower_cut`` is the band's inclusive lower bound (NULL for the lowest band)."""
    r = with_totals(counts.groupBy("as_of_year", band_of("income", cuts).cast("int").alias("band"))
                    .agg(F.sum("approved").alias("approved"), F.sum("denied").alias("denied")))
    lower = F.element_at(F.array(F.lit(None).cast("int"), *[F.lit(c) for c in cuts]), (F.col("band") / 10).cast("int"))
    return r.select("as_of_year", "band", lower.alias("lower_cut"), "approved", "denied", "total", "denial_rate")
