"""Profiling: value frequencies, ranges, moments, distinct counts, quantiles.

A multi-field profile is one scan: each record is unpivoted into one
(field, value) row per profiled field and a single aggregate counts them,
instead of one scan and one shuffle per field.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, *cols: str) -> DataFrame:
    """Frequency of each value or tuple of ``cols``; NULL is a group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def unpivot_counts(df: DataFrame, fields: Mapping[str, Column], extra: Sequence[str] = ()) -> DataFrame:
    """Count (field, value) pairs of several fields in one pass.

    ``fields`` maps a field name to the text expression of its value;
    ``extra`` columns (e.g. a year) are carried into the grouping."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), expr.cast("string").alias("value"))
        for name, expr in fields.items()]))
    rows = df.select(*extra, pairs.alias("fv")).select("fv.field", *extra, "fv.value")
    return rows.groupBy("field", *extra, "value").agg(F.count(F.lit(1)).alias("n"))


def yearly_drift(counts: DataFrame, years: DataFrame) -> DataFrame:
    """How each field's values moved since the year before, from counts per (field,
    as_of_year, value) and the records ``n`` of each (as_of_year).

    ``missing_share`` is the share of records without a value, ``new_share`` that of
    values which the year before lacks, and ``distance`` half the sum of all absolute
    differences in share: 0 for the same distribution, 1 for one with no value in common.

    A value that vanished has no row in the later year. All shares of a year sum to 1,
    so what the vanished values held is 1 minus what the remaining ones held."""
    before = F.lag("as_of_year").over(Window.orderBy("as_of_year"))
    known = years.select("as_of_year", "n", before.alias("previous_year"))
    same_value = Window.partitionBy("field", "value").orderBy("as_of_year")
    share = F.col("count") / F.col("n")
    rows = counts.withColumnRenamed("n", "count").join(F.broadcast(known), "as_of_year").select(
        "field", "as_of_year", "n", "previous_year", "value", share.alias("share"),
        F.when(F.lag("as_of_year").over(same_value) == F.col("previous_year"), F.lag(share).over(same_value)).alias("held"))
    held = F.coalesce("held", F.lit(0.0))
    first = F.col("previous_year").isNull()
    return rows.groupBy("field", "as_of_year", "n", "previous_year").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("share")).otherwise(0.0)).alias("missing_share"),
        F.sum(F.when(F.col("held").isNull() & F.col("value").isNotNull(), F.col("share")).otherwise(0.0)).alias("new_share"),
        ((F.sum(F.abs(F.col("share") - held)) + 1 - F.sum(held)) / 2).alias("distance")).select(
        "field", "as_of_year", "n", "previous_year", "missing_share", F.when(~first, F.col("new_share")).alias("new_share"),
        F.when(~first, F.col("distance")).alias("distance"))


def numeric_range(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Minimum, maximum, row count and non-NULL count per column, one scan."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count(c).alias(f"{c}__n")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").cast("bigint").alias("min_value"),
                 F.col(f"{c}__max").cast("bigint").alias("max_value"), F.col("n_rows"),
                 F.col(f"{c}__n").alias("n_values"))
        for c in cols])).alias("r")).select("r.*")


def describe_numeric(df: DataFrame, col: str, by: str | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of
    ``col``; with ``by``, one row per group plus an all-rows row (``by``
    NULL), both from one aggregate via grouping sets."""
    aggs = [F.count(col).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("stddev"),
            F.min(col).alias("min"), F.max(col).alias("max")]
    if by is None:
        return df.agg(*aggs)
    return df.groupingSets([[F.col(by)], []], by).agg(*aggs)


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Row count and exact distinct count per column; NULL counts as a value
    (each value is wrapped in a struct, which is never NULL itself)."""
    cols = list(cols or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_distinct(F.struct(F.col(c))).alias(c) for c in cols])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("n_rows"), F.col(c).alias("n_distinct"))
        for c in cols])).alias("r")).select("r.*")


def quantiles(df: DataFrame, col: str, probs: Sequence[float], relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles, one row per probability.

    ``percentile_approx`` merges per-partition sketches, so the cost is one
    pass with bounded memory; its rank error is at most ``relative_error``
    times the row count. With error 0 the exact ``percentile_disc`` is used
    (a full sort, for small inputs)."""
    if relative_error <= 0:
        vals = F.array(*[F.percentile_disc(F.lit(p), F.col(col)) if hasattr(F, "percentile_disc")
                         else F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})") for p in probs])
    else:
        accuracy = int(round(1.0 / relative_error))
        vals = F.percentile_approx(col, list(probs), accuracy)
    return (df.agg(vals.alias("v"))
              .select(F.posexplode("v").alias("i", "value"))
              .select(F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
                      "value"))


def frequency_means(df: DataFrame, col: str) -> DataFrame:
    """Mean of the distinct values against the record-weighted mean.

    Values are counted first (one partial aggregate), then both means come
    from the small table of (value, count)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count(F.lit(1)).alias("n_values"),
                      F.avg(col).cast("double").alias("distinct_mean"),
                      (F.sum(F.col(col) * F.col("n")) / F.sum("n")).cast("double").alias("weighted_mean"))


def profile_dimensions(df: DataFrame, dims: Mapping[str, Column]) -> DataFrame:
    """Rows per value of each dimension (text), NULL its own value."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("value"))
        for name, expr in dims.items()]))
    return (df.select(pairs.alias("dv")).select("dv.*")
              .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n")))


def key_uniqueness(df: DataFrame, by: str, keys: Mapping[str, Sequence[Column]]) -> DataFrame:
    """Per ``by`` group: rows, distinct rows, and distinct tuples of each
    candidate key (NULL counts as a value)."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct(whole).alias("n_distinct_rows")]
    aggs += [F.count_distinct(F.struct(*cols)).alias(name) for name, cols in keys.items()]
    return df.groupBy(by).agg(*aggs)
