"""Feature preparation for the approval models.

Categories are indexed by one multi-column ``StringIndexer`` (one pass for
all columns; most frequent value first, ties by value text), one-hot
encoded and assembled after the unscaled amount and income. Indexers keep
unseen values (``handleInvalid="keep"``), so scoring a category never seen
in training does not fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import cohort_condition, digits_int


def model_rows(apps: DataFrame) -> DataFrame:
    """Decided records (actions 1-3) of the model cohort with valid amount
    and income; ``label`` is 1 for approved (1-2), 0 for denied (3)."""
    rows = apps.filter(F.col("action_taken").isin(1, 2, 3) & cohort_condition("model"))
    return (rows.withColumn("loan_amount", digits_int("loan_amount_000s").cast("double"))
                .withColumn("applicant_income", digits_int("applicant_income_000s").cast("double"))
                .dropna(subset=["loan_amount", "applicant_income"])
                .withColumn("label", F.when(F.col("action_taken").isin(1, 2), 1).otherwise(0)))


def index_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, each value's index by decreasing record count (ties by
    value text ascending), as a table (column_name, value, category_index, n).

    All columns are unpivoted and counted in one aggregate; the window then
    ranks within each column over its distinct values only."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    counts = (df.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("int")).select(
        "column_name", "value", "category_index", "n")


def category_pipeline(numeric: Sequence[str], categorical: Sequence[str], drop_last: bool = True,
                      features_col: str = "features") -> list:
    """Stages turning ``categorical`` text columns into one-hot blocks after
    the ``numeric`` columns. With ``drop_last`` the dropped slot is the
    unseen-value slot, so each block has one slot per known category."""
    idx = [f"{c}__idx" for c in categorical]
    vec = [f"{c}__vec" for c in categorical]
    indexer = StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    # The indexer already maps unseen values to one extra last index; the
    # encoder must not add a second one, so that dropLast removes exactly it.
    encoder = OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=drop_last)
    assembler = VectorAssembler(inputCols=[*numeric, *vec], outputCol=features_col)
    return [indexer, encoder, assembler]


def slot_names(fitted_indexer, numeric: Sequence[str], categorical: Sequence[str],
               names: Sequence[str] | None = None) -> list[str]:
    """Feature names in vector order: the numeric columns, then
    ``column=value`` for each known category of each block."""
    names = list(names or categorical)
    out = list(numeric)
    for name, labels in zip(names, fitted_indexer.labelsArray):
        out += [f"{name}={v}" for v in labels]
    return out


def assemble(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]):
    """Fit the indexer on ``df`` and return (assembled rows, slot names).
    Blocks keep every category (the training data has no unseen values)."""
    stages = category_pipeline(numeric, categorical, drop_last=True)
    model = Pipeline(stages=stages).fit(df)
    return model.transform(df), slot_names(model.stages[0], numeric, categorical)
