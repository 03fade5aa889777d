"""Readers for the stored Parquet tables.

Each table lives as ``<data_dir>/<name>.parquet``. Readers return lazy
DataFrames; callers select only the columns they need so the Parquet scan
prunes the rest (``ReadSchema`` in the plan) and filters push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APPLICATIONS = "loan_applications"
LABELLED = "labelled_applications"
PANEL = "lender_panel"
STATES = "state_shapes"
COUNTIES = "county_shapes"
REQUESTS = "applicant_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one stored table, optionally projecting to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def distinct_records(df: DataFrame, *columns: str, key: str = "record_id") -> DataFrame:
    """Keep one row per record id after projecting to the needed columns.

    Repeated lines are exact copies (rows equal in the key are equal in
    every column), so removing duplicate projected rows keeps exactly one
    row per key. Projecting first keeps the shuffle narrow, and ``distinct``
    plans as a hash aggregate with map-side combining (``dropDuplicates``
    would need ``first`` buffers and a sort-based aggregate).
    """
    cols = [key, *[c for c in columns if c != key]] if columns else df.columns
    return df.select(*cols).distinct()


def whole_records(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Keep one row per record id with all its columns.

    Rows are brought together by id first and compared only then: repeats are
    few, so looking for them within each input file would fill the memory with
    whole rows, spill them, and hardly shorten the shuffle."""
    return df.repartition(key).distinct()


def applications(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct coded applications projected to ``columns`` (record_id always kept)."""
    return distinct_records(read_table(spark, data_dir, APPLICATIONS), *columns)


def labelled(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct labelled applications projected to ``columns``."""
    return distinct_records(read_table(spark, data_dir, LABELLED), *columns)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PANEL)


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATES)


def counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTIES)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)


def code_table(spark: SparkSession, name: str) -> DataFrame:
    """A code book ('action', 'race', 'ethnicity', 'sex', 'purchaser',
    'property', 'loan_type', 'agency' or 'state') as a (code, label) table."""
    from lendscope.functions.codes import CODE_BOOKS
    book = CODE_BOOKS[name]
    code_type = "string" if name == "state" else "int"
    return spark.createDataFrame([(k, v) for k, v in book.items()], f"code {code_type}, label string")
