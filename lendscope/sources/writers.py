"""Sinks: CSV reports, JSON lines and partitioned tables.

Reports are written as folders of part files by many tasks; only a report
known to be small may be coalesced to one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import run_dir
from lendscope.sources.csv_files import QUOTED_RECORDS


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
              partition_by: Sequence[str] = ()) -> str:
    """Overwrite a CSV folder with ``df``. ``single_file`` is for small
    reports only: it routes every row through one task. Text may hold commas,
    line breaks, backslashes and quotes, which are doubled."""
    out = df.coalesce(1) if single_file else df
    # Keep text exactly: the CSV writer trims surrounding blanks by default.
    w = (out.write.mode("overwrite").option("header", header).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps read the files
    instead of repeating the work, also after the loss of an executor."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Overwrite a JSON-lines folder with ``df``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").json(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet",
                      replace_all: bool = False, cluster: bool = True) -> str:
    """Store a table split into one folder per value of ``by``.

    Rows are clustered by the partition columns, and adaptive execution
    splits clusters by size: a large year, or an agency holding a third of
    all rows, is written by as many tasks as it needs, small ones by one.
    Without ``cluster`` each task writes its own rows to every folder they belong
    to: more files, but a large table that was just shuffled isn't shuffled again.
    ``replace_all`` replaces the whole stored table; otherwise only the
    partitions present in ``df`` are replaced."""
    rows = df.hint("rebalance", *[F.col(c) for c in by]) if cluster else df
    (rows.write.mode("overwrite")
       .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
       .partitionBy(*by).format(fmt).save(path))
    return path


def write_report(df: DataFrame, path: str, schema: str, partition_by: Sequence[str] = (),
                 order_by: Sequence[str] = ()) -> DataFrame:
    """Write a report as CSV with a header and return it read back, so the
    caller's result is the stored report and the plan runs only once.

    Rows split by ``partition_by`` (one file set per field or grain) are
    first clustered by those columns: small folders get one file instead of
    one per task, large ones are split by size. ``order_by`` orders the rows
    within each file."""
    spark = df.sparkSession
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    if order_by:
        df = df.sortWithinPartitions(*partition_by, *order_by)
    write_csv(df, path, partition_by=partition_by)
    back = _report_reader(spark, schema)
    if partition_by:
        back = back.option("basePath", path)
    return back.csv(path)


def _report_reader(spark: SparkSession, schema: str):
    # The writer puts NULL as an empty field and '' as a quoted empty
    # field; a NULL marker that never occurs keeps the two apart on read.
    # Records may span lines, so a report is read file by file.
    return spark.read.schema(schema).options(escape='"', nullValue="\u0001", **QUOTED_RECORDS).option(
        "header", True)
