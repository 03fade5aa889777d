"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("loan_applications", "labelled_applications", "lender_panel", "state_shapes",
          "county_shapes", "applicant_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="lendscope-test-")
    s = (SparkSession.builder.master("local[8]").appName("lendscope-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "8g")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setCheckpointDir(ckpt)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalised_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_matches_sql(df, sql: str, data_dir: str):
    """The Spark result equals the SQL result as a multiset of rows, with
    the same column names; doubles compare to 9 decimals."""
    got = normalised_rows([tuple(r) for r in df.collect()])
    want_rows, want_cols = duckdb_rows(sql, data_dir)
    assert list(df.columns) == want_cols
    want = normalised_rows(want_rows)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
