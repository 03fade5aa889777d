"""Lender joins give the same rows whether the directory is broadcast or
the join is salted (the path taken when the directory is too large to
broadcast)."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from lendscope.operators import lenders as L
from lendscope.sources import tables


def rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


@pytest.mark.parametrize("kind", ["by_state", "any_state", "by_id", "reasons"])
def test_salted_and_broadcast_joins_agree(spark, kind):
    data_dir = os.path.join(data_root(), "odd")
    panel = tables.panel(spark, data_dir)
    apps = L.applications_with_postal_state(
        tables.applications(spark, data_dir, "as_of_year", "respondent_id", "agency_code", "state_code"))
    jobs = {
        "by_state": lambda m: L.attach_lender(apps, L.consolidate_panels(panel), max_rows=m),
        "any_state": lambda m: L.attach_lender(apps, L.latest_lender_rows(panel), match_state=False, max_rows=m),
        "by_id": lambda m: L.attach_lender_by_id(apps, panel, max_rows=m),
        "reasons": lambda m: L.unattributed_reasons(apps, panel, max_rows=m),
    }
    broadcast, salted = jobs[kind](10 ** 6), jobs[kind](0)
    assert broadcast.columns == salted.columns
    assert rows(broadcast) == rows(salted)


def test_salted_join_spreads_a_hot_key(spark):
    big = spark.createDataFrame([(i, "hot") for i in range(2000)] + [(2000, "cold")], "id long, k string")
    small = spark.createDataFrame([("hot", 1), ("cold", 2)], "k string, v int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = L.skew_safe_join(big, small, ["k"], max_rows=0, salt_buckets=8)
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            out.explain()
        plan = buffer.getvalue()
        assert out.count() == 2001 and "_salt" in plan and "SortMergeJoin" in plan
        hot_tasks = (out.filter("k = 'hot'").groupBy(F.spark_partition_id().alias("p")).count()
                        .filter("count > 0").count())
        assert hot_tasks > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
