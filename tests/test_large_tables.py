"""Steps that must hold up on large tables: how rows are dealt to tasks and what passes the driver."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendscope.operators import models
from lendscope.sources import tables
from lendscope.streaming import incremental


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_rows_are_spread_by_their_number(spark):
    rows = spark.range(1000, numPartitions=1).withColumnRenamed("id", "record_id")
    parts = models.spread_rows(rows, per_task=100).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 10 and max(r["count"] for r in parts) < 200
    assert models.spread_rows(rows, per_task=1000) is rows


def test_merging_a_release_broadcasts_no_ids(spark):
    stored = spark.createDataFrame([(1, 2010), (2, 2010)], "record_id long, as_of_year int")
    delivered = spark.createDataFrame([(2, 2011)], "record_id long, as_of_year int")
    for how, left in (("left_semi", [2]), ("left_anti", [1])):
        found = incremental._matched(stored, delivered, how)
        assert [r.record_id for r in found.collect()] == left and "Broadcast" not in plan(found)
