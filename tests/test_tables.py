"""Record de-duplication."""

from __future__ import annotations

from lendscope.sources.tables import distinct_records


def test_repeats_collapse(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "record_id long, v string")
    assert distinct_records(df, "v").count() == 2
    assert distinct_records(df).columns == ["record_id", "v"]
