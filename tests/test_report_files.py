"""Partitioned reports: one file per folder, each with a header line and
its rows in the requested order."""

from __future__ import annotations

import glob
import os

from lendscope.sources.writers import write_report


def test_partitioned_report_files_are_single_and_ordered(spark, tmp_path):
    rows = [("sex", y, c, float(y - c)) for y in (2012, 2010, 2011) for c in (2, 1)]
    rows += [("race", 2009, 5, 0.5), ("race", 2008, 3, 0.25)]
    df = spark.createDataFrame(rows, "field string, as_of_year int, category int, rate double").repartition(5)
    back = write_report(df.select("as_of_year", "category", "rate", "field"), str(tmp_path / "rep"),
                        "as_of_year int, category int, rate double, field string",
                        partition_by=["field"], order_by=["as_of_year", "category"])
    assert back.count() == len(rows)
    for folder in ("field=sex", "field=race"):
        files = glob.glob(os.path.join(str(tmp_path / "rep"), folder, "*.csv"))
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        assert lines[0] == "as_of_year,category,rate"
        keys = [tuple(int(v) for v in line.split(",")[:2]) for line in lines[1:]]
        assert keys == sorted(keys)
