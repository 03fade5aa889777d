"""Readers and writers on small files written by the tests: quoted labels
with commas, fully quoted files, headers repeated mid-file, reordered
headers, both panel layouts, ZIP archives and exact report round trips."""

from __future__ import annotations

import os
import zipfile

import pytest
from lendscope.sources.writers import write_report


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_reports_keep_text_exactly(spark, tmp_path):
    df = spark.createDataFrame([(" padded ", "a, b", None, 1.0 / 3), ("", 'say "hi"', "x", 0.0)],
                               "a string, b string, c string, d double")
    back = write_report(df, str(tmp_path / "rep"), "a string, b string, c string, d double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


# Invented labels with everything that CSV gives a meaning.
AWKWARD = ["two\nlines", "a\r\nb", "c\rd", 'say "hi"', "ends in \\", '\\"', '"', "\n", ' \\\n"", x', "a,\\", '"quoted"', '""']


def test_awkward_text_survives_reports(spark, tmp_path):
    rows = [(t, t[::-1], i % 2) for i, t in enumerate([*AWKWARD, ""])] + [(None, "x", 1)]
    schema = "a string, b string, part int"
    df = spark.createDataFrame(rows, schema)
    for by in ([], ["part"]):
        back = write_report(df, str(tmp_path / f"report{len(by)}"), schema, partition_by=by)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str) and back.count() == len(rows)
