"""Yearly ZIP archives of CSV files, decoded on the executors.

A ZIP archive cannot be split, so each archive is one task. The archive is
opened as a random-access file in the store where Spark lists it (local, HDFS or
object stores) and each member is streamed line by line in bounded
batches, so an archive larger than a task's memory still decodes. Only the
archive paths pass through the driver; the lines are parsed by Spark's CSV
expression afterwards.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.csv_files import CODED_COLUMNS, clean_coded, drop_header_rows, text_schema, typed
from lendscope.sources.stores import open_stored, store_settings

LINE_SCHEMA = "archive string, member string, line string"
BATCH_LINES = 65536


def archive_members(batches: Iterator[pa.RecordBatch], settings: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    """The members of each archive path in the input, from its directory."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open_stored(path, settings) as raw, zipfile.ZipFile(raw) as archive:
                names = [info.filename for info in archive.infolist() if not info.is_dir()]
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(names), pa.string()), pa.array(names, pa.string())],
                                             names=["archive", "member"])


def member_lines(batches: Iterator[pa.RecordBatch], settings: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    """The text lines of each (archive, member), in batches of at most ``BATCH_LINES``."""
    for batch in batches:
        for path, name in zip(*[c.to_pylist() for c in batch.columns]):
            with open_stored(path, settings) as raw, zipfile.ZipFile(raw) as archive, archive.open(name) as member:
                lines: list[str] = []
                for line in io.TextIOWrapper(member, encoding="utf-8", newline=""):
                    lines.append(line.rstrip("\r\n"))
                    if len(lines) >= BATCH_LINES:
                        yield _lines_batch(path, name, lines)
                        lines = []
                if lines:
                    yield _lines_batch(path, name, lines)


def _lines_batch(path: str, member: str, lines: list[str]) -> pa.RecordBatch:
    n = len(lines)
    return pa.RecordBatch.from_arrays([pa.array([path] * n), pa.array([member] * n), pa.array(lines)],
                                      names=["archive", "member", "line"])


def read_zip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of every member of every ``.zip`` archive under ``folder``.

    Archive directories are read first; members are then spread over tasks,
    so those of one large archive are decoded side by side."""
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", True).load(folder).select("path"))
    n = max(1, paths.count())
    # Ship this module's functions by value, so executors need not have the
    # package installed to decode archives.
    for module in (__name__, open_stored.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    settings = store_settings(spark)
    members = paths.repartitionByRange(n, "path").mapInArrow(
        partial(archive_members, settings=settings), "archive string, member string")
    tasks = max(1, members.count())
    return members.repartitionByRange(tasks, "archive", "member").mapInArrow(
        partial(member_lines, settings=settings), LINE_SCHEMA)


def read_zipped_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Coded applications from ZIP archives of headered CSV members: lines
    are parsed with the declared layout, header lines dropped and values
    curated as for plain CSV files. Multi-line quoted fields are not
    supported (the coded layout has none)."""
    schema = text_schema(CODED_COLUMNS)
    lines = read_zip_lines(spark, folder).filter(F.length("line") > 0)
    parsed = lines.select(F.from_csv("line", schema.simpleString()).alias("r")).select("r.*")
    return clean_coded(typed(drop_header_rows(parsed), CODED_COLUMNS))
