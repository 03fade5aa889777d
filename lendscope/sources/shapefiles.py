"""Boundary shapefiles decoded on the executors.

A shapefile set is a ``.shp`` file of geometries, a ``.dbf`` table of
attributes in the same record order, and optionally a ``.cpg`` file naming
the attributes' character set. Each set is one task: its files are read front
to back as streams and records are emitted in bounded batches, so the driver
only lists paths. Polygons (plain, Z and M) become WKT text.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.stores import open_stored, store_settings

SHAPE_SCHEMA = "path string, record int, attributes map<string,string>, geometry string"
BATCH_RECORDS = 1024
POLYGON_TYPES = (5, 15, 25)


def _area(ring: np.ndarray) -> float:
    """Twice the ring's area, negative if it runs clockwise."""
    x, y = (ring - ring[0]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum())


def _points_inside(points: np.ndarray, ring: np.ndarray) -> int:
    """How many points lie inside a ring: those from which a line to the right
    crosses it an odd number of times."""
    (x0, y0), (x1, y1) = ring[:-1].T, ring[1:].T
    x, y = points[:, :1], points[:, 1:]
    spans = (y0 > y) != (y1 > y)
    crossing = x0 + (y - y0) * (x1 - x0) / np.where(y1 == y0, 1, y1 - y0)
    return int(((spans & (crossing > x)).sum(axis=1) % 2).sum())


def polygon_wkt(rings: Sequence[np.ndarray]) -> str | None:
    """WKT of a shapefile polygon. Clockwise rings are outer ones; each other
    ring is a hole of the smallest outer ring around it, wherever it is stored:
    a lake on an island in a lake belongs to the island."""
    outer = [r for r in rings if _area(r) <= 0] or list(rings)
    polygons = [[r] for r in outer]
    if len(outer) < len(rings):
        for hole in (r for r in rings if _area(r) > 0):
            inside = [_points_inside(hole, r) for r in outer] if len(outer) > 1 else [len(hole)]
            # A hole may touch the ring around it, so not all of its points need lie inside.
            around = [i for i, n in enumerate(inside) if 2 * n > len(hole)] or [int(np.argmax(inside))]
            polygons[min(around, key=lambda i: abs(_area(outer[i])))].append(hole)
    bodies = ["(" + ", ".join("(" + ", ".join(f"{x:.6f} {y:.6f}" for x, y in ring.tolist()) + ")" for ring in p) + ")"
              for p in polygons]
    return None if not bodies else f"POLYGON {bodies[0]}" if len(bodies) == 1 else f"MULTIPOLYGON ({', '.join(bodies)})"


def _read_exact(f, n: int) -> bytes:
    data = f.read(n)
    if len(data) != n:
        raise ValueError("truncated shapefile")
    return data


def _shapes(f) -> Iterator[str | None]:
    """WKT of each shape; None for null shapes and those that aren't polygons."""
    _read_exact(f, 100)
    while len(head := f.read(8)) == 8:
        content = _read_exact(f, struct.unpack(">ii", head)[1] * 2)
        if struct.unpack_from("<i", content)[0] not in POLYGON_TYPES:
            yield None
            continue
        n_parts, n_points = struct.unpack_from("<ii", content, 36)
        starts = np.frombuffer(content, "<i4", n_parts, 44)
        points = np.frombuffer(content, "<f8", 2 * n_points, 44 + 4 * n_parts).reshape(-1, 2)
        yield polygon_wkt(np.split(points, starts[1:]) if n_parts else [])


def _records(f, encoding: str) -> Iterator[dict[str, str] | None]:
    """Each record's trimmed attribute texts by field name; None for deleted ones."""
    n_records, header_len, record_len = struct.unpack_from("<IHH", _read_exact(f, 32), 4)
    header = _read_exact(f, header_len - 32)
    fields = [*takewhile(lambda d: d[:1] != b"\r", (header[i:i + 32] for i in range(0, len(header), 32)))]
    names = [d[:11].split(b"\x00")[0].decode("ascii") for d in fields]
    ends = np.cumsum([1, *(d[16] for d in fields)]).tolist()
    for _ in range(n_records):
        raw = _read_exact(f, record_len)
        texts = (raw[s:e].decode(encoding, errors="replace").strip(" \x00") for s, e in zip(ends, ends[1:]))
        yield None if raw[:1] == b"*" else dict(zip(names, texts))


def _encoding(path: str, settings: Mapping[str, str]) -> str:
    try:
        with open_stored(path[:-4] + ".cpg", settings) as f:
            return f.read().decode("ascii").strip() or "latin-1"
    except FileNotFoundError:
        return "latin-1"


def decode_shapefiles(batches: Iterator[pa.RecordBatch], settings: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    """For each ``.shp`` path in the input, its records with attributes and WKT geometry."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows: list[tuple] = []
            with open_stored(path, settings) as shp, open_stored(path[:-4] + ".dbf", settings) as dbf:
                for i, (geometry, attributes) in enumerate(zip(_shapes(shp), _records(dbf, _encoding(path, settings)))):
                    if attributes is not None:
                        rows.append((path, i, list(attributes.items()), geometry))
                    if len(rows) >= BATCH_RECORDS:
                        yield _batch(rows)
                        rows = []
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int32(), pa.map_(pa.string(), pa.string()), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["path", "record", "attributes", "geometry"])


def read_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every shapefile set under ``folder``: path, record number,
    attribute map and WKT geometry. One task per set."""
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", "*.shp")
             .option("recursiveFileLookup", True).load(folder).select("path"))
    n = max(1, paths.count())
    # Ship these functions by value, so executors need not have the package installed.
    for module in (__name__, open_stored.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    return paths.repartitionByRange(n, "path").mapInArrow(partial(decode_shapefiles, settings=store_settings(spark)), SHAPE_SCHEMA)


def shapefile_table(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """A ``layer`` column (the set's folder), the attributes ``fields`` under
    lower-case names, NULL where a set lacks one, and ``geometry``."""
    layer = F.element_at(F.split("path", "/"), -2)
    return records.select(layer.alias("layer"), *[F.try_element_at("attributes", F.lit(f)).alias(f.lower()) for f in fields],
                          "geometry")
