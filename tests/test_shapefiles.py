"""Shapefile decoding on tiny, made-up sets written by the test."""

from __future__ import annotations

import struct

from lendscope.plans import geography


def write_polygon_shp(path, shapes):
    records = b""
    for i, rings in enumerate(shapes, start=1):
        if not rings:
            records += struct.pack(">ii", i, 2) + struct.pack("<i", 0)
            continue
        points = [p for ring in rings for p in ring]
        parts, offset = [], 0
        for ring in rings:
            parts.append(offset)
            offset += len(ring)
        xs, ys = [p[0] for p in points], [p[1] for p in points]
        content = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(points))
        content += struct.pack(f"<{len(parts)}i", *parts)
        content += struct.pack(f"<{2 * len(points)}d", *[c for p in points for c in p])
        records += struct.pack(">ii", i, len(content) // 2) + content
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(records)) // 2)
    header += struct.pack("<2i4d4d", 1000, 5, 0, 0, 10, 10, 0, 0, 0, 0)
    with open(path, "wb") as f:
        f.write(header + records)


def write_dbf(path, fields, rows, deleted=()):
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(w for _, w in fields)
    out = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(rows), header_len, record_len)
    for name, width in fields:
        out += name.encode("ascii").ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([width, 0]) + b"\x00" * 14
    out += b"\x0d"
    for i, row in enumerate(rows):
        out += b"*" if i in deleted else b" "
        for (_, width), value in zip(fields, row):
            out += value.encode("utf-8").ljust(width, b" ")
    with open(path, "wb") as f:
        f.write(out + b"\x1a")


SQUARE = [(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0), (0.0, 0.0)]
HOLE = [(2.0, 2.0), (4.0, 2.0), (4.0, 4.0), (2.0, 4.0), (2.0, 2.0)]
SMALL = [(20.0, 0.0), (20.0, 1.5), (21.0, 1.5), (21.0, 0.0), (20.0, 0.0)]


def wkt(*rings):
    return "(" + ", ".join("(" + ", ".join(f"{x:.6f} {y:.6f}" for x, y in r) + ")" for r in rings) + ")"


def test_each_layer_is_decoded_and_stored(spark, tmp_path):
    """A hole, a hole stored before its outer ring and after another one, a null
    shape, a deleted record, accents, and a field that one layer lacks."""
    for layer in ("county", "state"):
        (tmp_path / "in" / layer).mkdir(parents=True)
    county, state = tmp_path / "in" / "county" / "west", tmp_path / "in" / "state" / "all"
    write_polygon_shp(f"{county}.shp", [[SQUARE, HOLE], [HOLE, SMALL, SQUARE], [], [SMALL]])
    write_dbf(f"{county}.dbf", [("GEOID", 13), ("NAMELSAD", 24)],
              [("35013", "Doña Ana County"), ("35001", " Bernalillo County"), ("35005", "Empty"), ("35003", "Gone")],
              deleted={3})
    county.with_suffix(".cpg").write_text("UTF-8")
    write_polygon_shp(f"{state}.shp", [[SMALL]])
    write_dbf(f"{state}.dbf", [("STUSPS", 2), ("GEOID", 2)], [("NM", "35")])

    table = geography.decode_boundaries(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = {(r["layer"], r["geoid"]): (r["stusps"], r["namelsad"], r["geometry"]) for r in table.collect()}
    assert rows == {
        ("county", "35013"): (None, "Doña Ana County", f"POLYGON {wkt(SQUARE, HOLE)}"),
        ("county", "35001"): (None, "Bernalillo County", f"MULTIPOLYGON ({wkt(SMALL)}, {wkt(SQUARE, HOLE)})"),
        ("county", "35005"): (None, "Empty", None),
        ("state", "35"): ("NM", None, f"POLYGON {wkt(SMALL)}")}
    assert {p.name for p in (tmp_path / "out").iterdir() if p.is_dir()} == {"layer=county", "layer=state"}


def test_a_lake_on_an_island_in_a_lake(spark, tmp_path):
    """Each hole belongs to the smallest ring around it, in whatever order they are stored."""
    def square(low, high, hole=False):
        ring = [(low, low), (low, high), (high, high), (high, low), (low, low)]
        return ring[::-1] if hole else ring

    mainland, lake, island, pond, islet = square(0.0, 90.0), square(10.0, 80.0, True), square(20.0, 70.0), square(30.0, 60.0, True), square(40.0, 50.0)
    (tmp_path / "in" / "county").mkdir(parents=True)
    base = tmp_path / "in" / "county" / "nested"
    orders = [[mainland, lake, island, pond, islet], [pond, islet, lake, mainland, island]]
    write_polygon_shp(f"{base}.shp", orders)
    write_dbf(f"{base}.dbf", [("GEOID", 5)], [("1",), ("2",)])
    for row in geography.decode_boundaries(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect():
        parts = {wkt(mainland, lake), wkt(island, pond), wkt(islet)}
        outer = [r for r in orders[int(row["geoid"]) - 1] if r in (mainland, island, islet)]
        assert all(p in row["geometry"] for p in parts) and row["geometry"].count("((") == len(outer)
