"""Distances on the globe and clustered standard errors against plain computations."""

from __future__ import annotations

import math
import random
from statistics import mean, stdev

from pyspark.sql import functions as F

from lendscope.operators.geography import nearby_points
from lendscope.operators.rates import clustered_rates


def kilometres(a, b):
    (la, oa), (lb, ob) = ([math.radians(c) for c in p] for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1)))


def test_nearby_points_equal_all_pairs_at_the_poles_and_the_date_line(spark):
    draw = random.Random(6)
    spots = [(0, 0), (89.9, 10), (-90, 0), (20, 179.9), (51, -80)]
    points = {i: (max(-90.0, min(90.0, la + draw.gauss(0, 1))), (lo + draw.gauss(0, 1) + 180) % 360 - 180)
              for i, (la, lo) in enumerate(draw.choices(spots, k=150))}
    rows = [(str(i), *p) for i, p in points.items()] + [("none", None, 3.0), ("twin", *points[0])]
    got = [tuple(r) for r in nearby_points(spark.createDataFrame(rows, "key string, lat double, lon double"), 90).collect()]
    placed = [r for r in rows if r[1] is not None]
    assert len(got) == len(set(got)) > 1000
    assert set(got) == {(a[0], b[0]) for a in placed for b in placed if a[0] != b[0] and kilometres(a[1:], b[1:]) <= 90}


def test_errors_cover_the_spread_between_clusters(spark):
    """Made-up lenders whose tracts approve or deny all their 25 applications alike."""
    draw = random.Random(7)
    rows = [(lender, tract, action) for lender in range(60) for tract in range(100)
            for action in [draw.choice((1, 3))] * 25]
    apps = spark.createDataFrame(rows, "lender long, tract long, action_taken int")
    got = clustered_rates(apps, ["lender"], F.concat_ws("-", "lender", "tract")).collect()
    spread = stdev(r.denial_rate for r in got)
    assert 0.7 * spread < mean(r.std_error for r in got) < 1.4 * spread
    assert sum(r.lower <= 0.5 <= r.upper for r in got) >= 50


def test_one_cluster_leaves_the_error_open(spark):
    apps = spark.createDataFrame([(1, 1), (1, 3), (1, 5), (2, 4)], "lender int, action_taken int")
    assert [tuple(r) for r in clustered_rates(apps, ["lender"], F.lit("one")).collect()] == [(1, 2, 1, 0.5, None, 0.0, 1.0)]
