"""Points in and near polygons, overlays of polygon layers and outlines, against plain computations."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from thermogrid.functions import geometry as G
from thermogrid.operators.dissolve import dissolve_by_key
from thermogrid.operators.nearest import locate_points
from thermogrid.operators.polygon_overlay import overlay_polygons, weight_in_overlaps

LAYER = "code string, geom array<array<array<struct<x:double,y:double>>>>"


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in (*points, points[0])]


def star(x, y, size, rng):
    """A concave outline around (x, y)."""
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(9))
    return ring(*[(x + size * r * math.cos(t), y + size * r * math.sin(t)) for t in turns for r in [rng.uniform(0.3, 1)]])


def plain_distance(px, py, polygon):
    edges = [(p["x"], p["y"], q["x"], q["y"]) for r in polygon for p, q in zip(r, r[1:])]
    if sum((y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1) for x1, y1, x2, y2 in edges) % 2:
        return 0.0

    def away(x1, y1, x2, y2):
        length = (x2 - x1) ** 2 + (y2 - y1) ** 2
        t = min(1, max(0, ((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1)) / length)) if length else 0
        return math.hypot(x1 + t * (x2 - x1) - px, y1 + t * (y2 - y1) - py)

    return min(away(*e) for e in edges)


def test_points_are_located_as_by_trying_every_polygon(spark):
    rng = random.Random(3)
    rows = [(f"{i:02}", [[star(rng.uniform(0, 400), rng.uniform(0, 400), 30, rng)]]) for i in range(25)]
    rows += [("hole", [[ring((500, 0), (600, 0), (600, 100), (500, 100)), ring((520, 20), (520, 80), (580, 80), (580, 20))]]),
             ("a", [[ring((700, 0), (710, 0), (710, 10), (700, 10))]]), ("b", [[ring((710, 0), (720, 0), (720, 10), (710, 10))]]), ("a", [[ring((900, 0), (910, 0), (910, 9))]])]
    places = [(rng.uniform(-100, 1000), rng.uniform(-100, 500)) for _ in range(150)] + [(550, 50), (520, 50), (530, 50), (710, 5), (705, 10), (905, 1), (-90_000, 40_000), (80_000, -3)]
    points = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(places)] + [(999, None, 1.0)], "id int, x double, y double")
    got = {r.id: (r.code, r.distance) for r in locate_points(points, ["id"], "x", "y", spark.createDataFrame(rows, LAYER), "code", 40.0).collect()}
    for i, (x, y) in enumerate(places):
        away = [(min(plain_distance(x, y, p) for p in geom), code) for code, geom in rows]
        least = min(away)[0]
        assert got[i] == (min(c for d, c in away if d < least + 0.001), pytest.approx(least, abs=1e-3)), (x, y)
    assert got[999] == (None, None) and got[150][1] == 30 and got[153] == ("a", 0)
    empty = locate_points(points, ["id"], "x", "y", spark.createDataFrame([], LAYER), "code", 40.0)
    assert empty.where("code is null and distance is null").count() == len(places) + 1


def test_overlays_add_up_to_both_layers(spark):
    # The square from 0 to 100, cut in two ways; the second layer has an exclave in a hole.
    first = [("left", [[ring((0, 0), (60, 0), (30, 50), (60, 100), (0, 100))]]), ("right", [[ring((60, 0), (100, 0), (100, 100), (60, 100), (30, 50))]])]
    hole = [(40, 40), (60, 45), (50, 60)]
    second = [("outer", [[ring((0, 0), (100, 0), (100, 90), (0, 90)), ring(*hole)]]), ("inner", [[ring((0, 90), (100, 90), (100, 100), (0, 100))], [ring(*hole[::-1])]])]
    a, b = (spark.createDataFrame(rows, LAYER).withColumnRenamed("code", name) for rows, name in ((first, "a"), (second, "b")))
    rows = overlay_polygons(a, "a", b, "b", 30.0).collect()
    total = lambda key, value: sum(r.area for r in rows if r[key] == value)
    assert [total("a", "left"), total("a", "right"), total("b", "outer"), total("b", "inner")] == pytest.approx([4500, 5500, 8825, 1175])
    assert sum(r.area * r.cx for r in rows) == pytest.approx(50 * 10_000) and sum(r.area * r.cy for r in rows) == pytest.approx(50 * 10_000)
    squares = spark.createDataFrame([(x * 10.0, y * 10.0, x * 10.0 + 10, y * 10.0 + 10, 100.0) for x in range(11) for y in range(10)], "xmin double, ymin double, xmax double, ymax double, people double")
    people = {(r.a, r.b): r.people for r in weight_in_overlaps(a, "a", b, "b", squares, "people", 30.0).collect()}
    assert {k: v for k, v in people.items() if abs(v) > 1e-6} == {(r.a, r.b): pytest.approx(r.area) for r in rows}


def test_projection_and_back(spark):
    p = spark.range(100).select((F.col("id") % 10 * 1.5 - 5).alias("lon"), (F.col("id") / 10 + 41.5).alias("lat"))
    p = p.withColumn("m", G.to_lambert93("lon", "lat")).withColumn("d", G.from_lambert93(F.col("m.x"), F.col("m.y")))
    off = p.agg(F.max(F.abs(F.col("d.x") - F.col("lon"))), F.max(F.abs(F.col("d.y") - F.col("lat")))).first()
    assert max(off) < 1e-11


def test_long_edge_beside_short_ones_leaves_no_inner_border(spark):
    # One edge of the left tile runs along two of the right ones, and the upper tile meets both in the middle of its own edge.
    tiles = [("left", ring((0, 0), (10, 0), (10, 20), (0, 20))), ("low", ring((10, 0), (20, 0), (20, 8), (10, 8))), ("high", ring((10, 8), (20, 8), (20, 20), (10, 20))),
             ("top", ring((-5, 20), (25, 20), (25, 30), (-5, 30)))]
    df = spark.createDataFrame([("k", name, [[r]]) for name, r in tiles], "key string, member string, geom array<array<array<struct<x:double,y:double>>>>")
    row = dissolve_by_key(df, "key", "member").first()
    assert (row.area, row.perimeter, row.n_members, len(row.geom), len(row.geom[0])) == (pytest.approx(700), pytest.approx(120), 4, 1, 1)
