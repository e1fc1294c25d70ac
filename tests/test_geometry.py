"""Geometry expressions, spatial joins and the dissolve operator against plain-Python computations."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, assert_same_rows
from thermogrid.functions import geometry as G
from thermogrid.operators import spatial as S
from thermogrid.operators.dissolve import dissolve_by_key
from thermogrid.plans import layers as L
from thermogrid.plans.sql import statement
from thermogrid.sources.tables import GEOMETRY


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def shoelace(r):
    return 0.5 * sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(r[:-1], r[1:]))


SQUARE = ring((0, 0), (4, 0), (4, 4), (0, 4))
HOLE = ring((1, 1), (1, 2), (2, 2), (2, 1))  # clockwise
CONCAVE = ring((0, 0), (4, 0), (4, 4), (2, 1), (0, 4))


def _layer(spark, shapes):
    return spark.createDataFrame([(k, k, g) for k, g in shapes], f"insee_com string, nom string, geom {GEOMETRY.simpleString()}")


def test_area_perimeter_centroid(spark):
    shapes = [
        ("a", [[SQUARE]]),
        ("b", [[SQUARE, HOLE]]),
        ("c", [[list(reversed(SQUARE)), list(reversed(HOLE))]]),  # orientation must not matter
        ("d", [[CONCAVE]]),
        ("e", [[SQUARE], [ring((10, 0), (12, 0), (12, 2), (10, 2))]]),
    ]
    layer = _layer(spark, shapes)
    got = {r.insee_com: r for r in L.polygon_area(layer).collect()}
    assert got["a"].area == 16 and got["b"].area == 15 and got["c"].area == 15
    assert got["d"].area == pytest.approx(abs(shoelace(CONCAVE))) and got["e"].area == 20
    assert got["b"].perimeter == 20 and got["e"].n_polygons == 2
    cen = {r.insee_com: (r.x, r.y) for r in L.polygon_centroid(layer).collect()}
    assert cen["a"] == (2, 2)
    # square minus hole: (16*(2,2) - 1*(1.5,1.5)) / 15
    assert cen["b"] == pytest.approx(((32 - 1.5) / 15, (32 - 1.5) / 15))
    assert cen["e"] == pytest.approx(((16 * 2 + 4 * 11) / 20, (16 * 2 + 4 * 1) / 20))


def test_clip_matches_sampling(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(20):
        rect = sorted(rnd.uniform(-1, 5) for _ in range(2)) + sorted(rnd.uniform(-1, 5) for _ in range(2))
        rows.append((i, [CONCAVE], rect[0], rect[2], rect[1], rect[3]))
    df = spark.createDataFrame(rows, "i int, polygon array<array<struct<x:double,y:double>>>, "
                                     "xmin double, ymin double, xmax double, ymax double")
    hp = G.rect_half_planes(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))
    got = df.select("i", "xmin", "ymin", "xmax", "ymax", G.clipped_polygon_area(F.col("polygon"), hp).alias("a"))

    def inside(x, y):
        n, r = False, CONCAVE
        for p, q in zip(r[:-1], r[1:]):
            if (p["y"] > y) != (q["y"] > y) and x < p["x"] + (y - p["y"]) * (q["x"] - p["x"]) / (q["y"] - p["y"]):
                n = not n
        return n

    for r in got.collect():
        step = 0.02
        xs = [r.xmin + step * (k + 0.5) for k in range(int((r.xmax - r.xmin) / step))]
        ys = [r.ymin + step * (k + 0.5) for k in range(int((r.ymax - r.ymin) / step))]
        approx = sum(inside(x, y) for x in xs for y in ys) * step * step
        assert r.a == pytest.approx(approx, abs=0.05 * max(1.0, (r.xmax - r.xmin) + (r.ymax - r.ymin)))


def test_lambert93_known_points(spark):
    # published Lambert-93 coordinates of the Paris meridian reference point (2.3522E, 48.8566N) and the origin
    df = spark.createDataFrame([(1, 2.3522219, 48.856614), (2, 3.0, 46.5)], "num_maille long, lon_dg double, lat_dg double")
    got = {r.num_maille: (r.x, r.y) for r in L.to_lambert93(df).collect()}
    assert got[2] == pytest.approx((700000.0, 6600000.0), abs=1e-3)
    assert got[1] == pytest.approx((652469.0, 6862035.0), abs=2.0)


def test_points_in_rects_brute_force(spark):
    rnd = random.Random(5)
    rects = [(i, float(x), float(y), float(x + 8), float(y + 8)) for i, (x, y) in
             enumerate((8 * a, 8 * b) for a in range(5) for b in range(5))]
    pts = [(j, rnd.choice([rnd.uniform(-4, 44), 8.0 * rnd.randint(0, 5)]),
            rnd.choice([rnd.uniform(-4, 44), 8.0 * rnd.randint(0, 5)])) for j in range(300)]
    rdf = spark.createDataFrame(rects, "maille long, xmin double, ymin double, xmax double, ymax double")
    pdf = spark.createDataFrame(pts, "id long, x double, y double")
    got = S.points_in_rects(pdf, "x", "y", rdf, 8.0).select("id", "maille")
    exp = [(j, i) for j, x, y in pts for i, a, b, c, d in rects if a <= x <= c and b <= y <= d]
    assert_same_rows(got, exp)


def test_dissolve_merges_tiles_and_keeps_holes(spark):
    # a 3 x 3 block of unit tiles; key k1 takes the 8 outer tiles (a ring with a hole), k2 the centre one
    tiles = []
    for i in range(3):
        for j in range(3):
            key = "k2" if (i, j) == (1, 1) else "k1"
            tiles.append((key, f"t{i}{j}", [[ring((i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1))]]))
    tiles.append(("k1", "t00", tiles[0][2]))  # a repeated member row counts once
    df = spark.createDataFrame(tiles, f"key string, member string, geom {GEOMETRY.simpleString()}").distinct()
    got = {r.key: r for r in dissolve_by_key(df, "key", "member").collect()}
    assert got["k1"].area == pytest.approx(8.0) and got["k1"].perimeter == pytest.approx(16.0)
    assert got["k1"].n_members == 8 and got["k2"].n_members == 1
    polys = got["k1"].geom
    assert len(polys) == 1 and len(polys[0]) == 2  # one outer ring and one hole
    areas = sorted(abs(shoelace([{"x": p.x, "y": p.y} for p in r])) for r in polys[0])
    assert areas == pytest.approx([1.0, 9.0])


def test_dissolve_area_is_sum_of_members(spark, small_dir):
    out = {r.pmsi23_code: r for r in L.dissolve_boundary_query(spark, small_dir).collect()}
    areas = {r.insee_com: r.area for r in L.polygon_area_query(spark, small_dir).dropDuplicates(["insee_com"]).collect()}
    codes = spark.read.parquet(f"{small_dir}/commune_codes.parquet").select("com23_code", "pmsi23_code").distinct()
    for code, members in [(r[0], r[1]) for r in codes.groupBy("pmsi23_code").agg(F.collect_set("com23_code")).collect()]:
        have = [areas[m] for m in members if m in areas]
        if have:
            assert out[code].area == pytest.approx(sum(have), rel=1e-9)


def test_layer_bbox_matches_sql(spark, odd_dir):
    assert_matches_sql(L.layer_bbox_query(spark, odd_dir), odd_dir, statement("layer_bbox"))


def test_bbox_filter_bounds(spark, odd_dir):
    layer = spark.read.parquet(f"{odd_dir}/municipalities.parquet")
    assert L.bbox_filter(layer).count() == layer.count()  # the layer's own box keeps every row
    box = L.layer_bbox(layer).first()
    mid = (box.xmin + box.xmax) / 2
    kept_rows = L.bbox_filter(layer, xmax=mid).collect()
    kept = {r.insee_com for r in kept_rows}
    inside = [r for r in layer.collect() if max(p.x for poly in r.geom for rg in poly for p in rg) <= mid]
    assert len(kept_rows) == len(inside)
    for r in layer.collect():
        xs = [p.x for poly in r.geom for rg in poly for p in rg]
        if max(xs) <= mid:
            assert r.insee_com in kept
