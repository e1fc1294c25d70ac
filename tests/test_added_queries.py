"""Intersection pieces, the nearest-cell fallback and episodes of every heatwave definition."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import assert_same_rows
from thermogrid.operators import areal as A
from thermogrid.operators import heat as H
from thermogrid.plans import heatwaves as HW
from thermogrid.plans import mapping as M
from thermogrid.sources.tables import Layers


def _square(x0, y0, size):
    ring = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]
    return [[[{"x": float(x), "y": float(y)} for x, y in ring]]]


def test_overlay_pieces_carry_both_sides_and_the_weight_areas(spark, odd_dir):
    pieces = M.overlay_pieces_query(spark, odd_dir)
    weights = M.overlay_weights_query(spark, odd_dir)
    assert_same_rows(pieces.select("maille", "insee_com", "area"),
                     weights.select("maille", "insee_com", "location_num").collect())
    t = Layers(spark, odd_dir)
    cells = t.grid_cells.select("maille", "pays", "code_dept", "code_reg", "nature")
    joined = pieces.join(cells, "maille")
    assert joined.count() == pieces.count()
    assert pieces.where(F.col("dept") != F.substring("insee_com", 1, 2)).count() == 0


def test_nearest_cell_fallback_matches_brute_force(spark):
    # a 3 x 2 block of 10 m cells with one missing, and points inside, on a border, in the gap and far outside
    cells_rows = [(i * 10 + j, 1, "01", "11", "Intérieur", _square(i * 10.0, j * 10.0, 10.0))
                  for i in range(3) for j in range(2) if (i, j) != (1, 1)]
    cells = spark.createDataFrame(cells_rows, "maille long, pays int, code_dept string, code_reg string, "
                                              "nature string, geom array<array<array<struct<x:double,y:double>>>>")
    pts = [("a", "s1", 5.0, 5.0), ("b", "s2", 15.0, 15.0), ("c", "s3", 40.0, 25.0), ("d", "s4", -7.0, -7.0),
           ("e", "s5", 10.0, 20.0), ("f", "s6", 35.0, 5.0), ("g", "s7", -1000.0, 3.0)]
    points = spark.createDataFrame(pts, "insee_com string, id_inspire string, x double, y double")
    got = A.nearest_cell_fallback(points, cells, bin_size=10.0)

    def dist(px, py, m):
        x0, y0 = (m // 10) * 10.0, (m % 10) * 10.0
        dx = max(x0 - px, 0.0, px - (x0 + 10.0))
        dy = max(y0 - py, 0.0, py - (y0 + 10.0))
        return math.hypot(dx, dy)

    ids = [c[0] for c in cells_rows]
    expected = []
    for code, sq, x, y in pts:
        best = min(ids, key=lambda m: (dist(x, y, m), m))
        if dist(x, y, best) > 0:
            expected.append((code, sq, x, y, best, dist(x, y, best)))
    assert {e[0] for e in expected} == {"b", "c", "d", "f", "g"}  # b lies in the missing cell
    assert_same_rows(got, expected)


def test_episodes_by_definition_agree_with_yearly_counts_and_episode_list(spark, small_dir):
    wide = HW.heatwave_all_query(spark, small_dir).cache()
    episodes = H.episodes_by_definition(H.with_year(wide), HW.YEARLY_FLAGS, HW.KEYS)
    totals = {(r.definition, r.year): r.days for r in
              episodes.groupBy("definition", "year").agg(F.sum("n_days").alias("days")).collect()}
    for row in H.heatwave_days_by_year(wide, HW.YEARLY_FLAGS).collect():
        for flag in HW.YEARLY_FLAGS:
            assert totals.get((flag, row.year), 0) == row[flag]
    national = H.episodes_of(H.with_year(wide), "hw_mff", HW.KEYS)
    assert_same_rows(
        episodes.where(F.col("definition") == "hw_mff").drop("definition"),
        national.select(*[c for c in episodes.columns if c != "definition"]).collect())
