"""Overlay of two polygon layers: the common parts of all their polygons, whatever their shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogrid.functions import geometry as G
from thermogrid.operators import spatial as S


def _parts(layer: DataFrame, key: str, prefix: str) -> DataFrame:
    rows = S.explode_polygons(layer.select(F.col(key).alias(f"{prefix}key"), "geom"))
    return rows.select(f"{prefix}key", F.col("polygon").alias(f"{prefix}polygon"), *[F.col(f"p_{c}").alias(f"{prefix}{c}") for c in S.RECT_COLS])


def _meeting(bin_size: float, *prefixes: str):
    """Boxes with a common inside, in the one bin that holds its lower left corner, so that each combination is met once."""
    low = {c: F.greatest(*[F.col(f"{p}{c}min") for p in prefixes]) for c in "xy"}
    high = {c: F.least(*[F.col(f"{p}{c}max") for p in prefixes]) for c in "xy"}
    return ((low["x"] < high["x"]) & (low["y"] < high["y"]) & (F.col("bx") == F.floor(low["x"] / bin_size)) & (F.col("by") == F.floor(low["y"] / bin_size)))


def _binned(parts: DataFrame, prefix: str, bin_size: float) -> DataFrame:
    return S.explode_bins(parts, bin_size, *[f"{prefix}{c}" for c in S.RECT_COLS], closed=False)


def polygon_pairs(first: DataFrame, first_key: str, second: DataFrame, second_key: str, bin_size: float) -> DataFrame:
    """Pairs of polygons of two layers whose boxes overlap, with `a_` and `b_` before the columns of each side."""
    a, b = _binned(_parts(first, first_key, "a_"), "a_", bin_size), _binned(_parts(second, second_key, "b_"), "b_", bin_size)
    return a.join(b, ["bx", "by"]).where(_meeting(bin_size, "a_", "b_")).drop("bx", "by")


def overlay_polygons(first: DataFrame, first_key: str, second: DataFrame, second_key: str, bin_size: float) -> DataFrame:
    """first_key, second_key, area, cx, cy: size and centroid of what rows of two layers (key, geom) have in common.

    Both may be concave, have holes and several polygons; rows of one key add up. Pairs without a common area are left out.
    """
    pairs = polygon_pairs(first, first_key, second, second_key, bin_size)
    common = pairs.select("a_key", "b_key", G.overlap_moments(F.col("b_polygon"), G.signed_triangles(F.col("a_polygon"))).alias("m"))
    summed = common.groupBy("a_key", "b_key").agg(*[F.sum(f"m.{c}").alias(c) for c in ("a", "mx", "my")]).where("a > 0")
    return summed.select(F.col("a_key").alias(first_key), F.col("b_key").alias(second_key), F.col("a").alias("area"),
                         (F.col("mx") / F.col("a")).alias("cx"), (F.col("my") / F.col("a")).alias("cy"))


def weight_in_overlaps(first: DataFrame, first_key: str, second: DataFrame, second_key: str, squares: DataFrame, weight: str, bin_size: float) -> DataFrame:
    """first_key, second_key and `weight`: how much of the squares' weight, spread evenly over each, lies in what two rows have in common.

    `squares` are rectangles with xmin, ymin, xmax, ymax and the weight.
    """
    pairs = _binned(polygon_pairs(first, first_key, second, second_key, bin_size).withColumns(
        {f"c_{e}{c}": (F.greatest if c == "min" else F.least)(f"a_{e}{c}", f"b_{e}{c}") for e in "xy" for c in ("min", "max")}), "c_", bin_size)
    held = _binned(squares.select(F.col(weight).alias("_weight"), *[F.col(c).alias(f"s_{c}") for c in S.RECT_COLS]), "s_", bin_size)
    met = pairs.join(held, ["bx", "by"]).where(_meeting(bin_size, "c_", "s_"))
    corners = [F.col(f"s_{c}") for c in S.RECT_COLS]
    common = G.overlap_moments(F.col("b_polygon"), G.signed_triangles(F.col("a_polygon")), G.rect_half_planes(*corners))
    share = common.a / ((corners[2] - corners[0]) * (corners[3] - corners[1]))
    return met.groupBy(F.col("a_key").alias(first_key), F.col("b_key").alias(second_key)).agg(F.sum(F.col("_weight") * share).alias(weight))
