"""Which polygon a point lies in, or the nearest one.

Points and polygons meet in square bins, so containment is an equi-join with an exact test. Points outside every polygon
search from coarse to fine: bins of doubling size form a pyramid, and a point follows only those bins that can hold
something nearer than what the others certainly hold. So a far point looks at a few bins of each size and at the
polygons facing it, never at the whole layer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermogrid.functions import geometry as G
from thermogrid.operators import spatial as S
from thermogrid.operators.joins import broadcast_if_small
from thermogrid.session import materialize

Distance = Callable[[Column, Column], Column]


def nearest_features(points: DataFrame, point_key: list[str], x: str, y: str, features: DataFrame, feature_key: str,
                     distance: Distance, bin_size: float, tolerance: float = 0.0) -> DataFrame:
    """point_key, feature_key and distance: for each point, the nearest of `features`.

    `features` have their boxes (xmin, ymin, xmax, ymax), one point that belongs to them (at_x, at_y) and what `distance`,
    a function of the point's columns, needs. Features of one key are one. Distances up to `tolerance` above the smallest
    count as equal to it, and the smallest key wins. Without features there are no rows.
    """
    box = features.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
    if any(v is None for v in box):
        return points.select(*point_key, F.lit(None).cast(features.schema[feature_key].dataType).alias(feature_key),
                             F.lit(None).cast("double").alias("distance")).where(F.lit(False))
    top = 0
    while bin_size * 2 ** top < max(box[2] - box[0], box[3] - box[1]):
        top += 1
    placed = S.explode_bins(features, bin_size, "xmin", "ymin", "xmax", "ymax", closed=True)
    holds = (F.floor(F.col("at_x") / bin_size) == F.col("bx")) & (F.floor(F.col("at_y") / bin_size) == F.col("by"))
    pyramid = materialize(
        placed.groupBy("bx", "by").agg(F.max(holds).alias("holds"))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top))))
        .groupBy("level", F.expr("shiftright(bx, level)").alias("bx"), F.expr("shiftright(by, level)").alias("by")).agg(F.max("holds").alias("holds")))

    size = bin_size * 2 ** top
    around = [F.sequence(F.lit(int(low // size)), F.lit(int(high // size))).cast("array<long>") for low, high in ((box[0], box[2]), (box[1], box[3]))]
    seen = points.select(*point_key, x, y).withColumn("bx", F.explode(around[0])).withColumn("by", F.explode(around[1]))
    of_point = Window.partitionBy(*point_key)
    for level in range(top, -1, -1):
        size = bin_size * 2 ** level
        bins = broadcast_if_small(pyramid.where(F.col("level") == level).drop("level"))
        sides = [(F.col(c) - F.col(b) * size, (F.col(b) + 1) * size - F.col(c)) for c, b in ((x, "bx"), (y, "by"))]
        near = [F.greatest(-low, -high, F.lit(0.0)) for low, high in sides]
        far = [F.greatest(F.abs(low), F.abs(high)) for low, high in sides]
        length = lambda v: F.sqrt(v[0] * v[0] + v[1] * v[1])
        seen = seen.join(bins, ["bx", "by"]).withColumns({"_near": length(near), "_far": F.when(F.col("holds"), length(far))})
        seen = seen.withColumn("_bound", F.min("_far").over(of_point)).where(F.col("_near") <= F.col("_bound") + tolerance)
        seen = seen.select(*point_key, x, y, "bx", "by")
        if level:
            for b in ("bx", "by"):
                seen = seen.withColumn(b, F.explode(F.array(F.col(b) * 2, F.col(b) * 2 + 1)))
    found = seen.join(placed, ["bx", "by"]).select(*point_key, feature_key, distance(F.col(x), F.col(y)).alias("distance"))
    return _smallest(found, point_key, feature_key, tolerance)


def _smallest(pairs: DataFrame, point_key: list[str], feature_key: str, tolerance: float) -> DataFrame:
    least = pairs.withColumn("_least", F.min("distance").over(Window.partitionBy(*point_key)))
    equal = least.where((F.col("distance") == F.col("_least")) | (F.col("distance") < F.col("_least") + tolerance))
    return equal.groupBy(*point_key).agg(F.min(feature_key).alias(feature_key), F.min("distance").alias("distance"))


def polygon_features(layer: DataFrame, key: str) -> DataFrame:
    """One row per polygon of `layer`: key, polygon, its box, and a point of its outline."""
    parts = layer.select(key, F.explode("geom").alias("polygon"))
    box, at = G.polygon_bbox(F.col("polygon")), F.get(F.get("polygon", 0), 0)
    return parts.withColumns({c: box[c] for c in S.RECT_COLS} | {"at_x": at.x, "at_y": at.y})


def locate_points(points: DataFrame, point_key: list[str], x: str, y: str, layer: DataFrame, key: str, bin_size: float,
                  tolerance: float = 0.001) -> DataFrame:
    """point_key, `key` and distance: the polygon of `layer` (`key`, geom) that each point lies in, or the nearest.

    The distance is 0 inside and on a border. Distances within `tolerance` of the smallest are equal, and the smallest key wins.
    Rows of one key are one feature, of any shape and with holes. Points without coordinates, and all points where the layer
    is empty, get NULL.
    """
    features = materialize(polygon_features(layer, key))
    points = points.select(*point_key, x, y)
    reach = features.withColumns({c: F.col(c) + (-tolerance if c in ("xmin", "ymin") else tolerance) for c in S.RECT_COLS})
    touching = S.points_in_rects(points, x, y, reach, bin_size).withColumn("distance", G.point_polygon_distance(F.col(x), F.col(y), F.col("polygon")))
    inside = materialize(_smallest(touching.where(F.col("distance") < tolerance), point_key, key, tolerance))
    outside = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).join(inside, point_key, "left_anti")
    far = nearest_features(outside, point_key, x, y, features, key, lambda a, b: G.point_polygon_distance(a, b, F.col("polygon")), bin_size, tolerance)
    found = inside.unionByName(far).withColumn("distance", F.when(F.col("distance") < tolerance, 0.0).otherwise(F.col("distance")))
    return points.select(*point_key).join(found, point_key, "left")
