"""Queries on the boundary layers: areas, centroids, boxes, projection, point-in-cell, dissolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogrid.functions import geometry as G
from thermogrid.operators import areal as A
from thermogrid.operators import spatial as S
from thermogrid.operators.dissolve import dissolve_by_key
from thermogrid.sources.tables import Layers


def polygon_area(municipalities: DataFrame) -> DataFrame:
    """Planar area (outer minus holes, any orientation), outline length and polygon count per row."""
    return municipalities.select(
        "insee_com",
        G.geometry_area("geom").alias("area"),
        G.geometry_perimeter("geom").alias("perimeter"),
        F.size("geom").cast("int").alias("n_polygons"),
    )


def polygon_centroid(municipalities: DataFrame) -> DataFrame:
    """Area centroid per distinct municipality (repeated identical rows count once).

    A code carried by several different outlines is the union of them: their area moments add up.
    """
    rows = municipalities.select("insee_com", "geom").distinct()
    m = G.geometry_moments("geom")
    per_row = rows.select("insee_com", m.a.alias("a"), m.mx.alias("mx"), m.my.alias("my"))
    agg = per_row.groupBy("insee_com").agg(F.sum("a").alias("a"), F.sum("mx").alias("mx"), F.sum("my").alias("my"))
    return agg.select("insee_com", F.try_divide("mx", "a").alias("x"), F.try_divide("my", "a").alias("y"))


def layer_bbox(layer: DataFrame) -> DataFrame:
    """Smallest and largest x and y over every point of every ring of every row (one row)."""
    bb = layer.select(G.geometry_bbox("geom").alias("b"))
    return bb.agg(
        F.min("b.xmin").alias("xmin"), F.min("b.ymin").alias("ymin"),
        F.max("b.xmax").alias("xmax"), F.max("b.ymax").alias("ymax"),
    )


def bbox_filter(layer: DataFrame, xmin: float | None = None, xmax: float | None = None, ymin: float | None = None,
                ymax: float | None = None) -> DataFrame:
    """Rows lying wholly inside the closed box; a missing bound takes the layer's own extreme.

    The layer's extremes are one scalar subquery (a one-row aggregate evaluated once and inlined into the
    filter), so no value passes through the driver and nothing is joined.
    """
    given = {"xmin": xmin, "ymin": ymin, "xmax": xmax, "ymax": ymax}
    rows = layer
    if any(v is None for v in given.values()):
        # projected first: the bounds are then plain columns for the per-point test below
        extremes = layer_bbox(layer).select(F.struct("xmin", "ymin", "xmax", "ymax")).scalar()
        rows = layer.withColumn("_extremes", extremes)
    box = {k: (F.lit(float(v)) if v is not None else F.col("_extremes").getField(k)) for k, v in given.items()}
    inside = G.geometry_within_box("geom", box["xmin"], box["ymin"], box["xmax"], box["ymax"])
    return rows.where(inside).select("insee_com", "nom")


def to_lambert93(points: DataFrame) -> DataFrame:
    p = G.to_lambert93("lon_dg", "lat_dg")
    return points.select("num_maille", p.x.alias("x"), p.y.alias("y"))


def spatial_join_points(cells: DataFrame, points: DataFrame, bin_size: float = A.CELL_BIN) -> DataFrame:
    """Territory cells with the grid points (hectometres -> metres) they contain; empty cells kept with NULL."""
    rects = A.cell_rects(S.filter_grid(cells))
    pts = points.select("num_maille", (F.col("lambx") * 100).alias("px"), (F.col("lamby") * 100).alias("py"))
    matches = S.points_in_rects(pts, "px", "py", rects, bin_size).select("maille", "num_maille")
    return rects.select("maille").join(matches, "maille", "left")


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a data folder


def polygon_area_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygon_area(Layers(spark, data_dir).municipalities)


def polygon_centroid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygon_centroid(Layers(spark, data_dir).municipalities)


def layer_bbox_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_bbox(Layers(spark, data_dir).municipalities)


def bbox_filter_query(spark: SparkSession, data_dir: str, xmin: float | None = None, xmax: float | None = None,
                      ymin: float | None = None, ymax: float | None = None) -> DataFrame:
    return bbox_filter(Layers(spark, data_dir).municipalities, xmin, xmax, ymin, ymax)


def to_lambert93_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_lambert93(Layers(spark, data_dir).grid_points)


def spatial_join_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    return spatial_join_points(t.grid_cells, t.grid_points)


def dissolve_boundary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Layers(spark, data_dir)
    members = t.commune_codes.select("com23_code", "pmsi23_code").distinct()
    munis = t.municipalities.select("insee_com", "geom").distinct()
    joined = munis.join(members, munis.insee_com == members.com23_code).select("pmsi23_code", "insee_com", "geom")
    return dissolve_by_key(joined, "pmsi23_code", "insee_com")
