"""Spatial joins as binned equi-joins plus exact refinement expressions.

Spark has no spatial predicates in its optimizer, so each spatial join is expressed as:
1. every feature is given the square bins (of a fixed size, in metres) that its bounding box covers;
2. the two sides are equi-joined on the bin id, which Spark shuffles (or broadcasts) like any other key;
3. the exact predicate (containment, clipped area) is evaluated on the candidate pairs.
For polygons, a pair can meet in several bins; it is kept only in the bin holding the lower-left corner of the
intersection of the two boxes, so no distinct (and no extra shuffle) is needed.

Bins bound the work per key by geometry: a bin can only hold as many features as fit in it, so there is no hot
key however the rows are distributed. Multipolygons are split into their polygons first, so a municipality with
a far-away part never spans a huge box.

Rectangular features (grid cells, population squares) are used through their bounding box: they are axis-aligned
squares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions import geometry as G

RECT_COLS = ("xmin", "ymin", "xmax", "ymax")


def with_bbox(df: DataFrame, geom: str = "geom", prefix: str = "") -> DataFrame:
    bb = G.geometry_bbox(geom)
    return df.withColumns({f"{prefix}{k}": bb[k] for k in RECT_COLS})


def _bin_range(lo: Column, hi: Column, size: float, closed: bool) -> Column:
    first = F.floor(lo / size)
    last = F.floor(hi / size) if closed else F.greatest(first, F.ceil(hi / size) - 1)
    return F.sequence(first.cast("long"), last.cast("long"))


def explode_bins(df: DataFrame, size: float, xmin: str, ymin: str, xmax: str, ymax: str, closed: bool) -> DataFrame:
    """One row per bin (bx, by) covered by the box. `closed` also covers bins touched only by the box's far edges."""
    return (
        df.withColumn("bx", F.explode(_bin_range(F.col(xmin), F.col(xmax), size, closed)))
        .withColumn("by", F.explode(_bin_range(F.col(ymin), F.col(ymax), size, closed)))
    )


def explode_polygons(df: DataFrame, geom: str = "geom") -> DataFrame:
    """One row per polygon of a multipolygon column, with the polygon's own box (p_xmin...)."""
    out = df.select("*", F.posexplode(geom).alias("part", "polygon"))
    bb = G.polygon_bbox(F.col("polygon"))
    return out.withColumns({f"p_{k}": bb[k] for k in RECT_COLS})


def overlay_rect_pieces(polygons: DataFrame, poly_key: list[str], rects: DataFrame, rect_key: list[str],
                        bin_size: float, with_centroid: bool = False) -> DataFrame:
    """Pieces polygon ∩ rectangle with positive area, one row per (polygon key, rect key).

    `polygons` carries a `geom` multipolygon column; `rects` carries xmin, ymin, xmax, ymax. The piece area (m²)
    sums over the polygons of a multipolygon and subtracts holes. With `with_centroid`, the piece's area centroid
    (cx, cy) is returned too.
    """
    parts = explode_polygons(polygons.select(*poly_key, "geom")).drop("geom")
    pb = explode_bins(parts, bin_size, "p_xmin", "p_ymin", "p_xmax", "p_ymax", closed=False)
    rb = explode_bins(
        rects.select(*rect_key, *[F.col(c).alias(f"r_{c}") for c in RECT_COLS]),
        bin_size, "r_xmin", "r_ymin", "r_xmax", "r_ymax", closed=False,
    )
    pairs = pb.join(rb, ["bx", "by"])
    ref_x = F.greatest(F.col("p_xmin"), F.col("r_xmin"))
    ref_y = F.greatest(F.col("p_ymin"), F.col("r_ymin"))
    pairs = pairs.where(
        (F.col("p_xmin") < F.col("r_xmax")) & (F.col("r_xmin") < F.col("p_xmax"))
        & (F.col("p_ymin") < F.col("r_ymax")) & (F.col("r_ymin") < F.col("p_ymax"))
        & (F.col("bx") == F.floor(ref_x / bin_size)) & (F.col("by") == F.floor(ref_y / bin_size))
    )
    hp = G.rect_half_planes(F.col("r_xmin"), F.col("r_ymin"), F.col("r_xmax"), F.col("r_ymax"))
    if with_centroid:
        m = G.clipped_polygon_moments(F.col("polygon"), hp)
        pieces = pairs.select(*poly_key, *rect_key, m.a.alias("_a"), m.mx.alias("_mx"), m.my.alias("_my"))
        agg = pieces.groupBy(*poly_key, *rect_key).agg(
            F.sum("_a").alias("area"), F.sum("_mx").alias("_mx"), F.sum("_my").alias("_my")
        )
        return agg.where(F.col("area") > 0).select(
            *poly_key, *rect_key, "area",
            (F.col("_mx") / F.col("area")).alias("cx"), (F.col("_my") / F.col("area")).alias("cy"),
        )
    pieces = pairs.select(*poly_key, *rect_key, G.clipped_polygon_area(F.col("polygon"), hp).alias("_a"))
    agg = pieces.groupBy(*poly_key, *rect_key).agg(F.sum("_a").alias("area"))
    return agg.where(F.col("area") > 0)


def points_in_rects(points: DataFrame, x: str, y: str, rects: DataFrame, bin_size: float) -> DataFrame:
    """Every (point, rect) pair with the point in the closed rectangle (a point on a shared border matches each).

    Points fall in exactly one bin; rectangles cover every bin their closed box touches.
    """
    pb = points.withColumn("bx", F.floor(F.col(x) / bin_size).cast("long")).withColumn(
        "by", F.floor(F.col(y) / bin_size).cast("long"))
    rb = explode_bins(rects, bin_size, "xmin", "ymin", "xmax", "ymax", closed=True)
    joined = pb.join(rb, ["bx", "by"])
    inside = G.point_in_rect(F.col(x), F.col(y), F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))
    return joined.where(inside).drop("bx", "by")


def filter_grid(cells: DataFrame, include: list[int] | None = None) -> DataFrame:
    """Cells of the territory: home country (pays = 1), coastal or border nature, or listed extra ids.

    A NULL pays or nature fails its own test without blocking the others.
    """
    keep = (
        F.coalesce(F.col("pays") == 1, F.lit(False))
        | F.coalesce(F.col("nature").isin("Limite côtière", "Frontière internationale"), F.lit(False))
    )
    if include:
        keep = keep | F.col("maille").isin(list(include))
    return cells.where(keep)
