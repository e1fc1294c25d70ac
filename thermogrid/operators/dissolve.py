"""Dissolve member outlines into one outline per key (e.g. municipalities into health areas).

The members of a key tile its region, so an edge shared by two members is interior and every edge seen once is on
the outline. The heavy part runs as plain Spark aggregation:
1. member rings are oriented (outer counter-clockwise, holes clockwise) and exploded into directed edges;
2. edges are grouped by key and undirected end points; an edge seen an odd number of times may be an outline edge
   (partial aggregation folds the shared edges before the shuffle);
3. what is left is split wherever a vertex of another left edge lies on it, and counted again: neighbours need not
   share vertices, so a long edge can run along two short ones;
4. area (shoelace over the oriented outline edges), perimeter and member count are further aggregations.
Only the outline edges of one key reach Python, to be chained into closed rings (`applyInPandas`); holes are
the clockwise rings, each attached to the outer ring that contains it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermogrid.functions import geometry as G
from thermogrid.operators.spatial import points_in_rects
from thermogrid.session import materialize
from thermogrid.sources.tables import GEOMETRY

# Metres: bins in which edges and vertices meet, and how near a vertex must be to lie on an edge.
NODE_BIN, ON_EDGE = 4000.0, 1e-6


def oriented_edges(df: DataFrame, key: str, member: str, geom: str = "geom") -> DataFrame:
    """Directed edges (px, py, qx, qy) of every ring, outer rings counter-clockwise and holes clockwise."""
    polys = df.select(key, member, F.explode(geom).alias("polygon"))
    rings = polys.select(key, member, F.posexplode("polygon").alias("ring_idx", "ring"))
    rings = rings.withColumn("ring", G.open_ring(F.col("ring")))
    area = G.ring_signed_area(F.col("ring"))
    want_ccw = F.col("ring_idx") == 0
    flip = (want_ccw & (area < 0)) | (~want_ccw & (area > 0))
    rings = rings.withColumn("ring", F.when(flip, F.reverse("ring")).otherwise(F.col("ring")))
    edges = rings.select(
        key, member,
        F.explode(F.transform("ring", lambda p, i: F.struct(
            p.x.alias("px"), p.y.alias("py"),
            F.get(F.col("ring"), (i + 1) % F.size("ring")).x.alias("qx"),
            F.get(F.col("ring"), (i + 1) % F.size("ring")).y.alias("qy"),
        ))).alias("e"),
    )
    return edges.select(key, member, "e.*").where((F.col("px") != F.col("qx")) | (F.col("py") != F.col("qy")))


def outline_edges(edges: DataFrame, key: str) -> DataFrame:
    """Edges seen an odd number of times within a key, with their original direction."""
    p = F.struct(F.col("px").alias("x"), F.col("py").alias("y"))
    q = F.struct(F.col("qx").alias("x"), F.col("qy").alias("y"))
    lo_first = p <= q
    undirected = edges.select(
        key,
        F.when(lo_first, p).otherwise(q).alias("a"),
        F.when(lo_first, q).otherwise(p).alias("b"),
        F.struct("px", "py", "qx", "qy").alias("d"),
    )
    counted = undirected.groupBy(key, "a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("d").alias("d"))
    return counted.where(F.col("n") % 2 == 1).select(key, "d.*")


def split_at_vertices(edges: DataFrame, key: str, bin_size: float = NODE_BIN) -> DataFrame:
    """`edges` (as from `outline_edges`) cut at every vertex of the same key that lies on them, in the same direction.

    Edges and vertices meet in square bins; a vertex within `ON_EDGE` metres of an edge lies on it.
    """
    numbered = edges.withColumn("edge", F.struct("px", "py", "qx", "qy"))
    boxes = numbered.select(F.col(key).alias("_key"), "edge", *[
        (end(f"p{axis}", f"q{axis}") + margin).alias(f"{axis}{name}") for name, end, margin in (("min", F.least, -ON_EDGE), ("max", F.greatest, ON_EDGE)) for axis in "xy"])
    vertices = edges.select(key, F.col("px").alias("vx"), F.col("py").alias("vy")).union(edges.select(key, "qx", "qy")).distinct()
    met = points_in_rects(vertices, "vx", "vy", boxes, bin_size).where(F.col(key) == F.col("_key"))
    dx, dy = F.col("edge.qx") - F.col("edge.px"), F.col("edge.qy") - F.col("edge.py")
    ax, ay = F.col("vx") - F.col("edge.px"), F.col("vy") - F.col("edge.py")
    length = F.sqrt(dx * dx + dy * dy)
    along, off = (ax * dx + ay * dy) / length, F.abs(ax * dy - ay * dx) / length
    on = met.where((off <= ON_EDGE) & (along > ON_EDGE) & (along < length - ON_EDGE))
    cuts = on.groupBy(key, "edge").agg(F.array_sort(F.collect_list(F.struct(along.alias("along"), "vx", "vy"))).alias("cuts"))
    joined = numbered.join(cuts, [key, "edge"], "left")
    point = lambda x, y: F.struct(x.alias("x"), y.alias("y"))
    inner = F.coalesce(F.transform("cuts", lambda c: point(c.vx, c.vy)), F.array().cast("array<struct<x:double,y:double>>"))
    path = joined.select(key, F.concat(F.array(point(F.col("px"), F.col("py"))), inner, F.array(point(F.col("qx"), F.col("qy")))).alias("path"))
    steps = F.transform(F.slice("path", F.lit(1), F.size("path") - 1), lambda p, i: F.struct(
        p.x.alias("px"), p.y.alias("py"), F.get("path", i + 1).x.alias("qx"), F.get("path", i + 1).y.alias("qy")))
    return path.select(key, F.explode(steps).alias("e")).select(key, "e.*")


def _stitch(pdf: pd.DataFrame, key: str) -> pd.DataFrame:
    """Chain directed outline edges of one key into closed rings; group holes under their outer ring."""
    nxt: dict[tuple, list[int]] = {}
    starts = list(zip(pdf.px.to_numpy(), pdf.py.to_numpy()))
    ends = list(zip(pdf.qx.to_numpy(), pdf.qy.to_numpy()))
    for i, s in enumerate(starts):
        nxt.setdefault(s, []).append(i)
    used = np.zeros(len(starts), dtype=bool)
    rings = []
    for i in range(len(starts)):
        if used[i]:
            continue
        ring = [starts[i]]
        j = i
        while True:
            used[j] = True
            end = ends[j]
            ring.append(end)
            if end == ring[0]:
                break
            cand = [k for k in nxt.get(end, []) if not used[k]]
            if not cand:
                break
            j = cand[0]
        rings.append(ring)

    def signed_area(r):
        x = np.array([p[0] for p in r]) - r[0][0]
        y = np.array([p[1] for p in r]) - r[0][1]
        return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))

    def contains(r, pt):
        x, y = pt
        inside = False
        for (x1, y1), (x2, y2) in zip(r[:-1], r[1:]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
        return inside

    outers = [r for r in rings if signed_area(r) > 0]
    holes = [r for r in rings if signed_area(r) <= 0]
    polygons = [[o] for o in outers]
    for h in holes:
        probe = ((h[0][0] + h[1][0]) / 2.0, (h[0][1] + h[1][1]) / 2.0)
        owners = [p for p in polygons if contains(p[0], probe)]
        if owners:
            # the smallest enclosing outer ring owns the hole
            owner = min(owners, key=lambda p: abs(signed_area(p[0])))
            owner.append(h)
        else:
            polygons.append([h[::-1]])
    geom = [[[{"x": float(px), "y": float(py)} for px, py in ring] for ring in poly] for poly in polygons]
    return pd.DataFrame({key: [pdf[key].iloc[0]], "geom": [geom]})


def dissolve_by_key(df: DataFrame, key: str, member: str, geom: str = "geom") -> DataFrame:
    """One row per key: geom (union outline), area, perimeter, n_members."""
    edges = oriented_edges(df, key, member, geom)
    left = materialize(outline_edges(edges, key))
    outline = outline_edges(split_at_vertices(left, key), key)
    measures = outline.groupBy(key).agg(
        (F.sum(F.col("px") * F.col("qy") - F.col("qx") * F.col("py")) / 2.0).alias("area"),
        F.sum(F.sqrt((F.col("qx") - F.col("px")) ** 2 + (F.col("qy") - F.col("py")) ** 2)).alias("perimeter"),
    )
    members = df.groupBy(key).agg(F.count_distinct(member).alias("n_members"))
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("geom", GEOMETRY)])
    shapes = outline.groupBy(key).applyInPandas(lambda pdf: _stitch(pdf, key), schema)
    return (
        members.join(shapes, key, "left").join(measures, key, "left")
        .select(key, "geom", F.coalesce("area", F.lit(0.0)).alias("area"),
                F.coalesce("perimeter", F.lit(0.0)).alias("perimeter"), F.col("n_members").cast("long"))
    )
