"""Planar geometry as Catalyst expressions over nested arrays.

A geometry column is ARRAY<ARRAY<ARRAY<STRUCT<x DOUBLE, y DOUBLE>>>>: polygons -> rings (first ring outer, the
others holes) -> points. Stored rings are closed (first point = last point); the expressions below work on *open*
rings (closing point dropped) and walk edges cyclically, so clipped rings need no re-closing.

Everything is built from higher-order functions (transform, aggregate, filter), so it runs inside whole-stage
code generation with no Python in the loop. Areas and centroids are computed relative to the ring's first point,
which keeps the shoelace sums exact for integer-valued metre coordinates far from the origin.

Clipping is Sutherland-Hodgman against the half-planes of a convex clip region: a rectangle (a grid cell or a
population square) or a triangle. The subject may be concave: the zero-width bridges the algorithm
can leave add no area and no moment, so areas and centroids of the clipped piece stay exact. A polygon with
holes is clipped ring by ring; its piece area is the clipped outer area minus the clipped hole areas.

Two polygons of any shape are overlaid through triangles: a ring is the sum of the triangles between its first point and
each edge, counted negative where the edge runs backwards. One polygon is cut up like that, the other is clipped by each
triangle, and the signed areas and moments of all clips add up to those of the common part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermogrid.functions.values import col_of


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to body(v) as a lambda variable.

    Helpers below refer to their input many times (once per edge); binding a derived ring this way keeps it
    from being recomputed at every reference.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def open_ring(ring: Column) -> Column:
    """Drop the closing point when the ring repeats its first point at the end."""

    def body(r):
        n = F.size(r)
        return F.when((n > 1) & (F.get(r, 0) == F.get(r, n - 1)), F.slice(r, 1, F.greatest(n - 1, F.lit(1)))).otherwise(r)

    return let(ring, body)


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def _edge_terms(ring: Column, term) -> Column:
    """Apply term(p, q, o) to every edge p->q of an open ring (o = first point, used as local origin)."""
    return let(ring, lambda r: F.transform(r, lambda p, i: term(p, F.get(r, (i + 1) % F.size(r)), F.get(r, 0))))


def ring_signed_area(ring: Column) -> Column:
    """Signed shoelace area of an open ring (counter-clockwise positive)."""
    cross = _edge_terms(
        ring, lambda p, q, o: (p.x - o.x) * (q.y - o.y) - (q.x - o.x) * (p.y - o.y)
    )
    return _sum(cross) / 2.0


def ring_moments(ring: Column) -> Column:
    """STRUCT(a signed area, mx, my) with mx = a * centroid x (likewise y), for an open ring."""

    def term(p, q, o):
        px, py, qx, qy = p.x - o.x, p.y - o.y, q.x - o.x, q.y - o.y
        c = px * qy - qx * py
        return F.struct(c.alias("c"), ((px + qx) * c).alias("cx"), ((py + qy) * c).alias("cy"))

    def body(r):
        zero = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
        s = F.aggregate(
            _edge_terms(r, term), zero,
            lambda acc, t: F.struct((acc.c + t.c).alias("c"), (acc.cx + t.cx).alias("cx"), (acc.cy + t.cy).alias("cy")),
        )
        o = F.get(r, 0)
        a = s.c / 2.0
        # shift the first moment back from the local origin: m = s + a * o
        return F.struct(a.alias("a"), (s.cx / 6.0 + a * o.x).alias("mx"), (s.cy / 6.0 + a * o.y).alias("my"))

    zero_m = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return let(ring, lambda r: F.when(F.size(r) == 0, zero_m).otherwise(body(r)))


def ring_length(ring: Column) -> Column:
    """Perimeter of an open ring, closing edge included."""
    return _sum(_edge_terms(ring, lambda p, q, o: F.sqrt((q.x - p.x) * (q.x - p.x) + (q.y - p.y) * (q.y - p.y))))


def polygon_area(polygon: Column) -> Column:
    """Area of one polygon: |outer| minus |holes|, whatever the ring orientation."""
    areas = F.transform(polygon, lambda r, i: F.when(i == 0, 1.0).otherwise(-1.0) * F.abs(ring_signed_area(open_ring(r))))
    return _sum(areas)


def geometry_area(geom: str | Column) -> Column:
    return _sum(F.transform(col_of(geom), polygon_area))


def geometry_perimeter(geom: str | Column) -> Column:
    """Total length of every ring (outer and holes) of every polygon."""
    return _sum(F.transform(col_of(geom), lambda poly: _sum(F.transform(poly, lambda r: ring_length(open_ring(r))))))


def _polygon_moments(polygon: Column) -> Column:
    """STRUCT(a, mx, my) of a polygon as a region: outer counted positive, holes negative, by absolute area."""

    def ring_term(r, i):
        # orient each ring by the sign of its area so that outer adds and holes subtract
        return let(ring_moments(open_ring(r)), lambda m: _oriented(m, i))

    return _sum_moments(F.transform(polygon, ring_term))


def _oriented(m: Column, i: Column) -> Column:
    s = F.when(i == 0, 1.0).otherwise(-1.0) * F.when(m.a < 0, -1.0).otherwise(1.0)
    return F.struct((s * m.a).alias("a"), (s * m.mx).alias("mx"), (s * m.my).alias("my"))


def _sum_moments(arr: Column) -> Column:
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(
        arr, zero,
        lambda acc, m: F.struct((acc.a + m.a).alias("a"), (acc.mx + m.mx).alias("mx"), (acc.my + m.my).alias("my")),
    )


def geometry_moments(geom: str | Column) -> Column:
    """Summed area moments STRUCT(a, mx, my) of a (multi)polygon region, to be added across rows."""
    return _sum_moments(F.transform(col_of(geom), _polygon_moments))


def geometry_centroid(geom: str | Column) -> Column:
    """Area centroid STRUCT(x, y) of a (multi)polygon region; NULL when its area is 0."""
    return let(
        _sum_moments(F.transform(col_of(geom), _polygon_moments)),
        lambda m: F.struct(F.try_divide(m.mx, m.a).alias("x"), F.try_divide(m.my, m.a).alias("y")),
    )


def all_points(geom: str | Column) -> Column:
    return F.flatten(F.flatten(col_of(geom)))


def geometry_bbox(geom: str | Column) -> Column:
    """STRUCT(xmin, ymin, xmax, ymax) over every point of every ring."""
    return _points_bbox(all_points(geom))


def polygon_bbox(polygon: Column) -> Column:
    return _points_bbox(F.flatten(polygon))


def _points_bbox(points: Column) -> Column:
    def body(pts):
        xs = F.transform(pts, lambda p: p.x)
        ys = F.transform(pts, lambda p: p.y)
        return F.struct(
            F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
        )

    return let(points, body)


# ---------------------------------------------------------------------------------------------------------------
# Clipping by an axis-aligned rectangle


def rect_half_planes(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """The rectangle as four half-planes a*x + b*y <= c."""

    def hp(a, b, c):
        return F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b"), c.cast("double").alias("c"))

    return F.array(hp(-1, 0, -xmin), hp(1, 0, xmax), hp(0, -1, -ymin), hp(0, 1, ymax))


def _clip_half_plane(ring: Column, h: Column) -> Column:
    """One Sutherland-Hodgman pass of an open ring against half-plane h."""
    n = F.size(ring)

    def edge(p, i):
        q = F.get(ring, (i + 1) % n)
        dp = h.a * p.x + h.b * p.y - h.c
        dq = h.a * q.x + h.b * q.y - h.c
        t = dp / (dp - dq)
        cut = F.struct((p.x + (q.x - p.x) * t).alias("x"), (p.y + (q.y - p.y) * t).alias("y"))
        q_pt = F.struct(q.x.alias("x"), q.y.alias("y"))
        return (
            F.when((dp <= 0) & (dq <= 0), F.array(q_pt))
            .when((dp <= 0) & (dq > 0), F.array(cut))
            .when((dp > 0) & (dq <= 0), F.array(cut, q_pt))
            .otherwise(F.array().cast("array<struct<x:double,y:double>>"))
        )

    return F.flatten(F.transform(ring, edge))


def clip_ring_to_rect(ring: Column, half_planes: Column) -> Column:
    """Open ring clipped to a convex region given as half-planes (empty array when nothing is left)."""
    start = F.transform(open_ring(ring), lambda p: F.struct(p.x.alias("x"), p.y.alias("y")))
    return F.aggregate(half_planes, start, lambda acc, h: _clip_half_plane(acc, h))


def clipped_polygon_moments(polygon: Column, half_planes: Column) -> Column:
    """STRUCT(a, mx, my) of polygon ∩ region: clipped outer minus clipped holes."""

    def ring_term(r, i):
        return let(ring_moments(clip_ring_to_rect(r, half_planes)), lambda m: _oriented(m, i))

    return _sum_moments(F.transform(polygon, ring_term))


def clipped_polygon_area(polygon: Column, half_planes: Column) -> Column:
    def ring_term(r, i):
        a = F.abs(ring_signed_area(clip_ring_to_rect(r, half_planes)))
        return F.when(i == 0, 1.0).otherwise(-1.0) * a

    return _sum(F.transform(polygon, ring_term))


# ---------------------------------------------------------------------------------------------------------------
# Overlay of two polygons


def signed_triangles(polygon: Column) -> Column:
    """ARRAY<STRUCT<sign, planes>>: triangles, as half-planes, whose signed sum is the polygon with its holes cut out."""

    def triangles(ring, hole):
        def of_edge(p, q, o):
            twice = (p.x - o.x) * (q.y - o.y) - (q.x - o.x) * (p.y - o.y)
            # half-planes have the triangle on the left of each side, so a clockwise triangle is walked backwards
            b, c = (F.when(twice > 0, F.struct(v.x.alias("x"), v.y.alias("y"))).otherwise(F.struct(w.x.alias("x"), w.y.alias("y"))) for v, w in ((p, q), (q, p)))
            side = lambda u, v: F.struct((v.y - u.y).alias("a"), (u.x - v.x).alias("b"), ((v.y - u.y) * u.x - (v.x - u.x) * u.y).alias("c"))
            return F.struct(F.signum(twice).alias("sign"), F.array(side(o, b), side(b, c), side(c, o)).alias("planes"))

        def oriented(r):
            turn = F.when((ring_signed_area(r) < 0) == hole, 1.0).otherwise(-1.0)
            return F.transform(_edge_terms(r, of_edge), lambda t: F.struct((t.sign * turn).alias("sign"), t.planes.alias("planes")))

        return let(open_ring(ring), oriented)

    return F.filter(F.flatten(F.transform(polygon, lambda r, i: triangles(r, i > 0))), lambda t: t.sign != 0)


def overlap_moments(polygon: Column, triangles: Column, within: Column | None = None) -> Column:
    """STRUCT(a, mx, my) of the part that `polygon` shares with the one that `triangles` (see above) were cut from.

    `within`, half-planes of a convex region, limits the common part further.
    """

    def clipped(t):
        planes = t.planes if within is None else F.concat(t.planes, within)
        return let(clipped_polygon_moments(polygon, planes),
                   lambda m: F.struct((t.sign * m.a).alias("a"), (t.sign * m.mx).alias("mx"), (t.sign * m.my).alias("my")))

    return _sum_moments(F.transform(triangles, clipped))


# ---------------------------------------------------------------------------------------------------------------
# Points and polygons


def point_polygon_distance(px: Column, py: Column, polygon: Column) -> Column:
    """Euclidean distance from a point to a polygon: 0 inside and on borders; from within a hole, the way to the nearest border.

    A point is inside when a ray from it crosses the rings an odd number of times.
    """

    def of_edge(p, q, _):
        dx, dy = q.x - p.x, q.y - p.y
        along = F.coalesce(F.try_divide((px - p.x) * dx + (py - p.y) * dy, dx * dx + dy * dy), F.lit(0.0))
        t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
        ex, ey = p.x + t * dx - px, p.y + t * dy - py
        crosses = ((p.y > py) != (q.y > py)) & (px < p.x + F.coalesce(F.try_divide((py - p.y) * dx, dy), F.lit(0.0)))
        return F.struct(F.sqrt(ex * ex + ey * ey).alias("d"), crosses.cast("int").alias("n"))

    def nearest(edges):
        crossings = F.aggregate(edges, F.lit(0), lambda n, e: n + e.n)
        return F.when(crossings % 2 == 1, F.lit(0.0)).otherwise(F.array_min(F.transform(edges, lambda e: e.d)))

    return let(F.flatten(F.transform(polygon, lambda r: _edge_terms(open_ring(r), of_edge))), nearest)


# ---------------------------------------------------------------------------------------------------------------
# Points and rectangles


def point_in_rect(px: Column, py: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Closed containment: a point on the border is inside."""
    return (px >= xmin) & (px <= xmax) & (py >= ymin) & (py <= ymax)


def point_rect_distance(px: Column, py: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Euclidean distance from a point to a closed rectangle (0 inside)."""
    dx = F.greatest(xmin - px, F.lit(0.0), px - xmax)
    dy = F.greatest(ymin - py, F.lit(0.0), py - ymax)
    return F.sqrt(dx * dx + dy * dy)


def geometry_within_box(geom: str | Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Every point of every ring lies in the closed box."""
    return F.forall(all_points(geom), lambda p: (p.x >= xmin) & (p.x <= xmax) & (p.y >= ymin) & (p.y <= ymax))


# ---------------------------------------------------------------------------------------------------------------
# Lambert-93 (EPSG 2154): Lambert conformal conic, two standard parallels, on the GRS80 ellipsoid

GRS80_A = 6378137.0  # semi-major axis, metres
GRS80_F = 1.0 / 298.257222101  # flattening
LAMBERT93 = {"lat1": 44.0, "lat2": 49.0, "lat0": 46.5, "lon0": 3.0, "x0": 700000.0, "y0": 6600000.0}


def _lcc_constants(a=GRS80_A, f=GRS80_F, lat1=44.0, lat2=49.0, lat0=46.5, **_):
    e = math.sqrt(2 * f - f * f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = a * big_f * t(p0) ** n
    return e, n, big_f, rho0


def to_lambert93(lon_deg: str | Column, lat_deg: str | Column) -> Column:
    """STRUCT(x, y) in metres of EPSG 2154 from longitude/latitude in degrees (no datum shift)."""
    e, n, big_f, rho0 = _lcc_constants(**LAMBERT93)
    phi = F.radians(col_of(lat_deg))
    lam = F.radians(col_of(lon_deg))
    es = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(e / 2))
    rho = F.lit(GRS80_A * big_f) * F.pow(t, F.lit(n))
    theta = F.lit(n) * (lam - F.lit(math.radians(LAMBERT93["lon0"])))
    x = F.lit(LAMBERT93["x0"]) + rho * F.sin(theta)
    y = F.lit(LAMBERT93["y0"] + rho0) - rho * F.cos(theta)
    return F.struct(x.alias("x"), y.alias("y"))


def from_lambert93(x: str | Column, y: str | Column) -> Column:
    """STRUCT(x longitude, y latitude) in degrees from metres of EPSG 2154, the way back from `to_lambert93`.

    The sine of the latitude follows from the isometric latitude by steps that each reduce the error by the square of the
    eccentricity (0.0067), so eight reach the precision of doubles.
    """
    e, n, big_f, rho0 = _lcc_constants(**LAMBERT93)
    dx, dy = col_of(x) - F.lit(LAMBERT93["x0"]), F.lit(LAMBERT93["y0"] + rho0) - col_of(y)
    isometric = -F.log(F.sqrt(dx * dx + dy * dy) / F.lit(GRS80_A * big_f)) / F.lit(n)
    sine = F.tanh(isometric)
    for _ in range(8):
        sine = F.tanh(isometric + F.lit(e) * F.atanh(F.lit(e) * sine))
    lon = F.degrees(F.atan2(dx, dy) / F.lit(n)) + F.lit(LAMBERT93["lon0"])
    return F.struct(lon.alias("x"), F.degrees(F.asin(sine)).alias("y"))
