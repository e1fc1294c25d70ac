-- Area centroid of each municipality code: per distinct (code, outline) row, the signed first moments of every
-- ring (outer rings count positive, holes negative, whatever their orientation), added over the code's rows.
WITH outlines AS (
    SELECT DISTINCT insee_com, geom FROM municipalities
),
rings AS (
    SELECT insee_com,
           unnest(list_transform(geom, lambda poly: list_transform(range(1, len(poly) + 1), lambda k: {
               'ring': poly[k], 'hole': k > 1}))) AS ring_list
    FROM outlines
),
each_ring AS (
    SELECT insee_com, unnest(ring_list) AS r FROM rings
),
moments AS (
    SELECT insee_com, r.hole AS hole,
           list_sum(list_transform(range(1, len(r.ring)), lambda i:
               r.ring[i].x * r.ring[i + 1].y - r.ring[i + 1].x * r.ring[i].y)) / 2 AS a,
           list_sum(list_transform(range(1, len(r.ring)), lambda i:
               (r.ring[i].x + r.ring[i + 1].x) * (r.ring[i].x * r.ring[i + 1].y - r.ring[i + 1].x * r.ring[i].y))) / 6 AS mx,
           list_sum(list_transform(range(1, len(r.ring)), lambda i:
               (r.ring[i].y + r.ring[i + 1].y) * (r.ring[i].x * r.ring[i + 1].y - r.ring[i + 1].x * r.ring[i].y))) / 6 AS my
    FROM each_ring
),
signed AS (
    SELECT insee_com,
           CASE WHEN (a >= 0) = (NOT hole) THEN 1 ELSE -1 END AS s, a, mx, my
    FROM moments
)
SELECT insee_com, sum(s * mx) / nullif(sum(s * a), 0) AS x, sum(s * my) / nullif(sum(s * a), 0) AS y
FROM signed
GROUP BY insee_com
