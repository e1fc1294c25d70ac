-- Grid points checked against the text coordinate list (decimal comma), on all four coordinates.
WITH ext AS (
    SELECT
        CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(a AS DOUBLE) END AS x,
        CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(b AS DOUBLE) END AS y,
        CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(d AS DOUBLE) END AS lon
    FROM (
        SELECT
            replace(regexp_replace(lambx_hm, '^[ \t]+|[ \t]+$', '', 'g'), ',', '.') AS a,
            replace(regexp_replace(lamby_hm, '^[ \t]+|[ \t]+$', '', 'g'), ',', '.') AS b,
            replace(regexp_replace(lat_dg, '^[ \t]+|[ \t]+$', '', 'g'), ',', '.') AS c,
            replace(regexp_replace(lon_dg, '^[ \t]+|[ \t]+$', '', 'g'), ',', '.') AS d
        FROM grid_points_ext
    ) s
)
SELECT g.num_maille, g.lambx, g.lamby, g.lat_dg, g.lon_dg,
       EXISTS (SELECT 1 FROM ext e WHERE e.x = g.lambx AND e.y = g.lamby AND e.lat = g.lat_dg AND e.lon = g.lon_dg)
           AS matched,
       (SELECT COUNT(*) FROM ext e WHERE e.x = g.lambx AND e.y = g.lamby) AS n_ext
FROM grid_points g
