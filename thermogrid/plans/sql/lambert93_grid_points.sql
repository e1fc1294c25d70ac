-- Grid point longitude/latitude (degrees, GRS80 ellipsoid) projected by the Lambert conformal conic of EPSG 2154:
-- standard parallels 44 and 49 degrees, origin latitude 46.5, central meridian 3, false origin (700000, 6600000).
WITH ellipsoid AS (
    SELECT 6378137.0 AS a, sqrt(2 * (1 / 298.257222101) - (1 / 298.257222101) * (1 / 298.257222101)) AS e
),
parallels AS (
    SELECT a, e, radians(44.0) AS p1, radians(49.0) AS p2, radians(46.5) AS p0 FROM ellipsoid
),
scale AS (
    SELECT a, e,
           cos(p1) / sqrt(1 - e * e * sin(p1) * sin(p1)) AS m1,
           cos(p2) / sqrt(1 - e * e * sin(p2) * sin(p2)) AS m2,
           tan(pi() / 4 - p1 / 2) / pow((1 - e * sin(p1)) / (1 + e * sin(p1)), e / 2) AS t1,
           tan(pi() / 4 - p2 / 2) / pow((1 - e * sin(p2)) / (1 + e * sin(p2)), e / 2) AS t2,
           tan(pi() / 4 - p0 / 2) / pow((1 - e * sin(p0)) / (1 + e * sin(p0)), e / 2) AS t0
    FROM parallels
),
cone AS (
    SELECT a, e, t0, t1, m1, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM scale
),
projection AS (
    SELECT e, n, a * (m1 / (n * pow(t1, n))) AS af, a * (m1 / (n * pow(t1, n))) * pow(t0, n) AS rho0 FROM cone
),
polar AS (
    SELECT g.num_maille,
           (SELECT af FROM projection) * pow(
               tan(pi() / 4 - radians(g.lat_dg) / 2)
               / pow((1 - (SELECT e FROM projection) * sin(radians(g.lat_dg)))
                     / (1 + (SELECT e FROM projection) * sin(radians(g.lat_dg))), (SELECT e FROM projection) / 2),
               (SELECT n FROM projection)) AS rho,
           (SELECT n FROM projection) * (radians(g.lon_dg) - radians(3.0)) AS theta
    FROM grid_points AS g
)
SELECT num_maille, 700000.0 + rho * sin(theta) AS x,
       6600000.0 + (SELECT rho0 FROM projection) - rho * cos(theta) AS y
FROM polar
