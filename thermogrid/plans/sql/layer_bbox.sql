-- Bounding box over every point of every ring of every municipality.
WITH polys AS (SELECT unnest(geom) AS poly FROM municipalities),
     rings AS (SELECT unnest(poly) AS ring FROM polys),
     pts AS (SELECT unnest(ring) AS p FROM rings)
SELECT MIN(p.x) AS xmin, MIN(p.y) AS ymin, MAX(p.x) AS xmax, MAX(p.y) AS ymax FROM pts
