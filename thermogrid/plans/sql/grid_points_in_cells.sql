-- Territory cells with every grid point (hectometre coordinates, as metres) lying in their closed square;
-- a cell without any point keeps one row with a NULL point.
WITH boxes AS (
    SELECT maille,
           list_min(list_transform(flatten(flatten(geom)), lambda p: p.x)) AS xmin,
           list_max(list_transform(flatten(flatten(geom)), lambda p: p.x)) AS xmax,
           list_min(list_transform(flatten(flatten(geom)), lambda p: p.y)) AS ymin,
           list_max(list_transform(flatten(flatten(geom)), lambda p: p.y)) AS ymax
    FROM territory_cells
)
SELECT b.maille, g.num_maille
FROM boxes AS b
LEFT JOIN grid_points AS g
    ON g.lambx * 100 BETWEEN b.xmin AND b.xmax AND g.lamby * 100 BETWEEN b.ymin AND b.ymax
