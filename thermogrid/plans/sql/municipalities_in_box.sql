-- Municipality rows lying wholly inside the layer's own bounding box (every bound missing takes the layer's
-- extreme), borders included; repeats kept. A row is inside exactly when its own extremes are.
WITH extents AS (
    SELECT insee_com, nom,
           list_min(list_transform(flatten(flatten(geom)), lambda p: p.x)) AS x0,
           list_max(list_transform(flatten(flatten(geom)), lambda p: p.x)) AS x1,
           list_min(list_transform(flatten(flatten(geom)), lambda p: p.y)) AS y0,
           list_max(list_transform(flatten(flatten(geom)), lambda p: p.y)) AS y1
    FROM municipalities
)
SELECT insee_com, nom
FROM extents
WHERE x0 >= (SELECT min(x0) FROM extents) AND x1 <= (SELECT max(x1) FROM extents)
  AND y0 >= (SELECT min(y0) FROM extents) AND y1 <= (SELECT max(y1) FROM extents)
