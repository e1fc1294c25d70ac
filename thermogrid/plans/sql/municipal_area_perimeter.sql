-- Planar area of each municipality row (per polygon: outer ring minus holes, orientation ignored; summed over
-- polygons), the total length of all its rings, and its number of polygons.
SELECT insee_com,
       list_sum(list_transform(geom, lambda poly:
           abs(list_sum(list_transform(range(1, len(poly[1])), lambda i:
               poly[1][i].x * poly[1][i + 1].y - poly[1][i + 1].x * poly[1][i].y))) / 2
           - coalesce(list_sum(list_transform(poly[2:], lambda hole:
               abs(list_sum(list_transform(range(1, len(hole)), lambda i:
                   hole[i].x * hole[i + 1].y - hole[i + 1].x * hole[i].y))) / 2)), 0)
       )) AS area,
       list_sum(list_transform(geom, lambda poly: list_sum(list_transform(poly, lambda ring:
           list_sum(list_transform(range(1, len(ring)), lambda i:
               sqrt(pow(ring[i + 1].x - ring[i].x, 2) + pow(ring[i + 1].y - ring[i].y, 2)))))))) AS perimeter,
       CAST(len(geom) AS INTEGER) AS n_polygons
FROM municipalities
