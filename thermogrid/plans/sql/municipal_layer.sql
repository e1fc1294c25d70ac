-- The municipal boundary layer as read back from GeoJSON features: code, name and polygons, every row.
SELECT insee_com, nom, geom FROM municipalities
