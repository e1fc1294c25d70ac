-- Mainland and island municipalities: overseas code prefixes 96, 97 and 98 dropped.
SELECT insee_com, nom, substr(insee_com, 1, 2) AS dept, geom
FROM municipalities
WHERE NOT regexp_full_match(substr(insee_com, 1, 2), '[0-9]{2}')
   OR CAST(substr(insee_com, 1, 2) AS INTEGER) <= 95
