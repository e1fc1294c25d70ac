-- Keys carried by more than one row in inputs meant to hold one row per key (NULL keys not reported), with the
-- stored chosen population pieces `pop_centroid_pick` as the third input.
SELECT 'municipalities' AS source, insee_com AS "key", count(*) AS n FROM municipalities
WHERE insee_com IS NOT NULL GROUP BY insee_com HAVING count(*) > 1
UNION ALL
SELECT 'commune_codes', com23_code, count(*) FROM commune_codes
WHERE com23_code IS NOT NULL GROUP BY com23_code HAVING count(*) > 1
UNION ALL
SELECT 'pop_centroid_pick', insee_com, count(*) FROM pop_centroid_pick
WHERE insee_com IS NOT NULL GROUP BY insee_com HAVING count(*) > 1
