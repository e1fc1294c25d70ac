-- Codes lost at each mapping step, given the stored chosen population pieces `pop_centroid_pick`.
SELECT DISTINCT 'no_area_code' AS "check", insee_com AS code FROM municipalities
WHERE insee_com NOT IN (SELECT com23_code FROM commune_codes WHERE com23_code IS NOT NULL)
UNION ALL
SELECT DISTINCT 'no_municipality', com23_code FROM commune_codes
WHERE com23_code NOT IN (SELECT insee_com FROM municipalities WHERE insee_com IS NOT NULL)
UNION ALL
SELECT DISTINCT 'no_population', insee_com FROM municipalities
WHERE insee_com NOT IN (SELECT com FROM commune_population WHERE com IS NOT NULL)
UNION ALL
SELECT DISTINCT 'no_population_square', insee_com FROM municipalities
WHERE insee_com NOT IN (SELECT insee_com FROM pop_centroid_pick WHERE insee_com IS NOT NULL)
