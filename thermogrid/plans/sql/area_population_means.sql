-- Population-weighted daily values per health-area code from stored municipal values `centroid_daily`.
-- A municipality without a code lands in the NULL code; without a population its weight is unknown. A value is
-- unknown when any weight is unknown, when a value is missing with a non-zero weight, or when the weights sum to 0.
WITH area_map AS (
    SELECT DISTINCT com23_code, pmsi23_code
    FROM commune_codes
    WHERE NOT (com23_code LIKE '96%' OR com23_code LIKE '97%' OR com23_code LIKE '98%')
),
weighted AS (
    SELECT m.pmsi23_code, d.date, d.t_q, d.tsup_h_q, d.tinf_h_q, d.ff_q, d.hu_q, CAST(p.ptot AS DOUBLE) AS w
    FROM centroid_daily AS d
    LEFT JOIN area_map AS m ON m.com23_code = d.insee_com
    LEFT JOIN commune_population AS p ON p.com = d.insee_com
)
SELECT pmsi23_code, date,
       CASE WHEN bool_or(w IS NULL OR (t_q IS NULL AND w <> 0)) OR sum(w) = 0 THEN NULL
            ELSE coalesce(sum(CASE WHEN w <> 0 THEN t_q * w END), 0) / sum(w) END AS temp_mean,
       CASE WHEN bool_or(w IS NULL OR (tsup_h_q IS NULL AND w <> 0)) OR sum(w) = 0 THEN NULL
            ELSE coalesce(sum(CASE WHEN w <> 0 THEN tsup_h_q * w END), 0) / sum(w) END AS temp_max,
       CASE WHEN bool_or(w IS NULL OR (tinf_h_q IS NULL AND w <> 0)) OR sum(w) = 0 THEN NULL
            ELSE coalesce(sum(CASE WHEN w <> 0 THEN tinf_h_q * w END), 0) / sum(w) END AS temp_min,
       CASE WHEN bool_or(w IS NULL OR (ff_q IS NULL AND w <> 0)) OR sum(w) = 0 THEN NULL
            ELSE coalesce(sum(CASE WHEN w <> 0 THEN ff_q * w END), 0) / sum(w) END AS wind,
       CASE WHEN bool_or(w IS NULL OR (hu_q IS NULL AND w <> 0)) OR sum(w) = 0 THEN NULL
            ELSE coalesce(sum(CASE WHEN w <> 0 THEN hu_q * w END), 0) / sum(w) END AS hum
FROM weighted
GROUP BY pmsi23_code, date
