-- Population-weighted department means; an unknown population, or an unknown value of inhabited areas, makes the result unknown.
SELECT substr(pmsi23_code, 1, 2) AS dpt, date,
    CASE WHEN NOT bool_or(ptot IS NULL OR (temp_mean IS NULL AND ptot <> 0)) THEN sum(temp_mean * ptot) FILTER (WHERE ptot <> 0) / nullif(sum(ptot), 0) END AS temp_mean,
    CASE WHEN NOT bool_or(ptot IS NULL OR (temp_max IS NULL AND ptot <> 0)) THEN sum(temp_max * ptot) FILTER (WHERE ptot <> 0) / nullif(sum(ptot), 0) END AS temp_max,
    CASE WHEN NOT bool_or(ptot IS NULL OR (temp_min IS NULL AND ptot <> 0)) THEN sum(temp_min * ptot) FILTER (WHERE ptot <> 0) / nullif(sum(ptot), 0) END AS temp_min,
    CASE WHEN NOT bool_or(ptot IS NULL OR (wind IS NULL AND ptot <> 0)) THEN sum(wind * ptot) FILTER (WHERE ptot <> 0) / nullif(sum(ptot), 0) END AS wind,
    CASE WHEN NOT bool_or(ptot IS NULL OR (hum IS NULL AND ptot <> 0)) THEN sum(hum * ptot) FILTER (WHERE ptot <> 0) / nullif(sum(ptot), 0) END AS hum
FROM (SELECT DISTINCT * FROM area_series)
GROUP BY ALL
