-- Count, missing values, extremes, quartiles (linear interpolation) and mean of each cleaned weather variable.
SELECT variable, count(*) AS n_rows, count(*) - count(value) AS n_null, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, avg(value) AS mean,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM (
    SELECT 't_q' AS variable, t_q AS value FROM clean_weather
    UNION ALL SELECT 'tinf_h_q', tinf_h_q FROM clean_weather
    UNION ALL SELECT 'tsup_h_q', tsup_h_q FROM clean_weather
    UNION ALL SELECT 'ff_q', ff_q FROM clean_weather
    UNION ALL SELECT 'hu_q', hu_q FROM clean_weather
) AS stacked
GROUP BY variable
