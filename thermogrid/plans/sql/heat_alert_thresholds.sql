-- Per department: 99.5 % quantiles of summer three-day means of the lowest and highest temperatures, and quantiles of the daily mean.
WITH parsed AS (
    SELECT
        CASE WHEN regexp_full_match(DATE, '[0-9]{8}') THEN CAST(try_strptime(DATE, '%Y%m%d') AS DATE) END AS date,
        [CASE WHEN regexp_full_match(trim(s, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(s, ' ' || chr(9)) AS DOUBLE) END
         FOR s IN [LAMBX, LAMBY, T_Q, TINF_H_Q, TSUP_H_Q, FF_Q, HU_Q]] AS v
    FROM weather_grid_raw
),
point_days AS (
    SELECT num_maille, num_dep AS dpt, p.date, avg(v[3]) AS t_q, avg(v[4]) AS tinf, avg(v[5]) AS tsup
    FROM (SELECT DISTINCT * FROM parsed) p JOIN grid_points g ON v[1] = g.lambx AND v[2] = g.lamby
    WHERE p.date IS NOT NULL AND num_dep IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT dpt, date, avg(t_q) AS t_q, avg(tinf) AS tinf, avg(tsup) AS tsup FROM point_days GROUP BY ALL
),
rolled AS (
    SELECT dpt, date, t_q,
        (lag(tinf, 2) OVER w + lag(tinf) OVER w + tinf) / 3 AS tinf3,
        (lag(tsup, 2) OVER w + lag(tsup) OVER w + tsup) / 3 AS tsup3
    FROM days WINDOW w AS (PARTITION BY dpt ORDER BY date)
)
SELECT dpt,
    quantile_cont(tinf3, 0.995) FILTER (WHERE month(date) BETWEEN 6 AND 8) AS ibm_min,
    quantile_cont(tsup3, 0.995) FILTER (WHERE month(date) BETWEEN 6 AND 8) AS ibm_max,
    quantile_cont(t_q, 0.995) AS p99_5_tmean, quantile_cont(t_q, 0.975) AS p97_5_tmean, quantile_cont(t_q, 0.95) AS p95_tmean
FROM rolled GROUP BY dpt
