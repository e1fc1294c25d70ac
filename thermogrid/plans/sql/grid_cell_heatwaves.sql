-- Dual-threshold alert heatwave days per grid cell, from cell-day means of the clean weather: three-row trailing
-- means of min/max temperature against the department thresholds, each day covered by a qualifying window is
-- hot, and breaks of one or two rows between hot rows of the same cell and summer are filled.
WITH daily AS (
    SELECT num_maille, date, year, avg(tinf_h_q) AS temp_min, avg(tsup_h_q) AS temp_max
    FROM clean_weather
    GROUP BY num_maille, date, year
),
thresholds AS (
    SELECT CASE WHEN length(dpt) = 1 THEN '0' || dpt ELSE dpt END AS dpt, ibm_min, ibm_max FROM sacs_thresholds
),
rolled AS (
    SELECT d.num_maille, d.date, d.year, t.ibm_min, t.ibm_max,
           (lag(d.temp_min, 2) OVER w + lag(d.temp_min, 1) OVER w + d.temp_min) / 3 AS temp_min3,
           (lag(d.temp_max, 2) OVER w + lag(d.temp_max, 1) OVER w + d.temp_max) / 3 AS temp_max3,
           row_number() OVER w AS rn
    FROM daily AS d
    LEFT JOIN grid_points AS g ON g.num_maille = d.num_maille
    LEFT JOIN thresholds AS t ON t.dpt = g.num_dep
    WINDOW w AS (PARTITION BY d.num_maille, d.year ORDER BY d.date)
),
days AS (
    SELECT *, CAST(temp_min3 >= ibm_min AND temp_max3 >= ibm_max AS INTEGER) AS sacs_day FROM rolled
),
covered AS (
    SELECT *,
           CAST(sacs_day = 1 OR lead(sacs_day, 1) OVER w = 1 OR lead(sacs_day, 2) OVER w = 1 AS INTEGER) AS hw_sacs_raw
    FROM days
    WINDOW w AS (PARTITION BY num_maille, year ORDER BY date)
),
neighbours AS (
    SELECT *,
           max(CASE WHEN coalesce(hw_sacs_raw, 0) = 1 THEN rn END) OVER (
               PARTITION BY num_maille, year ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_hot,
           min(CASE WHEN coalesce(hw_sacs_raw, 0) = 1 THEN rn END) OVER (
               PARTITION BY num_maille, year ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_hot
    FROM covered
)
SELECT num_maille, date, sacs_day, hw_sacs_raw,
       CASE WHEN coalesce(hw_sacs_raw, 0) = 1 OR next_hot - prev_hot - 1 BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS hw_sacs
FROM neighbours
