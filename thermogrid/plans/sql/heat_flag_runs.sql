-- Runs of equal peak, start and interruption flags per area and summer, NULL being a value of its own.
WITH days AS (
    SELECT pmsi23_code, date, max(temp_mean) AS t FROM area_series GROUP BY ALL
),
flags AS (
    SELECT d.pmsi23_code, CAST(year(d.date) AS INTEGER) AS year, d.date,
        [CAST(t > p99_5_tmean AS INTEGER), CAST(t > p97_5_tmean AS INTEGER), CAST(t < p95_tmean AS INTEGER)] AS f
    FROM days d LEFT JOIN mf_thresholds m ON substr(d.pmsi23_code, 1, 2) = CASE WHEN length(m.dpt) = 1 THEN '0' || m.dpt ELSE m.dpt END
),
long AS (
    SELECT pmsi23_code, year, date, ['spic', 'sdeb', 'sint'][i] AS flag, f[i] AS value FROM flags, (SELECT unnest([1, 2, 3]) AS i)
),
changes AS (
    SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS change
    FROM long WINDOW w AS (PARTITION BY pmsi23_code, year, flag ORDER BY date)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE change) OVER (PARTITION BY pmsi23_code, year, flag ORDER BY date) AS run FROM changes
)
SELECT pmsi23_code, year, flag, value, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days
FROM numbered GROUP BY pmsi23_code, year, flag, run, value
