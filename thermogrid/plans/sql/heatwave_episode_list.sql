-- National-service heatwave episodes of the stored wide table `heatwaves`: maximal runs of flagged rows per area
-- and summer, with first and last day, length and the highest daily mean temperature.
WITH numbered AS (
    SELECT pmsi23_code, CAST(year(date) AS INTEGER) AS year, date, temp_mean, hw_mff,
           row_number() OVER (PARTITION BY pmsi23_code, year(date) ORDER BY date) AS rn
    FROM heatwaves
),
flagged AS (
    SELECT *, rn - row_number() OVER (PARTITION BY pmsi23_code, year ORDER BY date) AS island
    FROM numbered
    WHERE hw_mff = 1
)
SELECT pmsi23_code, year, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
       max(temp_mean) AS peak_temp_mean
FROM flagged
GROUP BY pmsi23_code, year, island
