-- Every heatwave definition and the heat index per area day, from a stored area daily table `area_daily`, with the
-- intermediate columns of each definition (trailing means, thresholds, day flags, episode days).
-- Series: rows with a code and a date, by (code, year) in date order; windows count rows, never cross a year.
WITH series AS (
    SELECT pmsi23_code, date, CAST(year(date) AS INTEGER) AS year, substr(pmsi23_code, 1, 2) AS dpt,
           temp_mean, temp_max, temp_min, hum
    FROM area_daily
    WHERE pmsi23_code IS NOT NULL AND date IS NOT NULL
),
sacs AS (
    SELECT CASE WHEN length(dpt) = 1 THEN '0' || dpt ELSE dpt END AS dpt, ibm_min, ibm_max FROM sacs_thresholds
),
national AS (
    SELECT CASE WHEN length(dpt) = 1 THEN '0' || dpt ELSE dpt END AS dpt, p99_5_tmean, p97_5_tmean, p95_tmean
    FROM mf_thresholds
),
percentiles AS (
    SELECT dpt, quantile_cont(temp_mean, 0.9) AS p90, quantile_cont(temp_mean, 0.95) AS p95,
           quantile_cont(temp_mean, 0.975) AS p97_5, quantile_cont(temp_mean, 0.995) AS p99_5
    FROM series
    GROUP BY dpt
),
day_flags AS (
    SELECT s.*, a.ibm_min, a.ibm_max, p.p90, p.p95, p.p97_5, p.p99_5,
           row_number() OVER w AS rn,
           (lag(temp_min, 2) OVER w + lag(temp_min, 1) OVER w + temp_min) / 3 AS temp_min02,
           (lag(temp_max, 2) OVER w + lag(temp_max, 1) OVER w + temp_max) / 3 AS temp_max02,
           CAST((lag(temp_min, 2) OVER w + lag(temp_min, 1) OVER w + temp_min) / 3 >= a.ibm_min
                AND (lag(temp_max, 2) OVER w + lag(temp_max, 1) OVER w + temp_max) / 3 >= a.ibm_max AS INTEGER)
               AS sacs_day,
           CAST(temp_mean > n.p99_5_tmean AS INTEGER) AS spic,
           CAST(temp_mean > n.p97_5_tmean AS INTEGER) AS sdeb,
           CAST(temp_mean < n.p95_tmean AS INTEGER) AS sint,
           CAST(temp_mean > p.p90 AS INTEGER) AS hw_90p,
           CAST(temp_mean > p.p95 AS INTEGER) AS hw_95p,
           CAST(temp_mean > p.p97_5 AS INTEGER) AS hw_97_5p,
           CAST(temp_mean > p.p99_5 AS INTEGER) AS hw_99_5p,
           CASE
               WHEN temp_mean >= 27 AND hum >= 40 THEN
                   -42.379 + 2.04901523 * (temp_mean * 9 / 5 + 32) + 10.14333127 * hum
                   - 0.22475541 * (temp_mean * 9 / 5 + 32) * hum
                   - 0.00683783 * (temp_mean * 9 / 5 + 32) * (temp_mean * 9 / 5 + 32)
                   - 0.05481717 * hum * hum
                   + 0.00122874 * (temp_mean * 9 / 5 + 32) * (temp_mean * 9 / 5 + 32) * hum
                   + 0.00085282 * (temp_mean * 9 / 5 + 32) * hum * hum
                   - 0.00000199 * (temp_mean * 9 / 5 + 32) * (temp_mean * 9 / 5 + 32) * hum * hum
               WHEN NOT (temp_mean >= 27 AND hum >= 40) THEN 0.0
           END AS hi
    FROM series AS s
    LEFT JOIN sacs AS a ON a.dpt = s.dpt
    LEFT JOIN national AS n ON n.dpt = s.dpt
    LEFT JOIN percentiles AS p ON p.dpt = s.dpt
    WINDOW w AS (PARTITION BY s.pmsi23_code, s.year ORDER BY s.date)
),
-- national-service episodes: runs of start-threshold days, chained across breaks of at most two rows without an
-- interruption day; a chain becomes an episode from its first run holding a peak day to its end
interruptions AS (
    SELECT pmsi23_code, year, rn, coalesce(spic, 0) AS peak, coalesce(sdeb, 0) AS start_day,
           sum(coalesce(sint, 0)) OVER (PARTITION BY pmsi23_code, year ORDER BY rn) AS sint_upto
    FROM day_flags
),
linked AS (
    SELECT pmsi23_code, year, rn, peak,
           rn - lag(rn) OVER k - 1 AS gap,
           sint_upto - lag(sint_upto) OVER k AS sint_between
    FROM interruptions
    WHERE start_day = 1
    WINDOW k AS (PARTITION BY pmsi23_code, year ORDER BY rn)
),
numbered AS (
    SELECT *,
           sum(CASE WHEN gap IS NULL OR gap > 2 OR (gap > 0 AND sint_between > 0) THEN 1 ELSE 0 END)
               OVER (PARTITION BY pmsi23_code, year ORDER BY rn) AS chain,
           sum(CASE WHEN gap IS NULL OR gap > 0 THEN 1 ELSE 0 END)
               OVER (PARTITION BY pmsi23_code, year ORDER BY rn) AS run
    FROM linked
),
runs AS (
    SELECT *, max(peak) OVER (PARTITION BY pmsi23_code, year, run) AS run_peak FROM numbered
),
episode_days AS (
    SELECT pmsi23_code, year, rn,
           max(run_peak) OVER (PARTITION BY pmsi23_code, year, chain ORDER BY rn
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mf_day
    FROM runs
),
durations AS (
    SELECT d.*, coalesce(e.mf_day, 0) AS mf_day,
           CAST(sacs_day = 1 OR lead(sacs_day, 1) OVER w = 1 OR lead(sacs_day, 2) OVER w = 1 AS INTEGER) AS hw_sacs_raw,
           CAST((hw_90p = 1 AND lag(hw_90p) OVER w = 1) OR (hw_90p = 1 AND lead(hw_90p) OVER w = 1) AS INTEGER) AS hw_90p_2plus,
           CAST((hw_95p = 1 AND lag(hw_95p) OVER w = 1) OR (hw_95p = 1 AND lead(hw_95p) OVER w = 1) AS INTEGER) AS hw_95p_2plus,
           CAST((hw_97_5p = 1 AND lag(hw_97_5p) OVER w = 1) OR (hw_97_5p = 1 AND lead(hw_97_5p) OVER w = 1) AS INTEGER) AS hw_97_5p_2plus,
           CAST((hw_99_5p = 1 AND lag(hw_99_5p) OVER w = 1) OR (hw_99_5p = 1 AND lead(hw_99_5p) OVER w = 1) AS INTEGER) AS hw_99_5p_2plus,
           CAST((lag(hw_90p, 2) OVER w = 1 AND lag(hw_90p) OVER w = 1 AND hw_90p = 1)
                OR (lag(hw_90p) OVER w = 1 AND hw_90p = 1 AND lead(hw_90p) OVER w = 1)
                OR (hw_90p = 1 AND lead(hw_90p) OVER w = 1 AND lead(hw_90p, 2) OVER w = 1) AS INTEGER) AS hw_90p_3plus,
           CAST((lag(hw_95p, 2) OVER w = 1 AND lag(hw_95p) OVER w = 1 AND hw_95p = 1)
                OR (lag(hw_95p) OVER w = 1 AND hw_95p = 1 AND lead(hw_95p) OVER w = 1)
                OR (hw_95p = 1 AND lead(hw_95p) OVER w = 1 AND lead(hw_95p, 2) OVER w = 1) AS INTEGER) AS hw_95p_3plus,
           CAST((lag(hw_97_5p, 2) OVER w = 1 AND lag(hw_97_5p) OVER w = 1 AND hw_97_5p = 1)
                OR (lag(hw_97_5p) OVER w = 1 AND hw_97_5p = 1 AND lead(hw_97_5p) OVER w = 1)
                OR (hw_97_5p = 1 AND lead(hw_97_5p) OVER w = 1 AND lead(hw_97_5p, 2) OVER w = 1) AS INTEGER) AS hw_97_5p_3plus,
           CAST((lag(hw_99_5p, 2) OVER w = 1 AND lag(hw_99_5p) OVER w = 1 AND hw_99_5p = 1)
                OR (lag(hw_99_5p) OVER w = 1 AND hw_99_5p = 1 AND lead(hw_99_5p) OVER w = 1)
                OR (hw_99_5p = 1 AND lead(hw_99_5p) OVER w = 1 AND lead(hw_99_5p, 2) OVER w = 1) AS INTEGER) AS hw_99_5p_3plus
    FROM day_flags AS d
    LEFT JOIN episode_days AS e USING (pmsi23_code, year, rn)
    WINDOW w AS (PARTITION BY d.pmsi23_code, d.year ORDER BY d.date)
),
national_days AS (
    SELECT *,
           CAST((lag(mf_day, 2) OVER w = 1 AND lag(mf_day) OVER w = 1 AND mf_day = 1)
                OR (lag(mf_day) OVER w = 1 AND mf_day = 1 AND lead(mf_day) OVER w = 1)
                OR (mf_day = 1 AND lead(mf_day) OVER w = 1 AND lead(mf_day, 2) OVER w = 1) AS INTEGER) AS hw_mf
    FROM durations
    WINDOW w AS (PARTITION BY pmsi23_code, year ORDER BY date)
),
-- gap filling: for every flag, the row number of the last 1 at or before and the first 1 at or after each row
ends AS (
    SELECT *,
           max(CASE WHEN coalesce(hw_sacs_raw, 0) = 1 THEN rn END) OVER up AS sacs_p,
           min(CASE WHEN coalesce(hw_sacs_raw, 0) = 1 THEN rn END) OVER down AS sacs_q,
           max(CASE WHEN coalesce(hw_mf, 0) = 1 THEN rn END) OVER up AS mf_p,
           min(CASE WHEN coalesce(hw_mf, 0) = 1 THEN rn END) OVER down AS mf_q,
           max(CASE WHEN coalesce(hw_90p_2plus, 0) = 1 THEN rn END) OVER up AS a_p,
           min(CASE WHEN coalesce(hw_90p_2plus, 0) = 1 THEN rn END) OVER down AS a_q,
           max(CASE WHEN coalesce(hw_90p_3plus, 0) = 1 THEN rn END) OVER up AS b_p,
           min(CASE WHEN coalesce(hw_90p_3plus, 0) = 1 THEN rn END) OVER down AS b_q,
           max(CASE WHEN coalesce(hw_95p_2plus, 0) = 1 THEN rn END) OVER up AS c_p,
           min(CASE WHEN coalesce(hw_95p_2plus, 0) = 1 THEN rn END) OVER down AS c_q,
           max(CASE WHEN coalesce(hw_95p_3plus, 0) = 1 THEN rn END) OVER up AS d_p,
           min(CASE WHEN coalesce(hw_95p_3plus, 0) = 1 THEN rn END) OVER down AS d_q,
           max(CASE WHEN coalesce(hw_97_5p_2plus, 0) = 1 THEN rn END) OVER up AS e_p,
           min(CASE WHEN coalesce(hw_97_5p_2plus, 0) = 1 THEN rn END) OVER down AS e_q,
           max(CASE WHEN coalesce(hw_97_5p_3plus, 0) = 1 THEN rn END) OVER up AS f_p,
           min(CASE WHEN coalesce(hw_97_5p_3plus, 0) = 1 THEN rn END) OVER down AS f_q,
           max(CASE WHEN coalesce(hw_99_5p_2plus, 0) = 1 THEN rn END) OVER up AS g_p,
           min(CASE WHEN coalesce(hw_99_5p_2plus, 0) = 1 THEN rn END) OVER down AS g_q,
           max(CASE WHEN coalesce(hw_99_5p_3plus, 0) = 1 THEN rn END) OVER up AS h_p,
           min(CASE WHEN coalesce(hw_99_5p_3plus, 0) = 1 THEN rn END) OVER down AS h_q
    FROM national_days
    WINDOW up AS (PARTITION BY pmsi23_code, year ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           down AS (PARTITION BY pmsi23_code, year ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
national_blocks AS (
    -- rows of a break of the national-service flag that an unknown or true interruption day blocks from filling
    SELECT *,
           sum(CASE WHEN coalesce(hw_mf, 0) = 0 AND coalesce(sint, 1) <> 0 THEN 1 ELSE 0 END)
               OVER (PARTITION BY pmsi23_code, year, mf_p) AS mf_blockers
    FROM ends
)
SELECT pmsi23_code, date, temp_max, temp_min, temp_mean, hum,
       dpt, ibm_min, ibm_max, p90, p95, p97_5, p99_5, temp_min02, temp_max02, sacs_day, hw_sacs_raw,
       spic, sdeb, sint, mf_day, hw_mf, hw_90p, hw_95p, hw_97_5p, hw_99_5p,
       CASE WHEN coalesce(hw_sacs_raw, 0) = 1 OR sacs_q - sacs_p - 1 BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS hw_sacs,
       CASE WHEN coalesce(hw_mf, 0) = 1 OR (mf_q - mf_p - 1 BETWEEN 1 AND 2 AND mf_blockers = 0) THEN 1 ELSE 0 END
           AS hw_mff,
       hi,
       hw_90p_2plus, hw_90p_3plus, hw_95p_2plus, hw_95p_3plus,
       hw_97_5p_2plus, hw_97_5p_3plus, hw_99_5p_2plus, hw_99_5p_3plus,
       CASE WHEN coalesce(hw_90p_2plus, 0) = 1 OR a_q - a_p - 1 BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS hw_90p_2plusf,
       CASE WHEN coalesce(hw_90p_3plus, 0) = 1 OR b_q - b_p - 1 BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS hw_90p_3plusf,
       CASE WHEN coalesce(hw_95p_2plus, 0) = 1 OR c_q - c_p - 1 BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS hw_95p_2plusf,
       CASE WHEN coalesce(hw_95p_3plus, 0) = 1 OR d_q - d_p - 1 BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS hw_95p_3plusf,
       CASE WHEN coalesce(hw_97_5p_2plus, 0) = 1 OR e_q - e_p - 1 BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS hw_97_5p_2plusf,
       CASE WHEN coalesce(hw_97_5p_3plus, 0) = 1 OR f_q - f_p - 1 BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS hw_97_5p_3plusf,
       CASE WHEN coalesce(hw_99_5p_2plus, 0) = 1 OR g_q - g_p - 1 BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS hw_99_5p_2plusf,
       CASE WHEN coalesce(hw_99_5p_3plus, 0) = 1 OR h_q - h_p - 1 BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS hw_99_5p_3plusf
FROM national_blocks
