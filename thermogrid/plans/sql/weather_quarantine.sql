-- Raw weather rows that cannot enter the clean table, with the first failing reason.
WITH parsed AS (
    SELECT
        LAMBX, LAMBY, DATE, T_Q,
        CASE WHEN regexp_full_match(DATE, '[0-9]{8}') THEN CAST(try_strptime(DATE, '%Y%m%d') AS DATE) END AS d,
        regexp_replace(LAMBX, '^[ \t]+|[ \t]+$', '', 'g') AS xs,
        regexp_replace(LAMBY, '^[ \t]+|[ \t]+$', '', 'g') AS ys
    FROM weather_grid_raw
),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(xs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(xs AS DOUBLE) END AS x,
        CASE WHEN regexp_full_match(ys, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(ys AS DOUBLE) END AS y
    FROM parsed
)
SELECT LAMBX, LAMBY, DATE, T_Q,
       CASE WHEN d IS NULL THEN 'bad_date' ELSE 'unknown_point' END AS reason
FROM typed t
WHERE d IS NULL
   OR (month(d) BETWEEN 5 AND 9
       AND NOT EXISTS (SELECT 1 FROM grid_points g WHERE g.lambx = t.x AND g.lamby = t.y))
