-- Typed extended-summer weather rows at known grid points, one row per distinct content.
WITH stripped AS (
    SELECT
        DATE,
        regexp_replace(LAMBX, '^[ \t]+|[ \t]+$', '', 'g') AS lambx_s,
        regexp_replace(LAMBY, '^[ \t]+|[ \t]+$', '', 'g') AS lamby_s,
        regexp_replace(T_Q, '^[ \t]+|[ \t]+$', '', 'g') AS t_q_s,
        regexp_replace(TINF_H_Q, '^[ \t]+|[ \t]+$', '', 'g') AS tinf_s,
        regexp_replace(TSUP_H_Q, '^[ \t]+|[ \t]+$', '', 'g') AS tsup_s,
        regexp_replace(FF_Q, '^[ \t]+|[ \t]+$', '', 'g') AS ff_s,
        regexp_replace(HU_Q, '^[ \t]+|[ \t]+$', '', 'g') AS hu_s
    FROM weather_grid_raw
),
parsed AS (
    SELECT
        CASE WHEN regexp_full_match(DATE, '[0-9]{8}') THEN CAST(try_strptime(DATE, '%Y%m%d') AS DATE) END AS date,
        CASE WHEN regexp_full_match(lambx_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lambx_s AS DOUBLE) END AS x,
        CASE WHEN regexp_full_match(lamby_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lamby_s AS DOUBLE) END AS y,
        CASE WHEN regexp_full_match(t_q_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_q_s AS DOUBLE) END AS t_q,
        CASE WHEN regexp_full_match(tinf_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(tinf_s AS DOUBLE) END AS tinf_h_q,
        CASE WHEN regexp_full_match(tsup_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(tsup_s AS DOUBLE) END AS tsup_h_q,
        CASE WHEN regexp_full_match(ff_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(ff_s AS DOUBLE) END AS ff_q,
        CASE WHEN regexp_full_match(hu_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(hu_s AS DOUBLE) END AS hu_q
    FROM stripped
)
SELECT DISTINCT
    g.num_maille, g.lambx, g.lamby, g.lat_dg, g.lon_dg, p.date,
    CAST(year(p.date) AS INTEGER) AS year, CAST(month(p.date) AS INTEGER) AS month,
    CAST(day(p.date) AS INTEGER) AS day,
    p.t_q, p.tinf_h_q, p.tsup_h_q, p.ff_q, p.hu_q
FROM parsed p
JOIN grid_points g ON p.x = g.lambx AND p.y = g.lamby
WHERE p.date IS NOT NULL AND month(p.date) BETWEEN 5 AND 9
