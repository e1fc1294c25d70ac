-- Every grid point with clean rows on every date: known values, else the mean of the neighbouring points' known values on that date.
WITH days AS (
    SELECT num_maille, lambx, lamby, date, avg(t_q) AS t_q, avg(tinf_h_q) AS tinf_h_q, avg(tsup_h_q) AS tsup_h_q, avg(ff_q) AS ff_q, avg(hu_q) AS hu_q
    FROM clean_weather GROUP BY ALL
),
points AS (SELECT DISTINCT num_maille, lambx, lamby FROM days),
means AS (
    SELECT p.num_maille, d.date, avg(t_q) AS t_q, avg(tinf_h_q) AS tinf_h_q, avg(tsup_h_q) AS tsup_h_q, avg(ff_q) AS ff_q, avg(hu_q) AS hu_q
    FROM points p JOIN days d ON p.num_maille <> d.num_maille AND abs(p.lambx - d.lambx) <= 80 AND abs(p.lamby - d.lamby) <= 80
    GROUP BY ALL
)
SELECT p.num_maille, a.date,
    coalesce(d.t_q, m.t_q) AS t_q, coalesce(d.tinf_h_q, m.tinf_h_q) AS tinf_h_q, coalesce(d.tsup_h_q, m.tsup_h_q) AS tsup_h_q,
    coalesce(d.ff_q, m.ff_q) AS ff_q, coalesce(d.hu_q, m.hu_q) AS hu_q,
    CAST((d.t_q IS NULL AND m.t_q IS NOT NULL) AS INTEGER) + CAST((d.tinf_h_q IS NULL AND m.tinf_h_q IS NOT NULL) AS INTEGER)
    + CAST((d.tsup_h_q IS NULL AND m.tsup_h_q IS NOT NULL) AS INTEGER) + CAST((d.ff_q IS NULL AND m.ff_q IS NOT NULL) AS INTEGER)
    + CAST((d.hu_q IS NULL AND m.hu_q IS NOT NULL) AS INTEGER) AS n_filled
FROM points p CROSS JOIN (SELECT DISTINCT date FROM days) a
LEFT JOIN days d ON d.num_maille = p.num_maille AND d.date = a.date
LEFT JOIN means m ON m.num_maille = p.num_maille AND m.date = a.date
