-- Area-weighted daily values per municipality: every clean row of an overlapping cell counts with the cell's
-- weight; a missing value drops out with its weight; no value left (or zero total weight) gives NULL.
SELECT w.insee_com, c.date,
       sum(c.t_q * w.weight_fraction) / nullif(sum(CASE WHEN c.t_q IS NOT NULL THEN w.weight_fraction END), 0) AS temp_mean,
       sum(c.tsup_h_q * w.weight_fraction) / nullif(sum(CASE WHEN c.tsup_h_q IS NOT NULL THEN w.weight_fraction END), 0) AS temp_max,
       sum(c.tinf_h_q * w.weight_fraction) / nullif(sum(CASE WHEN c.tinf_h_q IS NOT NULL THEN w.weight_fraction END), 0) AS temp_min,
       sum(c.ff_q * w.weight_fraction) / nullif(sum(CASE WHEN c.ff_q IS NOT NULL THEN w.weight_fraction END), 0) AS wind,
       sum(c.hu_q * w.weight_fraction) / nullif(sum(CASE WHEN c.hu_q IS NOT NULL THEN w.weight_fraction END), 0) AS hum
FROM clean_weather AS c
JOIN overlay_weights AS w ON c.num_maille = w.maille
GROUP BY w.insee_com, c.date
