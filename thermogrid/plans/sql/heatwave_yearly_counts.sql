-- Heatwave area-days per year under each definition, from the stored wide table `heatwaves`.
SELECT CAST(year(date) AS INTEGER) AS year,
       coalesce(sum(hw_sacs), 0) AS hw_sacs, coalesce(sum(hw_mff), 0) AS hw_mff,
       coalesce(sum(hw_90p_2plusf), 0) AS hw_90p_2plusf, coalesce(sum(hw_90p_3plusf), 0) AS hw_90p_3plusf,
       coalesce(sum(hw_95p_2plusf), 0) AS hw_95p_2plusf, coalesce(sum(hw_95p_3plusf), 0) AS hw_95p_3plusf,
       coalesce(sum(hw_97_5p_2plusf), 0) AS hw_97_5p_2plusf, coalesce(sum(hw_97_5p_3plusf), 0) AS hw_97_5p_3plusf,
       coalesce(sum(hw_99_5p_2plusf), 0) AS hw_99_5p_2plusf, coalesce(sum(hw_99_5p_3plusf), 0) AS hw_99_5p_3plusf
FROM heatwaves
GROUP BY 1
