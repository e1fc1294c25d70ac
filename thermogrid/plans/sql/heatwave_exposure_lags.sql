-- Heatwave flags of the stored wide table `heatwaves` extended one row forward within each area and summer.
SELECT pmsi23_code, date,
       CAST(hw_mff = 1 OR lag(hw_mff) OVER w = 1 AS INTEGER) AS hw_mff_l01,
       CAST(hw_sacs = 1 OR lag(hw_sacs) OVER w = 1 AS INTEGER) AS hw_sacs,
       CAST(hw_90p_2plus = 1 OR lag(hw_90p_2plus) OVER w = 1 AS INTEGER) AS hw_90p_2plus,
       CAST(hw_90p_3plus = 1 OR lag(hw_90p_3plus) OVER w = 1 AS INTEGER) AS hw_90p_3plus,
       CAST(hw_95p_2plus = 1 OR lag(hw_95p_2plus) OVER w = 1 AS INTEGER) AS hw_95p_2plus,
       CAST(hw_95p_3plus = 1 OR lag(hw_95p_3plus) OVER w = 1 AS INTEGER) AS hw_95p_3plus,
       CAST(hw_97_5p_2plus = 1 OR lag(hw_97_5p_2plus) OVER w = 1 AS INTEGER) AS hw_97_5p_2plus,
       CAST(hw_97_5p_3plus = 1 OR lag(hw_97_5p_3plus) OVER w = 1 AS INTEGER) AS hw_97_5p_3plus,
       CAST(hw_99_5p_2plus = 1 OR lag(hw_99_5p_2plus) OVER w = 1 AS INTEGER) AS hw_99_5p_2plus,
       CAST(hw_99_5p_3plus = 1 OR lag(hw_99_5p_3plus) OVER w = 1 AS INTEGER) AS hw_99_5p_3plus
FROM heatwaves
WINDOW w AS (PARTITION BY pmsi23_code, year(date) ORDER BY date)
