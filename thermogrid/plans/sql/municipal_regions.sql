-- Municipal daily values (stored as `overlay_daily`) with their department (first two characters of the code)
-- and the region of that department: code_reg of its grid cell with the smallest id.
WITH regions AS (
    SELECT code_dept, arg_min(code_reg, maille) AS code_reg
    FROM grid_cells
    WHERE code_dept IS NOT NULL
    GROUP BY code_dept
)
SELECT d.insee_com, d.date, d.temp_mean, d.temp_max, d.temp_min, d.wind, d.hum,
       substr(d.insee_com, 1, 2) AS dept, r.code_reg
FROM overlay_daily AS d
LEFT JOIN regions AS r ON r.code_dept = substr(d.insee_com, 1, 2)
