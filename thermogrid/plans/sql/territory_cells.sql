-- Grid cells of the territory: home-country cells plus coastal and border cells.
SELECT maille, pays, code_dept, code_reg, nature, geom
FROM grid_cells
WHERE pays = 1 OR nature IN ('Limite côtière', 'Frontière internationale')
