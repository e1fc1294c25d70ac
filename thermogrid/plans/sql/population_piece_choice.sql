-- The population piece standing for where each municipality's people live, from stored square pieces
-- `population_pieces`: pieces of at least 20000 m² (or the top-ranked piece of two small listed municipalities),
-- then the largest population, then the largest area; exact ties all stay.
WITH ranked AS (
    SELECT insee_com, id_inspire, ind_c, area,
           count(*) OVER (PARTITION BY insee_com) AS n_inters,
           row_number() OVER (PARTITION BY insee_com ORDER BY ind_c DESC, id_inspire) AS rank_pop
    FROM population_pieces
),
eligible AS (
    SELECT * FROM ranked WHERE area >= 20000 OR (insee_com IN ('66223', '33103') AND rank_pop = 1)
),
top_population AS (
    SELECT * FROM eligible AS e
    WHERE ind_c = (SELECT max(ind_c) FROM eligible AS o WHERE o.insee_com = e.insee_com)
)
SELECT insee_com, id_inspire, ind_c, area, n_inters, CAST(rank_pop AS INTEGER) AS rank_pop
FROM top_population AS t
WHERE area = (SELECT max(area) FROM top_population AS o WHERE o.insee_com = t.insee_com)
