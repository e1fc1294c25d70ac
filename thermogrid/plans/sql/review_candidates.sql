-- Municipalities with square pieces but no chosen piece, and their pieces ranked by population (ties by square
-- id), ranks 1 to 99, from stored `population_pieces` and `pop_centroid_pick`.
SELECT insee_com, id_inspire, ind_c, area, CAST(rank_pop AS INTEGER) AS rank_pop
FROM (
    SELECT insee_com, id_inspire, ind_c, area,
           row_number() OVER (PARTITION BY insee_com ORDER BY ind_c DESC, id_inspire) AS rank_pop
    FROM population_pieces
    WHERE insee_com NOT IN (SELECT insee_com FROM pop_centroid_pick)
) AS ranked
WHERE rank_pop <= 99
