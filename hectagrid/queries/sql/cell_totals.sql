SELECT id, origin_layer, square_id, count(*) OVER square AS pieces,
       coalesce(sum(area_overlap) OVER square, 0) AS complete_overlap_square,
       complete_overlap_square / 100 AS complete_percentage_overlap_square,
       100 * complete_overlap_square / nullif(sum(area_overlap) OVER (PARTITION BY origin_layer), 0)
           AS complete_percentage_population
FROM gridded_pieces
WINDOW square AS (PARTITION BY origin_layer, square_id)
