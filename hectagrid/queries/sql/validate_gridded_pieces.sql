SELECT id, origin_layer, CASE
    WHEN id > min(id) OVER (PARTITION BY origin_layer, origin_featureid, square_id) THEN 'repeated'
    WHEN cell_area IS NULL THEN 'unknown_square'
    WHEN area_overlap IS NULL THEN 'no_area'
    WHEN area_overlap - cell_area > 0.001 THEN 'oversized'
    ELSE 'ok' END AS status
FROM gridded_pieces
LEFT JOIN cells USING (square_id)
