SELECT square_id, total_score, blocked_by,
       if(blocked_by IS NULL, total_score, NULL) AS allowed_score
FROM cells
JOIN total_scores USING (square_id)
LEFT JOIN (
    SELECT square_id, string_agg(origin_layer, ',' ORDER BY origin_layer) AS blocked_by
    FROM (
        SELECT origin_layer, square_id FROM gridded_pieces
        UNION
        SELECT layer_name, square_id FROM shape_pieces WHERE edit_id IS NULL
    )
    JOIN memberships USING (origin_layer)
    WHERE category_name = 'restrictions'
    GROUP BY ALL
) USING (square_id)
