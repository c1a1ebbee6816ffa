SELECT edit_id, square_id, layer_name, fid, if(is_polygon, shared_area, 1) AS area_overlap,
       score AS feature_score
FROM shape_pieces
WHERE edit_id IS NOT NULL
