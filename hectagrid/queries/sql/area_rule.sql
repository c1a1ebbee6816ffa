SELECT id, origin_layer, square_id, feature_score + area_overlap * 50 / 100 AS feature_score
FROM gridded_pieces
