SELECT o.*,
       sum(o.area_overlap) OVER together AS complete_overlap_square,
       sum(item_percentage_overlap) OVER together AS complete_percentage_overlap_square,
       sum(item_percentage_population) OVER together AS complete_percentage_population,
       feature_score
FROM overlay_features o
JOIN scored_pieces USING (origin_layer, origin_featureid, square_id)
WHERE state = 'before'
WINDOW together AS (PARTITION BY origin_layer, square_id, if(is_scored, origin_featureid, NULL))
