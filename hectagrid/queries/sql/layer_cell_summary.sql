SELECT origin_layer, square_id, count(*) AS pieces,
       count(*) FILTER (feature_score IS NULL) AS null_scores,
       coalesce(sum(area_overlap), 0) AS area_overlap,
       coalesce(sum(feature_score), 0) AS feature_score
FROM gridded_pieces
GROUP BY ALL
