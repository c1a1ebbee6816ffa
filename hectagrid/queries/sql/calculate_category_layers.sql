SELECT origin_layer, square_id, count(*) AS pieces,
       count(*) FILTER (feature_score IS NULL) AS null_scores,
       sum(area_overlap) AS area_overlap, coalesce(sum(feature_score), 0) AS feature_score
FROM scored_pieces
JOIN memberships USING (origin_layer)
WHERE state = 'before' AND category_name = 'nature'
GROUP BY ALL
