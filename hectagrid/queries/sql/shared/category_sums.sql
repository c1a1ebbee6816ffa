-- The delivered pieces of each category, summed per square.
SELECT category_name, included, square_id, count(*) AS pieces,
       coalesce(sum(area_overlap), 0) AS category_area_overlap,
       coalesce(sum(feature_score), 0) AS category_score
FROM gridded_pieces
JOIN memberships USING (origin_layer)
GROUP BY ALL
