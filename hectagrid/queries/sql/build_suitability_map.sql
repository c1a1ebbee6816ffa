SELECT square_id, coalesce(sum(area_overlap), 0) AS category_area_overlap,
       coalesce(sum(feature_score), 0) AS category_score,
       category_area_overlap / 100 AS category_item_percentage_overlap,
       100 * category_area_overlap / nullif(sum(category_area_overlap) OVER (), 0)
           AS category_item_percentage_population
FROM (
    SELECT origin_layer, square_id, area_overlap, feature_score FROM gridded_pieces
    UNION ALL
    SELECT origin_layer, square_id, area_overlap, feature_score
    FROM scored_pieces
    WHERE state = 'before'
)
JOIN memberships USING (origin_layer)
WHERE included
GROUP BY square_id
