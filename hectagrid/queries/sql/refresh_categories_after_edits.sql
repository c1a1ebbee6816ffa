SELECT category_name, square_id, sum(area_overlap) AS category_area_overlap,
       coalesce(sum(feature_score), 0) AS category_score,
       category_area_overlap / 100 AS category_item_percentage_overlap,
       100 * category_area_overlap
           / nullif(sum(category_area_overlap) OVER (PARTITION BY category_name), 0)
           AS category_item_percentage_population
FROM scored_pieces
JOIN memberships USING (origin_layer)
WHERE state = 'after'
GROUP BY category_name, square_id
