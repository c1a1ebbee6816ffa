SELECT square_id,
       CASE WHEN bool_and(origin_layer = 'dunes') THEN 'inserted'
            WHEN bool_or(origin_layer = 'dunes') THEN 'updated' ELSE 'kept' END AS change,
       coalesce(sum(area_overlap), 0) AS category_area_overlap,
       coalesce(sum(feature_score), 0) AS category_score,
       category_area_overlap / 100 AS category_item_percentage_overlap,
       100 * category_area_overlap / nullif(sum(category_area_overlap) OVER (), 0)
           AS category_item_percentage_population
FROM gridded_pieces
WHERE origin_layer = 'dunes'
   OR origin_layer IN (SELECT origin_layer FROM memberships WHERE category_name = 'nature')
GROUP BY square_id
