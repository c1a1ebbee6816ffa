SELECT id, origin_layer, square_id,
       feature_score + if(sources > 0, score * area_overlap / 10000 * 2, 0) AS feature_score,
       sources IS NOT NULL AS matched
FROM gridded_pieces
LEFT JOIN (
    SELECT square_id, sum(feature_score) AS score, count(*) AS sources
    FROM gridded_pieces
    WHERE origin_layer = 'soil_value'
    GROUP BY ALL
) USING (square_id)
WHERE origin_layer <> 'soil_value'
