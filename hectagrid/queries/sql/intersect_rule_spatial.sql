SELECT id, origin_layer, square_id,
       feature_score + if(sources > 0, score * area_overlap / 10000 * 2, 0) AS feature_score,
       coalesce(sources, 0) AS zones
FROM gridded_pieces
LEFT JOIN (
    SELECT square_id, if(count(score) = count(*), sum(score), NULL) AS score, count(*) AS sources
    FROM shape_pieces
    WHERE edit_id IS NULL AND layer_name = 'groundwater_zones'
    GROUP BY ALL
) USING (square_id)
