-- The pieces of the input layers in both states, scored by their own scores or by their rules.
WITH layers AS (
    SELECT state, f.layer_name, count(f.score) > 0 AS is_scored, bool_or(is_polygon) AS has_polygons
    FROM feature_states f
    LEFT JOIN shapes s ON s.layer_name = f.layer_name AND s.fid = f.fid
                      AND s.edit_id IS NOT DISTINCT FROM f.edit_id
    GROUP BY ALL
), pieces AS (
    SELECT state, layer_name AS origin_layer, fid AS origin_featureid, square_id, cell_area,
           is_scored, score, if(has_polygons, shared_area, 1) AS area_overlap
    FROM state_pieces
    JOIN layers USING (state, layer_name)
), terms AS (
    SELECT state, origin_layer, origin_featureid, square_id,
           area_overlap * weight / 100 * if(rule_name = 'area', 1, second_score / cell_area) AS term
    FROM pieces
    JOIN layer_rules USING (origin_layer)
    LEFT JOIN second_scores s USING (state, second_layer, square_id)
    WHERE rule_name = 'area' OR rule_name = 'intersect' AND s.square_id IS NOT NULL
)
SELECT state, origin_layer, origin_featureid, square_id, is_scored, area_overlap,
       CASE WHEN is_scored THEN any_value(score)
            WHEN count(term) = count(terms.square_id) THEN coalesce(sum(term), 0)
       END AS feature_score
FROM pieces
LEFT JOIN terms USING (state, origin_layer, origin_featureid, square_id)
GROUP BY state, origin_layer, origin_featureid, square_id, is_scored, area_overlap
