WITH terms AS (
    SELECT id, area_overlap * weight / 100 * if(rule_name = 'area', 1, second_score / 10000) AS term
    FROM gridded_pieces
    JOIN layer_rules USING (origin_layer)
    LEFT JOIN (SELECT * FROM second_scores WHERE state = 'before') USING (second_layer, square_id)
    WHERE rule_name = 'area' OR rule_name = 'intersect' AND state IS NOT NULL
)
SELECT id, origin_layer, square_id,
       if(count(term) = count(terms.id), coalesce(sum(term), 0), NULL) AS feature_score
FROM gridded_pieces
JOIN memberships USING (origin_layer)
LEFT JOIN terms USING (id)
WHERE category_name = 'nature'
GROUP BY ALL
