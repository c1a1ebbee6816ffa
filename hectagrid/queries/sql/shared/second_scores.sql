-- What each layer offers to an intersect rule in a square; its delivered form comes first.
SELECT unnest(['before', 'after']) AS state, *
FROM (
    SELECT origin_layer AS second_layer, square_id, sum(feature_score) AS second_score
    FROM gridded_pieces
    GROUP BY ALL
)
UNION ALL
SELECT state, layer_name, square_id, if(count(score) = count(*), sum(score), NULL)
FROM state_pieces
WHERE layer_name NOT IN (SELECT origin_layer FROM gridded_pieces)
GROUP BY ALL
