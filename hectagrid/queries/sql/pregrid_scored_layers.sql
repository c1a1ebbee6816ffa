SELECT layer_name AS origin_layer, square_id, count(*) AS features,
       count(*) FILTER (score IS NULL) AS null_scores, sum(score) AS cell_score
FROM shape_pieces
WHERE edit_id IS NULL
  AND layer_name IN (SELECT layer_name FROM layer_features WHERE score IS NOT NULL)
GROUP BY ALL
