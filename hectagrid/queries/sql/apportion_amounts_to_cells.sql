SELECT layer_name, square_id, count(*) AS features, sum(amount * share) AS amount
FROM (
    SELECT *, if(area >= 0.001, shared_area / area,
                 1 / count(*) OVER (PARTITION BY shape_id)) AS share
    FROM shape_pieces
    WHERE edit_id IS NULL AND amount IS NOT NULL
)
GROUP BY ALL
