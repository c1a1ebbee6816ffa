SELECT layer_name, square_id, count(*) AS features, sum(shared_area) AS area
FROM state_pieces
WHERE state = 'after'
GROUP BY ALL
