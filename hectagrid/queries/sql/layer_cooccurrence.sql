WITH present AS (
    SELECT *, count(*) OVER (PARTITION BY origin_layer) AS squares
    FROM (SELECT DISTINCT origin_layer, square_id FROM gridded_pieces WHERE area_overlap > 0)
)
SELECT a.origin_layer AS layer_a, b.origin_layer AS layer_b,
       a.squares AS squares_a, b.squares AS squares_b, count(*) AS squares_both,
       count(*) / (a.squares + b.squares - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT square_id) FROM present) / (a.squares * b.squares) AS lift
FROM present a
JOIN present b ON a.square_id = b.square_id AND a.origin_layer < b.origin_layer
GROUP BY a.origin_layer, b.origin_layer, a.squares, b.squares
