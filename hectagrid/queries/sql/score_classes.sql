SELECT category_name, square_id, category_score, 100 * below / squares AS percentile,
       (1 + 10 * below // squares)::INTEGER AS score_class
FROM (
    SELECT *, count(*) OVER (PARTITION BY category_name) AS squares,
           rank() OVER (PARTITION BY category_name ORDER BY round(category_score, 6)) - 1 AS below
    FROM category_sums
)
