-- The combined score of the delivered layers in each square.
SELECT square_id, sum(category_score) AS total_score
FROM category_sums
WHERE included
GROUP BY ALL
