-- A score, or else 0, for every square of the combined map in every included category with pieces.
SELECT square_id, category_name, pieces, coalesce(category_score, 0) AS score
FROM (
    SELECT square_id,
           unnest((SELECT list(DISTINCT category_name) FROM category_sums WHERE included))
               AS category_name
    FROM total_scores
)
LEFT JOIN category_sums USING (square_id, category_name)
