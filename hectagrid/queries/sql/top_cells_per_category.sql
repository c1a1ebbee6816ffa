SELECT category_name,
       row_number() OVER (PARTITION BY category_name
                          ORDER BY round(category_score, 6) DESC, square_id)::INTEGER AS place,
       square_id, category_score
FROM category_sums
QUALIFY place <= 100
