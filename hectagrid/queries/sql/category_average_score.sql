SELECT category_name, square_id, pieces, category_score,
       category_score / pieces AS category_avg_score
FROM category_sums
