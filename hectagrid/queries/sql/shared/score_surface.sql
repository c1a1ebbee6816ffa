-- Every cell with its combined score, or else 0.
SELECT square_id, grid_col, grid_row, coalesce(total_score, 0) AS total_score
FROM cells
LEFT JOIN total_scores USING (square_id)
