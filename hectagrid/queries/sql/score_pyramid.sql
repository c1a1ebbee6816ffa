SELECT size_m, floor(grid_col * 100 / size_m)::BIGINT AS block_col,
       floor(grid_row * 100 / size_m)::BIGINT AS block_row, count(*) AS cells,
       sum(total_score) AS score_sum, avg(total_score) AS score_mean, max(total_score) AS score_max
FROM (SELECT *, unnest([500, 1000, 10000]) AS size_m FROM cells)
JOIN total_scores USING (square_id)
GROUP BY ALL
