SELECT own.square_id, own.total_score, count(*) AS window_cells,
       avg(near.total_score) AS window_mean,
       min(near.total_score) AS window_min, max(near.total_score) AS window_max
FROM (SELECT *, grid_col + unnest([-2, -1, 0, 1, 2]) AS near_col FROM score_surface) own
JOIN score_surface near ON near.grid_col = near_col AND abs(near.grid_row - own.grid_row) <= 2
GROUP BY ALL
