WITH windows AS (
    SELECT own.square_id, own.total_score, count(*) AS k, sum(near.total_score) AS summed,
           count(*) OVER () AS n, avg(own.total_score) OVER () AS mean,
           stddev_pop(own.total_score) OVER () AS deviation
    FROM (SELECT *, grid_col + unnest([-1, 0, 1]) AS near_col FROM score_surface) own
    JOIN score_surface near ON near.grid_col = near_col AND abs(near.grid_row - own.grid_row) <= 1
    GROUP BY own.square_id, own.total_score
)
SELECT square_id, total_score,
       if(deviation > 0 AND k < n,
          (summed - k * mean) / deviation / sqrt(k * (n - k) / (n - 1)), NULL) AS z_score,
       CASE WHEN z_score > 1.96 THEN 'hot' WHEN z_score < -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM windows
