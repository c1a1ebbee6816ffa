WITH scenarios AS (
    SELECT *, total_score + score * (weight_percent / 100 - 1) AS changed
    FROM (SELECT *, unnest([0, 50, 200]) AS weight_percent FROM filled_scores)
    JOIN total_scores USING (square_id)
), placed AS (
    SELECT *, ceil(count(*) OVER scenario / 10)::BIGINT AS shortlist,
           row_number() OVER (scenario ORDER BY round(changed, 6) DESC, square_id) AS place,
           row_number() OVER (scenario ORDER BY round(total_score, 6) DESC, square_id) AS old_place
    FROM scenarios
    WINDOW scenario AS (PARTITION BY category_name, weight_percent)
)
SELECT category_name, weight_percent, shortlist, count(*) FILTER (old_place <= shortlist) AS kept,
       arg_max(changed, place) AS cutoff_score
FROM placed
WHERE place <= shortlist
GROUP BY ALL
