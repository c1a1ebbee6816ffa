WITH sites AS (
    SELECT DISTINCT survey_id, rating, x, y
    FROM site_surveys
    JOIN cells USING (square_id)
    WHERE rating IS NOT NULL
), near AS (
    SELECT square_id, rating, (c.x - s.x) ** 2 + (c.y - s.y) ** 2 AS squared
    FROM cells c
    JOIN sites s ON s.x BETWEEN c.x - 500 AND c.x + 500
    WHERE squared <= 500 ** 2
)
SELECT square_id, count(*) AS visits, min(squared) = 0 AS measured,
       coalesce(avg(rating) FILTER (squared = 0),
                sum(rating / nullif(squared, 0)) / sum(1 / nullif(squared, 0))) AS rating
FROM near
GROUP BY square_id
