SELECT square_id, 100 * sum(weight * coalesce(scaled, 0)) / sum(weight) AS suitability,
       count(pieces)::INTEGER AS categories_present
FROM (
    SELECT *, CASE category_name WHEN 'nature' THEN 3 WHEN 'water' THEN 2 ELSE 1 END AS weight,
           (score - min(score) OVER category)
               / nullif(max(score) OVER category - min(score) OVER category, 0) AS scaled
    FROM filled_scores
    WINDOW category AS (PARTITION BY category_name)
)
GROUP BY ALL
