SELECT square_id, area AS category_area_overlap, score AS category_score,
       area / 100 AS category_item_percentage_overlap,
       100 * area / nullif(sum(area) OVER (), 0) AS category_item_percentage_population,
       category_avg_score
FROM (
    SELECT square_id, sum(category_area_overlap) AS area, sum(category_score) AS score,
           sum(category_score / pieces) AS category_avg_score
    FROM category_sums
    WHERE included
    GROUP BY ALL
)
