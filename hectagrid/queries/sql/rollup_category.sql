SELECT category_name, square_id, category_area_overlap, category_score,
       category_area_overlap / 100 AS category_item_percentage_overlap,
       100 * category_area_overlap
           / nullif(sum(category_area_overlap) OVER (PARTITION BY category_name), 0)
           AS category_item_percentage_population
FROM category_sums
