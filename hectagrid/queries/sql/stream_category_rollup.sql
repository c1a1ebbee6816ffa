SELECT * EXCLUDE (included), category_area_overlap / 100 AS category_item_percentage_overlap
FROM category_sums
