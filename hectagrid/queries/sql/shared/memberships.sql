-- Each category and layer that it holds, once.
SELECT DISTINCT category_name, layer_name AS origin_layer,
       category_name IN (SELECT category_name FROM categories WHERE include_in_all_categories)
           AS included
FROM categories c
JOIN category_definition d ON d.category_id = c.id
