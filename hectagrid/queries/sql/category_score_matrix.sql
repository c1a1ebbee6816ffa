SELECT square_id,
       sum(category_score) FILTER (category_name = 'nature') AS nature,
       sum(category_score) FILTER (category_name = 'water') AS water,
       sum(category_score) FILTER (category_name = 'farming') AS farming,
       sum(category_score) FILTER (category_name = 'settlement') AS settlement,
       sum(category_score) FILTER (category_name = 'infrastructure') AS infrastructure,
       sum(category_score) FILTER (category_name = 'culture') AS culture
FROM category_sums
WHERE category_name IN ('nature', 'water', 'farming', 'settlement', 'infrastructure', 'culture')
GROUP BY ALL
