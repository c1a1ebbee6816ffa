SELECT *, false AS is_new FROM category_definition
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM category_definition)
           + row_number() OVER (ORDER BY layer_name),
       category_id, layer_name, layer_name || '_cells', true
FROM (
    SELECT DISTINCT origin_layer AS layer_name,
           (SELECT min(id) FROM categories WHERE category_name = 'helper') AS category_id
    FROM gridded_pieces
)
ANTI JOIN category_definition USING (category_id, layer_name)
WHERE category_id IS NOT NULL
