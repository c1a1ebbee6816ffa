WITH known AS (
    SELECT layer_name FROM layer_features UNION SELECT origin_layer FROM gridded_pieces
), findings AS (
    SELECT 'categories' AS table_name, id, [
        if(id > min(id) OVER (PARTITION BY category_name), 'repeated_name', NULL),
        if(id IN (SELECT category_id FROM category_definition), NULL, 'no_layers')] AS problems
    FROM categories
    UNION ALL
    SELECT 'category_definition', id, [
        if(category_id IN (SELECT id FROM categories), NULL, 'unknown_category'),
        if(layer_name IN (SELECT * FROM known), NULL, 'unknown_layer'),
        if(id > min(id) OVER (PARTITION BY category_id, layer_name), 'repeated_membership', NULL)]
    FROM category_definition
    UNION ALL
    SELECT 'category_definition_rules', r.id, [
        if(count(*) OVER (PARTITION BY r.id) > 1, 'repeated_id', NULL),
        if(category_definition_id IN (SELECT id FROM category_definition),
           NULL, 'unknown_definition'),
        if(rule_name IS NULL, 'unknown_rule', NULL),
        if(rule_name NOT IN ('area', 'intersect'), 'no_built_in_rule', NULL),
        if(rule_argument1 IS NULL, 'null_weight', NULL),
        if(rule_name = 'intersect' AND (rule_argument2 IN (SELECT * FROM known)) IS NOT TRUE,
           'unknown_second_layer', NULL)]
    FROM category_definition_rules r
    LEFT JOIN scoring_rules k ON k.id = r.rules_id
)
SELECT DISTINCT table_name, id AS row_id, problem
FROM (SELECT *, unnest(problems) AS problem FROM findings)
WHERE problem IS NOT NULL
