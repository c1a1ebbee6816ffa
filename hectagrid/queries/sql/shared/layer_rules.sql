-- Every rule of every layer.
SELECT layer_name AS origin_layer, rule_name, rule_argument1 AS weight,
       rule_argument2 AS second_layer
FROM category_definition_rules r
JOIN category_definition d ON d.id = r.category_definition_id
JOIN scoring_rules k ON k.id = r.rules_id
