SELECT layer_name, count(*) AS features, count(shape_id) AS usable_features,
       coalesce(sum(area), 0) AS total_area,
       if(NOT bool_or(is_polygon), 1, total_area) AS share_base
FROM layer_features
LEFT JOIN (SELECT * FROM measured_shapes WHERE edit_id IS NULL) USING (layer_name, fid)
GROUP BY layer_name
