SELECT other_fid AS district_fid, layer_name, count(*) AS features,
       sum(if(has_polygons, shared_area, 1)) AS area_overlap,
       100 * area_overlap / nullif(other_area, 0) AS percentage_overlap
FROM shape_pairs
JOIN layer_facts USING (layer_name)
WHERE edit_id IS NULL AND other_layer = 'districts' AND layer_name <> 'districts'
GROUP BY other_fid, layer_name, other_area
