SELECT layer_name AS origin_layer, fid AS origin_featureid, square_id,
       if(has_polygons, shared_area, 1) AS area_overlap,
       100 * area_overlap / cell_area AS item_percentage_overlap,
       100 * area_overlap / nullif(if(has_polygons, total_area, 1), 0) AS item_percentage_population
FROM shape_pieces
JOIN layer_facts USING (layer_name)
WHERE edit_id IS NULL
