SELECT layer_name, fid, other_fid AS zone_fid, shared_area,
       other_score * if(area < 0.001, 1, shared_area / area) AS zone_score
FROM shape_pairs
WHERE edit_id IS NULL AND other_layer = 'groundwater_zones' AND layer_name <> other_layer
