SELECT s.layer_name, s.fid, s.area, count(square_id) AS cells,
       coalesce(sum(shared_area), 0) AS area_on_grid,
       if(s.area < 0.001, NULL, 100 * area_on_grid / s.area) AS percent_on_grid
FROM measured_shapes s
LEFT JOIN shape_pieces USING (shape_id)
WHERE s.edit_id IS NULL AND s.is_polygon
GROUP BY s.layer_name, s.fid, s.area
