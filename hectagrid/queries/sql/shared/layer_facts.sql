-- Per input layer with usable shapes: whether any is a polygon, and their total area.
SELECT layer_name, bool_or(is_polygon) AS has_polygons, sum(area) AS total_area
FROM measured_shapes
WHERE edit_id IS NULL
GROUP BY ALL
