SELECT layer_name, fid, area, sum(if(is_polygon, ring_area, 0)) AS drawn_area
FROM measured_shapes
JOIN (
    SELECT shape_id, if(ring_no = 1, 1, -1) * abs(sum(dx * (ay - 6090000 + dy / 2))) AS ring_area
    FROM shape_edges
    GROUP BY shape_id, component_no, ring_no
) USING (shape_id)
WHERE edit_id IS NULL
GROUP BY ALL
