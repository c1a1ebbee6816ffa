-- Each shape with its bounds and repaired area.
SELECT s.* EXCLUDE (geom), geom.kind, west, east, south, north,
       if(a.area > 1e-7, a.area, 0) AS area
FROM shapes s
JOIN (
    SELECT shape_id, min(west) AS west, max(east) AS east, min(south) AS south, max(north) AS north
    FROM shape_edges
    GROUP BY ALL
) USING (shape_id)
LEFT JOIN (
    SELECT shape_id, sum(side * (x2 - x1) * (ay - 6090000 + ((x1 + x2) / 2 - ax) * slope)) AS area
    FROM shape_borders
    GROUP BY ALL
) a USING (shape_id)
