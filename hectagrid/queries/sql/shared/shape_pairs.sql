-- Each shape and each district, groundwater zone or protected site that meet, with the shared area.
WITH candidates AS (
    SELECT a.shape_id, b.shape_id AS other_id
    FROM measured_shapes a
    JOIN measured_shapes b ON a.west <= b.east AND b.west <= a.east
                          AND a.south <= b.north AND b.south <= a.north
    WHERE b.edit_id IS NULL
      AND (b.layer_name = 'protected_sites'
           OR b.is_polygon AND b.layer_name IN ('districts', 'groundwater_zones'))
), gaps AS (
    SELECT c.*, e.side * f.side AS weight, greatest(e.x1, f.x1) AS u, least(e.x2, f.x2) AS v,
           e.ay - f.ay + (u - e.ax) * e.slope - (u - f.ax) * f.slope AS p,
           e.ay - f.ay + (v - e.ax) * e.slope - (v - f.ax) * f.slope AS q
    FROM candidates c
    JOIN banded_borders e ON e.shape_id = c.shape_id
    JOIN banded_borders f ON f.shape_id = c.other_id AND f.band = e.band
                         AND e.x1 < f.x2 AND f.x1 < e.x2
), areas AS (
    SELECT shape_id, other_id,
           -sum(weight * (v - u) * CASE WHEN p >= 0 AND q >= 0 THEN (p + q) / 2
                                        WHEN p <= 0 AND q <= 0 THEN 0
                                        ELSE greatest(p, q) ** 2 / (2 * abs(p - q)) END) AS area
    FROM gaps
    GROUP BY ALL
), meeting AS (
    SELECT shape_id, other_id FROM areas WHERE area > 1e-4
    UNION
    SELECT c.*
    FROM candidates c
    JOIN banded_edges e ON e.shape_id = c.shape_id
    JOIN banded_edges f ON f.shape_id = c.other_id AND f.band = e.band
     AND e.west <= f.east AND f.west <= e.east AND e.south <= f.north AND f.south <= e.north
    WHERE (e.dx * (f.ay - e.ay) - e.dy * (f.ax - e.ax))
        * (e.dx * (f.ay + f.dy - e.ay) - e.dy * (f.ax + f.dx - e.ax)) <= 0
      AND (f.dx * (e.ay - f.ay) - f.dy * (e.ax - f.ax))
        * (f.dx * (e.ay + e.dy - f.ay) - f.dy * (e.ax + e.dx - f.ax)) <= 0
    UNION
    SELECT c.shape_id, c.other_id
    FROM (
        SELECT *, unnest([shape_id, other_id]) AS inner_id, unnest([other_id, shape_id]) AS outer_id
        FROM candidates
    ) c
    JOIN shape_edges e ON e.shape_id = inner_id
    JOIN banded_borders f ON f.shape_id = outer_id AND f.band = floor(e.ax / 100)
                         AND f.x1 <= e.ax AND e.ax < f.x2
    WHERE f.ay - e.ay + (e.ax - f.ax) * f.slope > 0
    GROUP BY ALL
    HAVING sum(f.side) > 0
)
SELECT a.layer_name, a.fid, a.edit_id, a.area, b.layer_name AS other_layer, b.fid AS other_fid,
       b.area AS other_area, b.score AS other_score, greatest(areas.area, 0) AS shared_area
FROM meeting m
JOIN measured_shapes a ON a.shape_id = m.shape_id
JOIN measured_shapes b ON b.shape_id = m.other_id
LEFT JOIN areas ON areas.shape_id = m.shape_id AND areas.other_id = m.other_id
