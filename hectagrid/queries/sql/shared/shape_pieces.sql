-- One row per shape and cell that meet, with the area they share.
WITH candidates AS (
    SELECT shape_id, c.*
    FROM (SELECT DISTINCT shape_id, band FROM banded_borders) b
    JOIN measured_shapes USING (shape_id)
    JOIN banded_cells c ON c.band = b.band AND south < ymax AND north > ymin
), heights AS (
    SELECT shape_id, square_id, side * unnest([1, -1]) AS weight, unnest([ymin, ymax]) AS level,
           greatest(x1, xmin) AS u, least(x2, xmax) AS v, ax, ay, slope
    FROM candidates
    JOIN banded_borders USING (shape_id, band)
    WHERE x1 < xmax AND x2 > xmin
), terms AS (
    SELECT shape_id, square_id, false AS touches,
           ay - level + (u - ax) * slope AS p, ay - level + (v - ax) * slope AS q,
           weight * (v - u) * CASE WHEN p >= 0 AND q >= 0 THEN (p + q) / 2
                                   WHEN p <= 0 AND q <= 0 THEN 0
                                   ELSE greatest(p, q) ** 2 / (2 * abs(p - q)) END AS term
    FROM heights
    UNION ALL BY NAME
    SELECT shape_id, square_id, true AS touches FROM edge_contacts
), pairs AS (
    SELECT shape_id, square_id, if(sum(term) > 1e-8, sum(term), 0) AS shared_area
    FROM terms
    GROUP BY ALL
    HAVING bool_or(touches) OR sum(term) > 1e-4
)
SELECT shape_id, layer_name, fid, edit_id, is_polygon, score, amount, area,
       square_id, cell_area, shared_area
FROM pairs
JOIN measured_shapes USING (shape_id)
JOIN cells USING (square_id)
