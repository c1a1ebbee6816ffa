-- The repaired ground of each polygon as trapezoids between all vertices and crossings: one row
-- for each top (side 1) and bottom (side -1), on the line through (ax, ay) with the given slope.
WITH edges AS (
    SELECT row_number() OVER () AS edge_id, * FROM shape_edges WHERE is_polygon AND dx <> 0
), cuts AS (
    SELECT shape_id, unnest([west, east]) AS x FROM edges
    UNION
    SELECT e.shape_id,
           e.ax + e.dx * ((f.ax - e.ax) * f.dy - (f.ay - e.ay) * f.dx)
                       / (e.dx * f.dy - e.dy * f.dx) AS x
    FROM edges e
    JOIN edges f ON e.shape_id = f.shape_id AND e.edge_id < f.edge_id
                AND e.west < f.east AND f.west < e.east
    WHERE e.dx * f.dy <> e.dy * f.dx AND x > greatest(e.west, f.west) AND x < least(e.east, f.east)
), slabs AS (
    SELECT shape_id, x AS x1, lead(x) OVER (PARTITION BY shape_id ORDER BY x) AS x2 FROM cuts
), stacked AS (
    SELECT e.shape_id, edge_id, x1, x2, ax, ay, dy / dx AS slope,
           ay - 6090000 + ((x1 + x2) / 2 - ax) * slope AS middle,
           if(row_number() OVER (PARTITION BY e.shape_id, x1, component_no
                                 ORDER BY middle, edge_id) % 2 = 1, 1, -1) AS step
    FROM edges e
    JOIN slabs s ON s.shape_id = e.shape_id AND x1 >= west AND x2 <= east
), counted AS (
    SELECT *, sum(step) OVER (PARTITION BY shape_id, x1 ORDER BY middle, edge_id) AS depth
    FROM stacked
), bounding AS (
    SELECT *, x1 IS DISTINCT FROM lag(x2) OVER (PARTITION BY edge_id, step ORDER BY x1) AS begins
    FROM counted
    WHERE depth = 0 OR depth = step
)
SELECT shape_id, min(x1) AS x1, max(x2) AS x2, ax, ay, slope, -step AS side
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY edge_id ORDER BY x1) AS run FROM bounding)
GROUP BY shape_id, edge_id, run, ax, ay, slope, step
