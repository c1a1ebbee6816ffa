-- The edges of each shape. A point is an edge without length.
WITH components AS (
    SELECT shape_id, is_polygon, unnest(geom.components) AS component,
           generate_subscripts(geom.components, 1) AS component_no
    FROM shapes
), rings AS (
    SELECT * EXCLUDE (component), unnest(component) AS ring,
           generate_subscripts(component, 1) AS ring_no
    FROM components
), ends AS (
    SELECT * EXCLUDE (ring),
           unnest(if(len(ring) = 1, ring, ring[:-2])) AS a,
           unnest(if(len(ring) = 1, ring, ring[2:])) AS b
    FROM rings
)
SELECT * EXCLUDE (a, b), a.x AS ax, a.y AS ay, b.x - a.x AS dx, b.y - a.y AS dy,
       least(a.x, b.x) AS west, greatest(a.x, b.x) AS east,
       least(a.y, b.y) AS south, greatest(a.y, b.y) AS north
FROM ends
