WITH rings AS (
    SELECT *, geom.components[1][1] AS ring,
           list_min([v.x FOR v IN ring]) AS x1, list_min([v.y FOR v IN ring]) AS y1,
           list_max([v.x FOR v IN ring]) AS x2, list_max([v.y FOR v IN ring]) AS y2
    FROM square_grid
), checked AS (
    SELECT *, CASE
        WHEN square_id IS NULL THEN 'no_id'
        WHEN coalesce(len(geom.components), 0) = 0 THEN 'no_geometry'
        WHEN geom.srid <> 25832 THEN 'wrong_srid'
        WHEN geom.kind NOT LIKE '%Polygon' OR len(flatten(geom.components)) <> 1 OR len(ring) <> 5
          OR len(list_distinct([v FOR v IN ring IF v.x IN (x1, x2) AND v.y IN (y1, y2)])) <> 4
          OR list_bool_or([ring[i].x <> ring[i + 1].x AND ring[i].y <> ring[i + 1].y
                           FOR i IN [1, 2, 3, 4]]) THEN 'not_rectangle'
        END AS fault
    FROM rings
), graded AS (
    SELECT *, coalesce(fault, if(fid > min(fid) OVER (PARTITION BY square_id, fault),
                                 'repeated_id', 'ok')) AS status
    FROM checked
)
SELECT fid, square_id, status, x1 AS xmin, y1 AS ymin, x2 AS xmax, y2 AS ymax,
       floor(((x1 + x2) / 2 - 585000) / 100)::BIGINT AS grid_col,
       floor(((y1 + y2) / 2 - 6090000) / 100)::BIGINT AS grid_row
FROM graded
WHERE status = 'ok'
UNION ALL BY NAME
SELECT fid, square_id, status FROM graded WHERE status <> 'ok'
