WITH sides AS (
    SELECT shape_id, list_sort([[ax, ay], [ax + dx, ay + dy]]) AS side
    FROM shape_edges
    QUALIFY dx <> 0 OR dy <> 0
         OR bool_and(dx = 0 AND dy = 0) OVER (PARTITION BY shape_id, component_no, ring_no)
)
SELECT layer_name, fid, min(fid) OVER alike AS keep_fid, count(*) OVER alike AS copies
FROM shapes
JOIN (SELECT shape_id, list_sort(list(DISTINCT side)) AS outline FROM sides GROUP BY ALL)
    USING (shape_id)
WHERE edit_id IS NULL
WINDOW alike AS (PARTITION BY layer_name, replace(geom.kind, 'Multi', ''), outline)
QUALIFY fid > keep_fid
