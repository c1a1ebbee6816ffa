WITH passages AS (
    SELECT *, [(xmin - ax) / nullif(dx, 0), (xmax - ax) / nullif(dx, 0)] AS across,
              [(ymin - ay) / nullif(dy, 0), (ymax - ay) / nullif(dy, 0)] AS along
    FROM edge_contacts
    JOIN shapes USING (shape_id)
    WHERE edit_id IS NULL AND geom.kind LIKE '%LineString'
)
SELECT layer_name, square_id, count(DISTINCT fid) AS lines,
       sum(sqrt(dx * dx + dy * dy) * (least(list_max(across), list_max(along), 1)
                                      - greatest(list_min(across), list_min(along), 0))) AS length_m
FROM passages
GROUP BY ALL
