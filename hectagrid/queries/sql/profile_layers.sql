SELECT layer_name, count(*) AS features,
       count(*) FILTER (geom IS NULL) AS null_geoms,
       count(*) FILTER (NOT drawn) AS empty_geoms,
       array_to_string(list_sort(list(DISTINCT geom.srid) FILTER (drawn)), ',') AS srids,
       array_to_string(list_sort(list(DISTINCT geom.kind) FILTER (drawn)), ',') AS kinds,
       max(CASE WHEN geom.kind LIKE '%Point' THEN 0 WHEN geom.kind LIKE '%Polygon' THEN 2
                ELSE 1 END) FILTER (drawn) AS dimension,
       max(len(points)) FILTER (drawn) AS max_vertices,
       min(list_min([v.x FOR v IN points])) FILTER (geom.srid = 25832) AS xmin,
       min(list_min([v.y FOR v IN points])) FILTER (geom.srid = 25832) AS ymin,
       max(list_max([v.x FOR v IN points])) FILTER (geom.srid = 25832) AS xmax,
       max(list_max([v.y FOR v IN points])) FILTER (geom.srid = 25832) AS ymax
FROM (
    SELECT *, len(geom.components) > 0 AS drawn, flatten(flatten(geom.components)) AS points
    FROM layer_features
)
GROUP BY layer_name
