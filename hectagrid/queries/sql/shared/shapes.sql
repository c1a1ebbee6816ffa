-- Every usable shape: those of the layers, which have no edit_id, and those that edits bring.
SELECT row_number() OVER () AS shape_id, *, geom.kind LIKE '%Polygon' AS is_polygon
FROM (
    SELECT layer_name, fid, NULL::BIGINT AS edit_id, geom, score, amount FROM layer_features
    UNION ALL
    SELECT DISTINCT layer_name, fid, edit_id, geom, score, NULL
    FROM feature_edits
    WHERE edit_type <> 'delete'
)
WHERE len(geom.components) > 0 AND geom.srid = 25832
