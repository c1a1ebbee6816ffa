WITH drawn AS (
    SELECT layer_name, geom.srid, geom.kind,
           count(*) OVER (PARTITION BY layer_name, geom.srid) AS uses
    FROM layer_features
    WHERE len(geom.components) > 0
), wanted AS (
    SELECT layer_name AS f_table_name, first(srid ORDER BY uses DESC, srid) AS srid,
           CASE WHEN bool_or(kind LIKE '%Polygon') THEN 'Polygon'
                WHEN bool_or(kind LIKE '%LineString') THEN 'LineString'
                ELSE 'Point' END AS geometry_type
    FROM drawn
    GROUP BY layer_name
    UNION ALL
    SELECT name, 25832, 'POLYGON'
    FROM (
        SELECT output_layer_name AS name FROM category_definition
        UNION SELECT category_output_layer_name FROM categories
        UNION SELECT 'All_Categories'
    )
    WHERE name NOT IN (SELECT layer_name FROM drawn)
), entries AS (
    SELECT *, false AS is_new FROM geometry_columns
    UNION ALL
    SELECT 'planning', 'main', f_table_name, 'geom', 2, srid, geometry_type, true
    FROM wanted
    WHERE f_table_name NOT IN (SELECT f_table_name FROM geometry_columns)
)
SELECT entries.*, auth_name, auth_srid
FROM entries
LEFT JOIN spatial_ref_sys USING (srid)
