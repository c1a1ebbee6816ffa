WITH records AS (
    SELECT DISTINCT file_name, line_no,
           nullif(regexp_replace(COLUMNS('layer_name|srid|wkt|score'),
                                 '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') AS "\0",
           '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?' AS number
    FROM layer_uploads
), scanned AS (
    -- With every pair of numbers replaced by @, what is left must be one of six patterns.
    SELECT *, regexp_replace(regexp_replace(replace(wkt, '@', '?'),
                  number || '[[:space:]]+' || number, '@', 'g'),
                  '[[:space:]]*([(),])[[:space:]]*', '\1', 'g') AS skeleton,
           [regexp_extract_all(ring, number)::DOUBLE[]
            FOR ring IN regexp_extract_all(wkt, '\([^()]*\)')] AS rings,
           regexp_extract_all(wkt, number)::DOUBLE[] AS numbers,
           regexp_replace(skeleton, '\(@(,@)*\)', '@@', 'g') AS paths,
           CASE WHEN skeleton LIKE '%@@%' THEN NULL
                WHEN regexp_full_match(skeleton, '(?i)point\(@\)')
                    THEN 'Point'
                WHEN regexp_full_match(skeleton, '(?i)multipoint\((@|\(@\))(,(@|\(@\)))*\)')
                    THEN 'MultiPoint'
                WHEN regexp_full_match(paths, '(?i)linestring@@')
                    THEN 'LineString'
                WHEN regexp_full_match(paths, '(?i)multilinestring\(@@(,@@)*\)')
                    THEN 'MultiLineString'
                WHEN regexp_full_match(paths, '(?i)polygon\(@@(,@@)*\)')
                    THEN 'Polygon'
                WHEN regexp_full_match(paths, '(?i)multipolygon\(\(@@(,@@)*\)(,\(@@(,@@)*\))*\)')
                    THEN 'MultiPolygon'
           END AS kind
    FROM records
), graded AS (
    SELECT *, CASE
        WHEN layer_name IS NULL THEN 'bad_layer'
        WHEN srid IS DISTINCT FROM '25832' THEN 'bad_srid'
        WHEN kind IS NULL OR list_bool_or([isinf(n) FOR n IN numbers])
          OR kind LIKE '%LineString' AND list_bool_or([len(r) < 4 FOR r IN rings])
          OR kind LIKE '%Polygon' AND list_bool_or([len(r) < 8 OR r[:2] <> r[-2:] FOR r IN rings])
            THEN 'bad_geometry'
        WHEN NOT (regexp_full_match(score, number) AND isfinite(TRY_CAST(score AS DOUBLE)))
            THEN 'bad_score'
        ELSE 'ok' END AS status
    FROM scanned
)
SELECT file_name, line_no, status, layer_name, kind, len(numbers) // 2 AS vertices,
       list_min(numbers[1:-1:2]) AS xmin, list_min(numbers[2:-1:2]) AS ymin,
       list_max(numbers[1:-1:2]) AS xmax, list_max(numbers[2:-1:2]) AS ymax, score::DOUBLE AS score
FROM graded
WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM graded WHERE status <> 'ok'
