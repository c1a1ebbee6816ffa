WITH positions AS (
    SELECT floor((v.x - 585000) / 100)::BIGINT AS c, floor((v.y - 6090000) / 100)::BIGINT AS r
    FROM (SELECT unnest(flatten(flatten(geom.components))) AS v FROM shapes WHERE edit_id IS NULL)
), extent AS (
    SELECT generate_series(min(c), max(c)) AS all_columns,
           generate_series(min(r), max(r)) AS all_rows
    FROM positions
)
SELECT grid_col || '_' || grid_row AS square_id, grid_col, grid_row,
       585000 + 100 * grid_col::DOUBLE AS xmin, 6090000 + 100 * grid_row::DOUBLE AS ymin,
       xmin + 100 AS xmax, ymin + 100 AS ymax, 25832 AS srid
FROM (
    SELECT grid_col, unnest(all_rows) AS grid_row
    FROM (SELECT unnest(all_columns) AS grid_col, all_rows FROM extent)
)
