WITH in_columns AS (
    SELECT *, unnest(range(floor((xmin - 585000) / 250)::BIGINT,
                           ceil((xmax - 585000) / 250)::BIGINT)) AS block_col
    FROM cells
), in_blocks AS (
    SELECT *, unnest(range(floor((ymin - 6090000) / 250)::BIGINT,
                           ceil((ymax - 6090000) / 250)::BIGINT)) AS block_row
    FROM in_columns
), shares AS (
    SELECT *, 585000 + 250 * block_col AS west, 6090000 + 250 * block_row AS south,
           (least(xmax, west + 250) - greatest(xmin, west))
               * (least(ymax, south + 250) - greatest(ymin, south)) / cell_area AS share
    FROM in_blocks
)
SELECT origin_layer, block_col, block_row, coalesce(sum(share * area_overlap), 0) AS area_overlap,
       coalesce(sum(share * feature_score), 0) AS feature_score
FROM gridded_pieces
JOIN shares USING (square_id)
GROUP BY ALL
