SELECT layer_name, square_id,
       count(*) FILTER (state = 'before') AS features_before,
       count(*) FILTER (state = 'after') AS features_after,
       sum(if(state = 'before', shared_area, 0)) AS area_before,
       sum(if(state = 'after', shared_area, 0)) AS area_after
FROM state_pieces
LEFT JOIN (SELECT DISTINCT layer_name, fid, true AS edited FROM feature_edits)
    USING (layer_name, fid)
GROUP BY ALL
HAVING bool_or(edited)
