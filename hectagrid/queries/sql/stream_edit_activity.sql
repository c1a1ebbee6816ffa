SELECT layer_name, make_timestamp(epoch_us(edited_at))::DATE AS edit_day,
       count(*) AS edits, count(DISTINCT fid) AS features,
       count(*) FILTER (edit_type = 'insert') AS inserts,
       count(*) FILTER (edit_type = 'update') AS updates,
       count(*) FILTER (edit_type = 'delete') AS deletes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(edited_at) > 86400000000) AS late_edits
FROM (SELECT DISTINCT * EXCLUDE (geom) FROM feature_edits)
GROUP BY ALL
