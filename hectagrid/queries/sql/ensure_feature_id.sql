SELECT *, row_number() OVER (PARTITION BY layer_name ORDER BY file_name, line_no) AS fid
FROM (SELECT DISTINCT file_name, line_no, layer_name FROM layer_uploads)
WHERE layer_name IS NOT NULL
