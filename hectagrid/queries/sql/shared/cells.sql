-- The accepted cells, with their centre and area.
SELECT * EXCLUDE (fid, status), (xmin + xmax) / 2 AS x, (ymin + ymax) / 2 AS y,
       (xmax - xmin) * (ymax - ymin) AS cell_area
FROM load_grid
WHERE status = 'ok'
