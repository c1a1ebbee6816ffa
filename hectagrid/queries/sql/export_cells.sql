SELECT square_id, total_score, 25832 AS srid,
       format('POLYGON (({0} {1}, {2} {1}, {2} {3}, {0} {3}, {0} {1}))',
              xmin::VARCHAR, ymin::VARCHAR, xmax::VARCHAR, ymax::VARCHAR) AS wkt,
       xmin, ymin, xmax, ymax
FROM cells
JOIN total_scores USING (square_id)
