SELECT s.fid, s.area, coalesce(sum(total_score * shared_area / cell_area), 0) AS parcel_score,
       rank() OVER (ORDER BY round(parcel_score, 2) DESC) AS score_rank
FROM measured_shapes s
LEFT JOIN shape_pieces USING (shape_id)
LEFT JOIN total_scores USING (square_id)
WHERE s.edit_id IS NULL AND s.layer_name = 'parcels' AND s.is_polygon
GROUP BY s.fid, s.area
