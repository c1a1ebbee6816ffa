SELECT fid AS district_fid, category_name, count(*) AS cells, sum(p.shared_area) AS shared_area,
       sum(category_score * p.shared_area) / sum(p.shared_area) AS mean_score,
       min(category_score) AS min_score, max(category_score) AS max_score
FROM shape_pieces p
JOIN category_sums USING (square_id)
WHERE edit_id IS NULL AND layer_name = 'districts' AND p.shared_area > 0.001
GROUP BY ALL
