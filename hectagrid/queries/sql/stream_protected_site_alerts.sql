SELECT edit_id, other_fid AS site_fid, layer_name, fid, edited_at
FROM shape_pairs
JOIN (SELECT DISTINCT edit_id, edited_at FROM feature_edits) USING (edit_id)
WHERE other_layer = 'protected_sites'
  AND layer_name IN (SELECT origin_layer FROM memberships
                     WHERE category_name IN ('settlement', 'infrastructure'))
