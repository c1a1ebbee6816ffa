-- The pieces of the features in both states.
SELECT state, p.*
FROM feature_states f
JOIN shape_pieces p ON p.layer_name = f.layer_name AND p.fid = f.fid
                   AND p.edit_id IS NOT DISTINCT FROM f.edit_id
