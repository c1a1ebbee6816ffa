-- The features in the state 'before' and in the state 'after' the edits.
SELECT 'before' AS state, layer_name, fid, NULL::BIGINT AS edit_id, score FROM layer_features
UNION ALL
SELECT 'after', layer_name, fid, edit_id, score FROM edited_features
