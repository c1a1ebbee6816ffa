-- The features that exist after each one's last edit; edit_id is null where there was none.
SELECT layer_name, fid, edit_id, amount,
       if(edit_id IS NULL, f.geom, e.geom) AS geom,
       if(edit_id IS NULL, f.score, e.score) AS score,
       CASE WHEN edit_id IS NULL THEN 'kept' WHEN f.fid IS NULL THEN 'added'
            ELSE 'replaced' END AS change
FROM layer_features f
FULL JOIN (
    SELECT * FROM feature_edits
    QUALIFY row_number() OVER (PARTITION BY layer_name, fid
                               ORDER BY edited_at DESC, edit_id DESC) = 1
) e USING (layer_name, fid)
WHERE edit_type IS DISTINCT FROM 'delete'
