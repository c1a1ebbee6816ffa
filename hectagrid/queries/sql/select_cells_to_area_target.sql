SELECT square_id, row_number() OVER best AS place, total_score, farmland,
       sum(farmland) OVER best AS running_farmland
FROM total_scores
JOIN (
    SELECT square_id, least(sum(area_overlap), 10000) AS farmland
    FROM gridded_pieces
    WHERE origin_layer IN ('crop_blocks', 'pasture') AND area_overlap > 0
    GROUP BY ALL
) USING (square_id)
WINDOW best AS (ORDER BY round(total_score, 6) DESC, square_id)
QUALIFY running_farmland - farmland < sum(farmland) OVER () / 5
