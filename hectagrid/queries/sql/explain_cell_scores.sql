SELECT square_id, count(*)::INTEGER AS layers,
       sum(greatest(part, 0)) AS gains, sum(least(part, 0)) AS losses,
       first(origin_layer ORDER BY round(abs(part), 6) DESC, origin_layer) AS main_layer,
       first(part ORDER BY round(abs(part), 6) DESC, origin_layer) AS main_contribution
FROM (
    SELECT square_id, origin_layer, coalesce(sum(feature_score), 0) AS part
    FROM gridded_pieces
    JOIN memberships USING (origin_layer)
    WHERE included
    GROUP BY ALL
)
GROUP BY ALL
