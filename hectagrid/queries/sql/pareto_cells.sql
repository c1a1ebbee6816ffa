WITH candidates AS (
    SELECT *, round(nature, 6) AS a, round(water, 6) AS b, round(farming, 6) AS c
    FROM (
        SELECT square_id, coalesce(nature, 0) AS nature, coalesce(water, 0) AS water,
               coalesce(farming, 0) AS farming
        FROM category_score_matrix
        WHERE coalesce(nature, water, farming) IS NOT NULL
    )
)
SELECT square_id, nature, water, farming
FROM candidates own
WHERE NOT EXISTS (
    SELECT 1 FROM candidates other
    WHERE other.a >= own.a AND other.b >= own.b AND other.c >= own.c
      AND (other.a > own.a OR other.b > own.b OR other.c > own.c)
)
