-- Borders cut at every 100 m of x, which gives joins an equal key.
SELECT * REPLACE (greatest(x1, band * 100) AS x1, least(x2, band * 100 + 100) AS x2)
FROM (
    SELECT *, unnest(range(floor(x1 / 100)::BIGINT, ceil(x2 / 100)::BIGINT)) AS band
    FROM shape_borders
)
