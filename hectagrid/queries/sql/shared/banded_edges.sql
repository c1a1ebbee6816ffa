-- Each edge once for every 100 m band of x that it reaches.
SELECT *, unnest(generate_series(floor(west / 100)::BIGINT, floor(east / 100)::BIGINT)) AS band
FROM shape_edges
