-- Each cell once for every 100 m band of x that it reaches.
SELECT *, unnest(generate_series(floor(xmin / 100)::BIGINT, floor(xmax / 100)::BIGINT)) AS band
FROM cells
