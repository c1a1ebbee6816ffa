-- The edges and cells that share a point: their boxes meet and the corners are not on one side.
SELECT e.*, square_id, xmin, ymin, xmax, ymax,
       [dx * (ymin - ay) - dy * (xmin - ax), dx * (ymin - ay) - dy * (xmax - ax),
        dx * (ymax - ay) - dy * (xmin - ax), dx * (ymax - ay) - dy * (xmax - ax)] AS turns
FROM banded_edges e
JOIN banded_cells c ON c.band = e.band AND south <= ymax AND north >= ymin
                   AND west <= xmax AND east >= xmin
WHERE e.band = floor(greatest(west, xmin) / 100) AND list_min(turns) <= 0 AND list_max(turns) >= 0
