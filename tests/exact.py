"""Brute-force reference geometry: convex decomposition and half-plane clipping in exact fractions."""

from fractions import Fraction
from itertools import combinations, pairwise

from tests.builders import X0, Y0, box_ring


def components(shape: dict) -> list[list[tuple]]:
    """Return the edges of each component. A point is represented as a zero-length edge."""
    component_edges = []
    for rings in shape["components"]:
        paths = [
            [(Fraction(v["x"] - X0), Fraction(v["y"] - Y0)) for v in ring]
            for ring in rings
        ]
        component_edges.append(
            [edge for path in paths for edge in pairwise(path * (1 + (len(path) == 1)))]
        )
    return component_edges


def edges(shape: dict) -> list[tuple]:
    return [edge for component in components(shape) for edge in component]


def _cross_product(a: tuple, b: tuple, p: tuple) -> Fraction:
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _interpolate_at_x(edge: tuple, x: Fraction) -> tuple:
    (x0, y0), (x1, y1) = edge
    return x, y0 + (x - x0) * (y1 - y0) / (x1 - x0)


def decompose_into_trapezoids(*shapes: dict) -> list[list[tuple]]:
    """Split the union of the polygons into trapezoids, using the even-odd rule per component."""
    parts = [
        part
        for shape in shapes
        if "Polygon" in shape["kind"]
        for part in components(shape)
    ]
    part_edges = [(edge, i) for i, part in enumerate(parts) for edge in part]
    xs = {a[0] for (a, _), _ in part_edges}
    for ((a, b), _), ((c, d), _) in combinations(part_edges, 2):
        p = _cross_product(a, b, c)
        q = _cross_product(a, b, d)
        if p * q < 0 and _cross_product(c, d, a) * _cross_product(c, d, b) < 0:
            xs.add(c[0] + (d[0] - c[0]) * p / (p - q))
    trapezoids = []
    for xmin, xmax in pairwise(sorted(xs)):
        xmid = (xmin + xmax) / 2
        active_edges = [
            (e, i) for e, i in part_edges if (e[0][0] < xmid) != (e[1][0] < xmid)
        ]
        enclosing_parts: set[int] = set()
        for (lower, i), (upper, _) in pairwise(
            sorted(active_edges, key=lambda s: _interpolate_at_x(s[0], xmid))
        ):
            enclosing_parts ^= {i}
            trapezoid = [
                *(_interpolate_at_x(lower, x) for x in (xmin, xmax)),
                _interpolate_at_x(upper, xmax),
            ]
            trapezoid.append(_interpolate_at_x(upper, xmin))
            if enclosing_parts and area(trapezoid):
                trapezoids.append(trapezoid)
    return trapezoids


def area(convex: list[tuple]) -> Fraction:
    return sum(_cross_product(convex[0], a, b) for a, b in pairwise(convex)) / Fraction(
        2
    )


def clip(subject: list[tuple], window: list[tuple]) -> list[tuple]:
    """Clip a convex polygon, edge or point to a convex anticlockwise window (Sutherland-Hodgman)."""
    for a, b in pairwise([*window, window[0]]):
        clipped = []
        for p, q in pairwise([*subject, *subject[:1]]):
            s, t = _cross_product(a, b, p), _cross_product(a, b, q)
            if s >= 0:
                clipped.append(p)
            if s * t < 0:
                clipped.append(tuple(u + (v - u) * s / (s - t) for u, v in zip(p, q)))
        subject = clipped
    return subject


def union_area_by_cell(shapes: list[dict], cells: dict) -> dict:
    """Return the area of the union of the shapes within each cell it intersects."""
    trapezoids = decompose_into_trapezoids(*shapes)
    segments = [list(edge) for shape in shapes for edge in edges(shape)]
    area_by_cell = {}
    for name, bounds in cells.items():
        window = box_ring(*map(Fraction, bounds))
        clipped_area = sum(
            area(clip(trapezoid, window))
            for trapezoid in trapezoids
            if _bboxes_intersect(trapezoid, window)
        )
        if clipped_area or any(
            _bboxes_intersect(edge, window) and clip(edge, window) for edge in segments
        ):
            area_by_cell[name] = float(clipped_area)
    return area_by_cell


def _bboxes_intersect(first, second) -> bool:
    return all(
        min(a) <= max(b) and min(b) <= max(a) for a, b in zip(zip(*first), zip(*second))
    )


def shared_area(first: dict, second: dict) -> float | None:
    """Return the intersection area of two shapes, or None if they are disjoint."""
    first_trapezoids = decompose_into_trapezoids(first)
    second_trapezoids = decompose_into_trapezoids(second)
    overlap = sum(
        area(clip(a, b))
        for a in first_trapezoids
        for b in second_trapezoids
        if _bboxes_intersect(a, b)
    )
    edge_intersects_polygon = any(
        _bboxes_intersect(edge, trapezoid) and clip(list(edge), trapezoid)
        for shape, trapezoids in (
            (first, second_trapezoids),
            (second, first_trapezoids),
        )
        for edge in edges(shape)
        for trapezoid in trapezoids
    )
    edges_intersect = any(
        _bboxes_intersect(e, f)
        and _cross_product(*e, f[0]) * _cross_product(*e, f[1]) <= 0
        and _cross_product(*f, e[0]) * _cross_product(*f, e[1]) <= 0
        for e in edges(first)
        for f in edges(second)
    )
    return float(overlap) if edge_intersects_polygon or edges_intersect else None


def distance(first: dict, second: dict) -> float:
    """Return the shortest distance between two shapes."""
    if shared_area(first, second) is not None:
        return 0.0
    return min(
        _distance_to_edge(complex(*point), complex(*a), complex(*b))
        for source, target in ((first, second), (second, first))
        for point in {point for edge in edges(source) for point in edge}
        for a, b in edges(target)
    )


def _distance_to_edge(point: complex, a: complex, b: complex) -> float:
    projection = min(max(((point - a) / (b - a)).real, 0), 1) if a != b else 0
    return abs(point - a - projection * (b - a))
