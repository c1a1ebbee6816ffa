"""SQL expressions on outlines, the representation used to measure all geometries.

An *outline* is an array of edges. An edge runs from ``(x0, y0)`` to ``(x1, y1)``, and its segment
from x = ``start`` to x = ``stop`` has the interior below it (``side`` 1), above it (-1), or bounds
no area (0: lines, points, vertical edges and edges inside another component).

The interior's cross-section at any x is then the signed sum of the edge heights there. Every area
is a sum over edges, and only edges in the same x range contribute to it.
"""

from hectagrid.functions.common import Sql, double, let
from hectagrid.functions.geometry import Box, bounds, transform_segments, norm, vertex

# Signed terms do not cancel exactly. The rounding error stays below this fraction of the clipping
# box's area (relative), or below this many square metres (absolute).
AREA_REL_TOLERANCE = 1e-12
AREA_ABS_TOLERANCE = 1e-9


def make_edge(a: Sql, b: Sql, side: Sql = "0D") -> Sql:
    """Build the unclipped edge from vertex ``a`` to vertex ``b``."""
    return f"""named_struct(
        'x0', {a}.x, 'y0', {a}.y, 'x1', {b}.x, 'y1', {b}.y,
        'start', least({a}.x, {b}.x), 'stop', greatest({a}.x, {b}.x), 'side', {side})"""


def path_edges(paths: Sql) -> Sql:
    """Build the outline of an array of lines or points. A point becomes a zero-length edge."""
    return f"""flatten(transform({paths}, path -> if(size(path) = 1,
        transform(path, p -> {make_edge("p", "p")}), {transform_segments("path", make_edge("a", "b"))})))"""


def ring_edges(ring: Sql, direction: Sql) -> Sql:
    """Build a closed ring's outline, with the interior on its left (``direction`` 1) or right (-1)."""
    return transform_segments(
        ring, make_edge("a", "b", f"{direction} * signum(a.x - b.x)")
    )


def signed_ring_area(ring: Sql) -> Sql:
    """Compute the shoelace area of a closed ring, positive if it is counterclockwise."""
    terms = transform_segments(
        ring, f"(a.x - b.x) * (a.y - {ring}[0].y + (b.y - {ring}[0].y))"
    )
    return f"aggregate({terms}, 0D, (area, term) -> area + term / 2)"


def star_shaped_orientation(ring: Sql) -> Sql:
    """Return 1 or -1 if a ring winds once, monotonically, around its bounding box centre, else 0.

    Such a ring cannot cross or touch itself. Most real footprints qualify, so this linear check
    lets them skip the self-intersection search.
    """
    box = bounds(ring)
    turns = transform_segments(
        ring, "signum((a.x - cx) * (b.y - cy) - (a.y - cy) * (b.x - cx))"
    )
    upward_crossings = transform_segments(ring, "a.y <= cy AND b.y > cy")
    direction = f"""if(array_min(turns) = array_max(turns) AND size(array_remove({upward_crossings}, false)) = 1,
                     turns[0], 0D)"""
    return let(
        "cx", box.centre_x, let("cy", box.centre_y, let("turns", turns, direction))
    )


def edge_height_at(edge: Sql, x: Sql, base: Sql = "0D") -> Sql:
    """Return the height above ``base`` at ``x`` of the line through a non-vertical edge."""
    return f"({edge}.y0 - {base} + ({x} - {edge}.x0) * ({edge}.y1 - {edge}.y0) / ({edge}.x1 - {edge}.x0))"


def snap_area_to_zero(area: Sql) -> Sql:
    """Snap an area below the absolute tolerance to 0 to remove rounding error."""
    return f"if({area} < {double(AREA_ABS_TOLERANCE)}, 0D, {area})"


def outline_area(edges: Sql) -> Sql:
    """Compute the area enclosed by an outline."""
    mid_height = edge_height_at("e", "(e.start + e.stop) / 2", "base")
    total_area = f"""aggregate({edges}, 0D,
        (area, e) -> if(e.side = 0, area, area + e.side * (e.stop - e.start) * {mid_height}),
        area -> {snap_area_to_zero("area")})"""
    return let("base", f"get({edges}, 0).y0", total_area)


def collapse_edges_outside_box(edges: Sql, box: Box, clearance: float) -> Sql:
    """Collapse the edges above and below a box, preserving the outline's interior within it.

    These edges are projected onto horizontal lines ``clearance`` outside the box, where most
    endpoints cancel. Each remaining endpoint becomes one edge extending to the box's right side.
    """
    is_above = f"least(e.y0, e.y1) > {box.ymax}"
    is_outside = f"({is_above} OR greatest(e.y0, e.y1) < {box.ymin})"
    projected_y = f"if({is_above}, {box.ymax} + {double(clearance)}, {box.ymin} - {double(clearance)})"
    endpoints = f"""flatten(transform(filter({edges}, e -> e.side != 0 AND {is_outside}), e -> array(
        named_struct('y', {projected_y}, 'x', greatest(e.start, {box.xmin}), 'side', e.side),
        named_struct('y', {projected_y}, 'x', e.stop, 'side', -e.side))))"""
    unmatched_endpoints = f"""aggregate(
        sort_array(filter({endpoints}, p -> p.x < {box.xmax})),
        cast(array() AS array<struct<y: double, x: double, side: double>>),
        (loose, p) -> if(get(loose, 0) = named_struct('y', p.y, 'x', p.x, 'side', -p.side),
                         slice(loose, 2, size(loose)), concat(array(p), loose)))"""
    horizontal_edge = f"""named_struct('x0', p.x, 'y0', p.y, 'x1', {box.xmax}, 'y1', p.y,
        'start', p.x, 'stop', {box.xmax}, 'side', p.side)"""
    return f"concat(filter({edges}, e -> NOT {is_outside}), transform({unmatched_endpoints}, p -> {horizontal_edge}))"


def snap_area_to_box(area: Sql, box: Box) -> Sql:
    """Snap a clipped area to 0 or the full box area when within the relative tolerance."""
    return f"""CASE WHEN {area} < {double(AREA_REL_TOLERANCE)} * {box.area} THEN 0D
                    WHEN {area} > {double(1 - AREA_REL_TOLERANCE)} * {box.area} THEN {box.area}
                    ELSE {area} END"""


def mean_clamped(p: Sql, q: Sql, upper: Sql) -> Sql:
    """Compute the mean of a linear function from ``p`` to ``q``, clamped to ``[0, upper]``."""
    low = f"greatest(least({p}, {q}), 0D)"
    high = f"least(greatest({p}, {q}), {upper})"
    return f"""CASE
        WHEN {p} <= 0 AND {q} <= 0 THEN 0D
        WHEN least({p}, {q}) >= {upper} THEN {upper}
        WHEN {p} >= 0 AND {q} >= 0 AND greatest({p}, {q}) <= {upper} THEN ({p} + {q}) / 2
        ELSE (({high} - {low}) * ({high} + {low}) / 2 + (greatest({p}, {q}) - {high}) * {upper})
             / abs({p} - {q}) END"""


def area_in_box(edges: Sql, box: Box) -> Sql:
    """Compute an outline's area clipped to a box. Edges above or below the box take a fast path."""
    box_height = f"({box.ymax} - {box.ymin})"
    left = f"greatest(e.start, {box.xmin})"
    right = f"least(e.stop, {box.xmax})"
    end_heights = f"named_struct('p', {edge_height_at('e', left, box.ymin)}, 'q', {edge_height_at('e', right, box.ymin)})"
    clamped_mean = let(
        "ends", end_heights, mean_clamped("ends.p", "ends.q", box_height)
    )
    mean_height = (
        f"if(e.y0 > {box.ymax} AND e.y1 > {box.ymax}, {box_height}, {clamped_mean})"
    )
    should_skip = (
        f"e.side = 0 OR e.y0 < {box.ymin} AND e.y1 < {box.ymin} OR {left} >= {right}"
    )
    return f"""aggregate({edges}, 0D,
        (area, e) -> if({should_skip}, area, area + e.side * ({right} - {left}) * {mean_height}),
        area -> {snap_area_to_box("area", box)})"""


def edge_intersects_box(edge: Sql, box: Box) -> Sql:
    """Check whether an edge intersects a box.

    It does if their bounding boxes intersect and the corners are not all on one side of the edge.
    The test uses no division or tolerance, so it detects contact at a single corner.
    """
    y_terms = ", ".join(
        f"({edge}.x1 - {edge}.x0) * ({y} - {edge}.y0)" for y in (box.ymin, box.ymax)
    )
    x_terms = ", ".join(
        f"({edge}.y1 - {edge}.y0) * ({x} - {edge}.x0)" for x in (box.xmin, box.xmax)
    )
    return f"""(greatest({edge}.y0, {edge}.y1) >= {box.ymin} AND least({edge}.y0, {edge}.y1) <= {box.ymax}
        AND {edge}.stop >= {box.xmin} AND {edge}.start <= {box.xmax}
        AND greatest({y_terms}) >= least({x_terms}) AND least({y_terms}) <= greatest({x_terms}))"""


def clipped_edge_y_values(edge: Sql, left: Sql, right: Sql) -> Sql:
    """Return an array of both endpoint y values of an edge clipped to an x range."""
    y_values = edge_height_at(edge, f"greatest({edge}.start, {left})"), edge_height_at(
        edge, f"least({edge}.stop, {right})"
    )
    return f"""if({edge}.start >= {left} AND {edge}.stop <= {right},
                  array({edge}.y0, {edge}.y1), array({", ".join(y_values)}))"""


def length_in_box(edge: Sql, box: Box) -> Sql:
    """Compute the length of an unclipped edge within a box it intersects, boundary included."""
    t_enter_x, t_exit_x = _clip_interval(f"{edge}.x0", f"{edge}.x1", box.xmin, box.xmax)
    t_enter_y, t_exit_y = _clip_interval(f"{edge}.y0", f"{edge}.y1", box.ymin, box.ymax)
    fraction = f"greatest(least({t_exit_x}, {t_exit_y}, 1D) - greatest({t_enter_x}, {t_enter_y}, 0D), 0D)"
    length = norm(f"{edge}.x1 - {edge}.x0", f"{edge}.y1 - {edge}.y0")
    return f"{fraction} * {length}"


def _clip_interval(start: Sql, end: Sql, low: Sql, high: Sql) -> tuple[Sql, Sql]:
    """Return the line parameters where a coordinate enters and exits a range; null if constant."""
    t_values = ", ".join(
        f"try_divide({bound} - {start}, {end} - {start})" for bound in (low, high)
    )
    return f"least({t_values})", f"greatest({t_values})"


def distance_to_point(edge: Sql, x: Sql, y: Sql) -> Sql:
    """Compute the shortest distance between an unclipped edge and a point."""
    dx = f"({edge}.x1 - {edge}.x0)"
    dy = f"({edge}.y1 - {edge}.y0)"
    px = f"({x} - {edge}.x0)"
    py = f"({y} - {edge}.y0)"
    projection = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    t = f"least(greatest({projection}, 0D), 1D)"
    return norm(f"{px} - {t} * {dx}", f"{py} - {t} * {dy}")


def distance_to_box(edge: Sql, box: Box) -> Sql:
    """Compute the shortest distance between an unclipped edge and a box, 0 if they intersect."""
    start_distance, end_distance = (
        box.distance(Box.at(f"{edge}.x{i}", f"{edge}.y{i}")) for i in (0, 1)
    )
    corners = ", ".join(
        vertex(x, y) for x in (box.xmin, box.xmax) for y in (box.ymin, box.ymax)
    )
    corner_distances = (
        f"transform(array({corners}), c -> {distance_to_point(edge, 'c.x', 'c.y')})"
    )
    return f"""CASE WHEN {edge}.x0 = {edge}.x1 AND {edge}.y0 = {edge}.y1 THEN {start_distance}
                    WHEN {edge_intersects_box(edge, box)} THEN 0D
                    ELSE least({start_distance}, {end_distance}, array_min({corner_distances})) END"""


def orientation(edge: Sql, x: Sql, y: Sql) -> Sql:
    """Return 1 if a point is left of the line through an edge, -1 if right, 0 if collinear."""
    return f"signum(({edge}.x1 - {edge}.x0) * ({y} - {edge}.y0) - ({edge}.y1 - {edge}.y0) * ({x} - {edge}.x0))"


def straddle(edge: Sql, other: Sql) -> Sql:
    """Return -1 if ``other`` has an endpoint on each side of ``edge``, 0 if one is collinear, else 1."""
    return f"({orientation(edge, f'{other}.x0', f'{other}.y0')} * {orientation(edge, f'{other}.x1', f'{other}.y1')})"


def edge_box(edge: Sql) -> Box:
    """Return the bounding box of an unclipped edge."""
    xs = f"{edge}.x0, {edge}.x1"
    ys = f"{edge}.y0, {edge}.y1"
    return Box(f"least({xs})", f"least({ys})", f"greatest({xs})", f"greatest({ys})")


def edges_intersect(edge: Sql, other: Sql) -> Sql:
    """Check whether two unclipped edges intersect or touch."""
    boxes_intersect = edge_box(edge).meets(edge_box(other))
    return f"({boxes_intersect} AND {straddle(edge, other)} <= 0 AND {straddle(other, edge)} <= 0)"


def winding_number_term(edge: Sql, x: Sql, y: Sql) -> Sql:
    """Return an edge's winding number term; an outline sums to 1 for a point inside, 0 outside."""
    is_above = f"{edge}.start <= {x} AND {x} < {edge}.stop AND {edge_height_at(edge, x, y)} > 0"
    return f"if({is_above}, {edge}.side, 0D)"


def mean_clamped_min(
    first: tuple[Sql, Sql], second: tuple[Sql, Sql], upper: Sql
) -> Sql:
    """Return :func:`mean_clamped` of the lower of two non-crossing lines, given as end values."""
    return f"least({mean_clamped(*first, upper)}, {mean_clamped(*second, upper)})"
