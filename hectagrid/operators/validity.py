"""Validate geometries against the OGC Simple Features rules and detect duplicate geometries."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from hectagrid.execution import materialize
from hectagrid.functions.common import Sql, let, named, evaluate_once
from hectagrid.functions.edges import (
    make_edge,
    edge_box,
    edges_intersect,
    clipped_edge_y_values,
    ring_edges,
    signed_ring_area,
    straddle,
    orientation,
)
from hectagrid.functions.geometry import (
    LINE,
    POLYGON,
    Box,
    bounds,
    dimension,
    transform_segments,
    is_usable,
    rings,
    vertex,
    vertices,
    drop_consecutive_duplicates,
)
from hectagrid.functions.sweep import repaired_outline
from hectagrid.operators.joins import lookup_join
from hectagrid.operators.shapes import (
    FEATURE_KEY,
    simple_ring_orientation,
    select_usable_features,
)

_KEY = list(FEATURE_KEY)


class InvalidityReason(Enum):
    """Reasons a geometry can be invalid. If several apply, the first one declared is reported."""

    NO_LENGTH = "line has no length"
    FEW_VERTICES = "ring has fewer than three different vertices"
    SELF_CONTACT = "ring crosses or touches itself"
    RINGS_CROSS = "rings cross"
    SHARED_SIDE = "rings share a side"
    OVERLAP = "components overlap"
    STRAY_HOLE = "hole lies outside its shell or inside another hole"
    SPLIT_INTERIOR = "holes cut the interior apart"

    @property
    def rank(self) -> int:
        """Reporting priority; lower values take precedence."""
        return list(InvalidityReason).index(self)


def validate_geometries(features: DataFrame, srid: int) -> DataFrame:
    """Return ``is_valid`` for each usable feature, with a ``reason`` for invalid ones.

    Points, lines and simple rings are validated row by row. Only the remaining polygons need
    their edges shuffled and compared.
    """
    deduplicated = f"""transform(geom.components,
        component -> transform(component, ring -> {drop_consecutive_duplicates("ring")}))"""
    needs_check = f"dimension = {LINE} OR dimension = {POLYGON} AND {simple_ring_orientation()} = 0"
    min_ring_size = "array_min(transform(flatten(components), ring -> size(ring)))"
    vertex_count_error = f"""CASE
        WHEN dimension = {LINE} AND {min_ring_size} < 2 THEN {InvalidityReason.NO_LENGTH.rank}
        WHEN dimension = {POLYGON} AND {min_ring_size} < 4 THEN {InvalidityReason.FEW_VERTICES.rank} END"""
    geometries = materialize(
        select_usable_features(features, srid, *_KEY, f"{dimension()} AS dimension")
        .selectExpr(
            *_KEY,
            "dimension",
            evaluate_once(components=f"if({needs_check}, {deduplicated}, NULL)"),
        )
        .selectExpr("*", f"{vertex_count_error} AS fault")
        .selectExpr(
            *_KEY,
            "fault",
            f"if(dimension = {POLYGON} AND fault IS NULL, components, NULL) AS components",
        )
    )
    polygons_to_check = geometries.filter("components IS NOT NULL")
    intersections = materialize(_find_self_intersections(polygons_to_check))
    reasons = lit([reason.value for reason in InvalidityReason])
    min_error_rank = F.min("fault")
    return (
        geometries.select(*_KEY, "fault")
        .unionByName(intersections.select(*_KEY, "fault"))
        .unionByName(_find_nesting_errors(polygons_to_check))
        .unionByName(_find_disconnected_interiors(intersections))
        .groupBy(_KEY)
        .agg(
            min_error_rank.isNull().alias("is_valid"),
            get(reasons, min_error_rank).alias("reason"),
        )
    )


def _assign_edges_to_tiles(polygons: DataFrame) -> DataFrame:
    """Return each edge ``e`` and its position (``place``), once per tile it passes through.

    The tile size is the polygon's average edge length, which keeps the number of edges per tile
    small regardless of the vertex count.
    """
    edge_lengths = transform_segments("ring", "abs(a.x - b.x) + abs(a.y - b.y)")
    all_lengths = f"flatten(transform(flatten(components), ring -> {edge_lengths}))"
    tile_size = let(
        "spans",
        all_lengths,
        "aggregate(spans, 0D, (sum, span) -> sum + span) / size(spans)",
    )
    y_values = clipped_edge_y_values(
        "e", "(tile_x - 1e-3) * tile", "(tile_x + 1 + 1e-3) * tile"
    )
    tile_y_range = "floor(array_min(heights) / tile - 1e-3), floor(array_max(heights) / tile + 1e-3)"
    return (
        polygons.selectExpr(*_KEY, "components", evaluate_once(tile=tile_size))
        .selectExpr(
            *_KEY, "tile", "posexplode(components) AS (component_no, component)"
        )
        .selectExpr("*", "posexplode(component) AS (ring_no, ring)")
        .selectExpr("*", "size(ring) - 1 AS edge_count")
        .selectExpr(
            "*",
            f"posexplode({transform_segments('ring', make_edge('a', 'b'))}) AS (edge_no, e)",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(e.start / tile), floor(e.stop / tile))) AS tile_x",
        )
        .selectExpr("*", f"{y_values} AS heights")
        .selectExpr(
            *_KEY,
            "tile_x",
            f"explode(sequence({tile_y_range})) AS tile_y",
            "e",
            "struct(component_no, ring_no, edge_no, edge_count) AS place",
        )
    )


def _find_self_intersections(polygons: DataFrame) -> DataFrame:
    """Find each polygon's intersecting edges, with a ``fault`` or the ``point`` where rings touch."""
    tiled_edges = _assign_edges_to_tiles(polygons)
    other_edges = tiled_edges.withColumnsRenamed({"e": "f", "place": "other"}).hint(
        "merge"
    )
    same_ring = (
        "place.component_no = other.component_no AND place.ring_no = other.ring_no"
    )
    is_adjacent = (
        f"{same_ring} AND other.edge_no - place.edge_no IN (1, place.edge_count - 1)"
    )
    endpoints = [(a, b, end) for a, b in ("ef", "fe") for end in (0, 1)]
    shared_endpoints = ", ".join(_endpoint_on_edge(*endpoint) for endpoint in endpoints)
    error_rank = f"""CASE WHEN {same_ring} THEN {InvalidityReason.SELF_CONTACT.rank}
        WHEN {straddle("e", "f")} < 0 AND {straddle("f", "e")} < 0 THEN {InvalidityReason.RINGS_CROSS.rank}
        WHEN size(points) > 1 THEN {InvalidityReason.SHARED_SIDE.rank} END"""
    return (
        tiled_edges.join(other_edges, [*_KEY, "tile_x", "tile_y"])
        .filter(f"place < other AND {edges_intersect('e', 'f')}")
        .selectExpr(
            "*",
            evaluate_once(
                points=f"array_distinct(array_compact(array({shared_endpoints})))"
            ),
        )
        .filter(f"NOT ({is_adjacent} AND size(points) = 1)")
        .selectExpr(
            *_KEY, "place", "other", "get(points, 0) AS point", f"{error_rank} AS fault"
        )
    )


def _endpoint_on_edge(e: Sql, f: Sql, endpoint: int) -> Sql:
    """Return SQL for an endpoint of edge ``e`` if it lies on edge ``f``, otherwise null."""
    x, y = f"{e}.x{endpoint}", f"{e}.y{endpoint}"
    return f"if({orientation(f, x, y)} = 0 AND {edge_box(f).meets(Box.at(x, y))}, {vertex(x, y)}, NULL)"


def _find_nesting_errors(polygons: DataFrame) -> DataFrame:
    """Flag polygons whose repaired interior is not on the expected side of each shell or hole."""
    direction = f"if(i = 0, 1, -1) * signum({signed_ring_area('ring')})"
    original_edges = f"""flatten(transform(components, component -> flatten(transform(component,
        (ring, i) -> {let("direction", direction, ring_edges("ring", "direction"))}))))"""
    has_interior_edge = "exists(repaired, e -> e.side = 0 AND e.start < e.stop)"
    return polygons.withColumn("repaired", repaired_outline("components")).selectExpr(
        *_KEY,
        f"""CASE WHEN {has_interior_edge} THEN {InvalidityReason.OVERLAP.rank}
                     WHEN repaired != {original_edges} THEN {InvalidityReason.STRAY_HOLE.rank} END AS fault""",
    )


def _find_disconnected_interiors(intersections: DataFrame) -> DataFrame:
    """Flag polygons in which the touching rings of a component form a cycle.

    Each component comes from a single row, so its touch points are collected and its rings grouped
    with union-find. A touch between two rings of the same group forms a cycle, marked by a null.
    """
    touches = (
        intersections.filter(
            "fault IS NULL AND place.component_no = other.component_no"
        )
        .selectExpr("*", "explode(array(place.ring_no, other.ring_no)) AS ring_no")
        .groupBy(*_KEY, "place.component_no", "point")
        .agg(*named(touch="collect_set(ring_no)"))
        .groupBy(*_KEY, "component_no")
        .agg(*named(touches="collect_list(touch)"))
    )
    merged_groups = """if(size(array_distinct(met)) < size(met), NULL,
                   transform(groups, g -> if(array_contains(met, g), array_min(met), g)))"""
    ring_groups = f"""aggregate(touches, sequence(0, array_max(flatten(touches))),
        (groups, touch) -> {let("met", "transform(touch, ring -> groups[ring])", merged_groups)})"""
    return touches.selectExpr(
        *_KEY,
        f"if({ring_groups} IS NULL, {InvalidityReason.SPLIT_INTERIOR.rank}, NULL) AS fault",
    )


def find_duplicate_geometries(features: DataFrame, srid: int) -> DataFrame:
    """Return features with the same set of edges as a lower-fid feature in the same layer.

    Duplicates have identical bounding boxes, so edges are shuffled only for features that share
    their bounding box with another feature.
    """
    bbox = ", ".join(bounds("points"))
    geometries = (
        features.filter(is_usable(srid))
        .selectExpr(*_KEY, "geom", evaluate_once(points=vertices()))
        .selectExpr(*_KEY, "geom", f"xxhash64(layer_name, {bbox}) AS footprint")
    )
    duplicate_hashes = (
        geometries.groupBy("footprint").count().filter("count > 1").select("footprint")
    )
    segments = f"array_compact({transform_segments('ring', 'if(a = b, NULL, sort_array(array(a, b)))')})"
    ring_segments = let(
        "sides", segments, "if(size(sides) = 0, array(array(ring[0])), sides)"
    )
    all_segments = f"sort_array(flatten(transform({rings()}, ring -> {ring_segments})))"
    candidates = materialize(
        lookup_join(geometries, duplicate_hashes, "footprint", "left_semi").selectExpr(
            *_KEY,
            f"{dimension()} AS dimension",
            f"{let('sides', all_segments, drop_consecutive_duplicates('sides'))} AS sides",
        )
    )
    dedup_key = ["layer_name", "dimension", "sides"]
    groups = candidates.groupBy(dedup_key).agg(
        *named(keep_fid="min(fid)", copies="count(*)")
    )
    return (
        lookup_join(candidates, groups.filter("copies > 1"), dedup_key, "inner")
        .filter("fid > keep_fid")
        .select(*_KEY, "keep_fid", "copies")
    )
