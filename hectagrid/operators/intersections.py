"""Spatially join arbitrary shapes and compute their intersection areas."""

from pyspark.sql import DataFrame

from hectagrid.functions.common import Sql, to_column_exprs, double, named, percent
from hectagrid.functions.edges import (
    winding_number_term,
    edges_intersect,
    edge_height_at,
    mean_clamped_min,
    snap_area_to_zero,
)
from hectagrid.functions.geometry import is_polygon
from hectagrid.lattice import Lattice
from hectagrid.operators.grid import BLOCK_ROWS, block_bottom
from hectagrid.operators.joins import broadcast_if_small
from hectagrid.operators.layers import classify_layers
from hectagrid.operators.shapes import (
    FEATURE_KEY,
    MIN_AREA,
    STRIP_COLUMNS,
    build_outlines,
    split_into_strips,
    select_usable_features,
    with_area,
)

# Buckets are subdivided until the shape with fewer edges in the bucket has about this many per part.
_EDGES_PER_PART = 4


def find_intersecting_pairs(
    first: DataFrame, second: DataFrame, lattice: Lattice
) -> DataFrame:
    """Return one row per pair of intersecting or touching shapes, with their ``shared_area``.

    Both inputs must be strips. Their other columns are passed through, and must uniquely identify
    the shapes and have distinct names. Two shapes intersect if any of their edges do or if one
    contains a vertex of the other. Both that test and the area are aggregates over nearby edge
    pairs, so a pair of very large shapes is processed in parallel across buckets.
    """
    passthrough_columns = [
        name for name in first.columns + second.columns if name not in STRIP_COLUMNS
    ]
    endpoint_heights = [
        f"if(e.side * f.side != 0 AND west < east, {edge_height_at(edge, x, 'bottom')}, 0D) AS {edge}_{x}"
        for edge in "ef"
        for x in ("west", "east")
    ]
    height_diffs = "(e_west - f_west)", "(e_east - f_east)"
    crossing_fraction = "if({0} * {1} < 0, {0} / ({0} - {1}), 1D) AS crossing".format(
        *height_diffs
    )
    crossing_heights = [
        f"{e}_west * (1 - crossing) + {e}_east * crossing AS {e}_cross" for e in "ef"
    ]
    west_mean_height, east_mean_height = (
        mean_clamped_min(
            (f"e_{a}", f"e_{b}"),
            (f"f_{a}", f"f_{b}"),
            double(BLOCK_ROWS * lattice.size),
        )
        for a, b in (("west", "cross"), ("cross", "east"))
    )
    # The intersection area is the sum of the area below both edges of each pair, signed by their sides.
    area_below_both = f"(east - west) * (crossing * {west_mean_height} + (1 - crossing) * {east_mean_height})"
    in_block = "greatest(least(e.y0, e.y1), least(f.y0, f.y1)) <= top"
    return (
        join_edge_pairs(first, second, lattice)
        .selectExpr("*", *endpoint_heights)
        .selectExpr("*", crossing_fraction)
        .selectExpr("*", *crossing_heights)
        .groupBy(passthrough_columns)
        .agg(
            *named(
                shared_area=f"sum(e.side * f.side * {area_below_both})",
                edges_meet=f"bool_or({in_block} AND {edges_intersect('e', 'f')})",
                covered_vertices=f"sum({_start_vertex_containment_term('e', 'f')} + {_start_vertex_containment_term('f', 'e')})",
            )
        )
        .filter("edges_meet OR covered_vertices > 0")
        .selectExpr(
            *passthrough_columns, f"{snap_area_to_zero('shared_area')} AS shared_area"
        )
    )


def join_edge_pairs(first: DataFrame, second: DataFrame, lattice: Lattice) -> DataFrame:
    """Join strips by bucket and pair up edges ``e`` and ``f`` whose x ranges overlap.

    The overlap spans x = ``west`` to ``east`` and the bucket spans y = ``bottom`` to ``top``.
    Edges below the bucket are excluded.
    """
    # Force a sort-merge join: the optimizer greatly underestimates strip size and might broadcast.
    second_renamed = (
        second.drop("strip_xmin", "strip_xmax")
        .withColumnsRenamed(
            {name: f"other_{name}" for name in ("edges", "low", "high")}
        )
        .hint("merge")
    )
    strip_pairs = first.join(second_renamed, ["strip", "block"]).filter(
        "other_high >= low AND other_low <= high"
    )
    num_parts = f"least(size(edges), size(other_edges)) / {_EDGES_PER_PART}"
    return (
        _subdivide_strip_pairs(
            _subdivide_strip_pairs(strip_pairs, f"sqrt({num_parts})"), num_parts
        )
        .selectExpr(
            "*",
            f"{block_bottom('block', lattice)} AS bottom",
            f"{block_bottom('block + 1', lattice)} AS top",
            "explode_outer(edges) AS e",
        )
        .selectExpr("*", "explode_outer(other_edges) AS f")
        .filter("greatest(e.y0, e.y1) >= bottom AND greatest(f.y0, f.y1) >= bottom")
        .filter("e.start <= f.stop AND f.start <= e.stop")
        .selectExpr(
            "*",
            "greatest(e.start, f.start, strip_xmin) AS west",
            "least(e.stop, f.stop, strip_xmax) AS east",
        )
    )


def _subdivide_strip_pairs(strip_pairs: DataFrame, num_parts: Sql) -> DataFrame:
    """Split each strip pair into about ``num_parts`` over the x range where both have edges."""
    west = "greatest(array_min(edges.start), array_min(other_edges.start), strip_xmin)"
    east = "least(array_max(edges.stop), array_max(other_edges.stop), strip_xmax)"

    def filter_edges_to_strip(edges: str) -> Sql:
        filtered = (
            f"filter({edges}, e -> e.start <= strip_xmax AND e.stop >= strip_xmin)"
        )
        return f"if(parts = 1, {edges}, {filtered}) AS {edges}"

    return (
        strip_pairs.selectExpr("*", f"{west} AS west", f"{east} - {west} AS width")
        .selectExpr("*", f"if(width > 0, greatest(int({num_parts}), 1), 1) AS parts")
        .selectExpr("*", "explode(sequence(1, parts)) AS part")
        .selectExpr(
            "* EXCEPT (strip_xmin, strip_xmax, west, width, part)",
            "if(part = 1, strip_xmin, west + width * (part - 1) / parts) AS strip_xmin",
            "if(part = parts, strip_xmax, west + width * part / parts) AS strip_xmax",
        )
        .selectExpr(
            "* EXCEPT (edges, other_edges, parts)",
            filter_edges_to_strip("edges"),
            filter_edges_to_strip("other_edges"),
        )
    )


def _start_vertex_containment_term(e: str, f: str) -> Sql:
    """Return the winding number term of edge ``f`` for the start vertex of edge ``e``.

    The term is 0 unless the vertex lies in the current x range and bucket.
    """
    in_bounds = f"""{e}.x0 BETWEEN greatest({e}.start, strip_xmin) AND {e}.stop AND {e}.x0 < strip_xmax
        AND {e}.y0 >= bottom AND {e}.y0 < top"""
    return f"if({in_bounds}, {winding_number_term(f, f'{e}.x0', f'{e}.y0')}, 0D)"


def overlay_units(features: DataFrame, units: DataFrame, lattice: Lattice) -> DataFrame:
    """Aggregate layers over polygon units such as districts, in the same way as over grid cells.

    Returns, per ``unit_fid`` and layer, the number of intersecting ``features``, their
    ``area_overlap`` (1 each in a layer without polygons) and its percentage of the unit's area.
    """
    unit_shapes = select_usable_features(
        units.filter(is_polygon()), lattice.srid, "fid AS unit_fid"
    )
    pairs = find_intersecting_pairs(
        split_into_strips(
            build_outlines(
                select_usable_features(features, lattice.srid, *FEATURE_KEY)
            ),
            lattice,
        ),
        split_into_strips(with_area(build_outlines(unit_shapes), "unit_area"), lattice),
        lattice,
    )
    return (
        pairs.groupBy("unit_fid", "unit_area", "layer_name")
        .agg(*named(features="count(*)", shared_area="sum(shared_area)"))
        .join(broadcast_if_small(classify_layers(features, lattice.srid)), "layer_name")
        .withColumns(
            to_column_exprs(area_overlap="if(has_polygons, shared_area, features)")
        )
        .selectExpr(
            "unit_fid",
            "layer_name",
            "features",
            "area_overlap",
            f"{percent('area_overlap', 'unit_area')} AS percentage_overlap",
        )
    )


def compute_zone_scores(
    features: DataFrame, zones: DataFrame, lattice: Lattice
) -> DataFrame:
    """Score each intersecting pair of feature and polygon zone.

    The zone's score is weighted by the fraction of the feature's area inside the zone. Features
    without area get the full score.
    """
    zone_shapes = select_usable_features(
        zones.filter(is_polygon()), lattice.srid, "fid AS zone_fid", "score"
    )
    pairs = find_intersecting_pairs(
        split_into_strips(
            with_area(
                build_outlines(
                    select_usable_features(features, lattice.srid, *FEATURE_KEY)
                )
            ),
            lattice,
        ),
        split_into_strips(build_outlines(zone_shapes), lattice),
        lattice,
    )
    score = f"if(area < {double(MIN_AREA)}, score, score * shared_area / area)"
    return pairs.selectExpr(
        *FEATURE_KEY, "zone_fid", "shared_area", f"{score} AS zone_score"
    )
