"""Compute each layer's dissolved area per cell, counting overlaps once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from hectagrid.execution import materialize
from hectagrid.functions.common import Sql, named, percent
from hectagrid.functions.edges import area_in_box
from hectagrid.functions.geometry import Box
from hectagrid.functions.sweep import united_outline
from hectagrid.operators.coverage import LAYER_CELL_KEY, build_polygon_outlines
from hectagrid.operators.grid import BUCKET_KEY, SLICE_BOX, Grid
from hectagrid.operators.overlay import clip_to_grid, compute_edge_terms
from hectagrid.operators.shapes import split_into_strips

# Approximate number of outlines per union. Cells with up to twice as many take a single step.
FAN_IN = 8

# The grouping keys include the join keys, so the union reuses the join's partitioning.
_LAYER_BUCKET_KEY = ["layer_name", *BUCKET_KEY]
_SLICE_KEY = [*_LAYER_BUCKET_KEY, "square_id", *SLICE_BOX]


def dissolved_cover(features: DataFrame, grid: Grid) -> DataFrame:
    """Compute ``polygons``, ``summed_area`` and dissolved ``covered_area`` per layer and cell.

    Most cells need no union, because only one polygon has area in them or one covers them fully.
    """
    polygons = materialize(build_polygon_outlines(features, grid.lattice.srid))
    pieces = clip_to_grid(polygons, grid).withColumn(
        "cell_area", expr(Box.named().area)
    )
    cell_stats = materialize(
        pieces.groupBy(*LAYER_CELL_KEY, "cell_area").agg(
            *named(
                polygons="count(*)",
                rivals="count_if(shared_area > 0)",
                summed_area="sum(shared_area)",
                largest="max(shared_area)",
            )
        )
    )
    needs_union = expr("rivals > 1 AND largest < cell_area")
    cells_to_dissolve = cell_stats.filter(needs_union)
    slices = cells_to_dissolve.select(*LAYER_CELL_KEY, "rivals").join(
        grid.slices(), "square_id"
    )
    clipped_outlines = (
        split_into_strips(polygons, grid.lattice)
        .join(slices.hint("merge"), _LAYER_BUCKET_KEY)
        .filter("slice_ymax >= low AND slice_ymin <= high")
        .filter(f"{area_in_box('edges', SLICE_BOX)} > 0")
        .selectExpr(
            *_SLICE_KEY, "fid", "rivals", f"{_clip_edges('edges', SLICE_BOX)} AS edges"
        )
    )
    max_outlines = cells_to_dissolve.selectExpr("coalesce(max(rivals), 0)").first()[0]
    union_areas = (
        compute_edge_terms(_union_outlines(clipped_outlines, max_outlines), SLICE_BOX)
        .groupBy(*LAYER_CELL_KEY)
        .agg(*named(united="sum(area_term)"))
    )
    covered_area = "least(greatest(united, largest), summed_area, cell_area)"
    dissolved = cells_to_dissolve.join(union_areas, list(LAYER_CELL_KEY), "left")
    return dissolved.unionByName(
        cell_stats.filter(~needs_union), allowMissingColumns=True
    ).selectExpr(
        *LAYER_CELL_KEY,
        "polygons",
        "summed_area",
        f"{covered_area} AS covered_area",
        f"{percent(covered_area, 'cell_area')} AS covered_percent",
    )


def _clip_edges(edges: Sql, box: Box) -> Sql:
    """Clip boundary edges to a box's x range, clamping y for those fully above or below the box."""

    def clamp_y(y: Sql) -> Sql:
        return f"""CASE WHEN least(e.y0, e.y1) >= {box.ymax} THEN {box.ymax}
                        WHEN greatest(e.y0, e.y1) <= {box.ymin} THEN {box.ymin} ELSE {y} END"""

    boundary_edges = f"filter({edges}, e -> e.side != 0 AND e.start < {box.xmax} AND e.stop > {box.xmin})"
    return f"""transform({boundary_edges}, e -> named_struct(
        'x0', e.x0, 'y0', {clamp_y("e.y0")}, 'x1', e.x1, 'y1', {clamp_y("e.y1")},
        'start', greatest(e.start, {box.xmin}), 'stop', least(e.stop, {box.xmax}),
        'side', e.side))"""


def _union_outlines(outlines: DataFrame, max_outlines: int) -> DataFrame:
    """Union the outlines in each slice, using salted tree aggregation for skewed slices."""
    union_expr = united_outline(collect_list("edges")).alias("edges")
    unskewed = (
        outlines.filter(f"rivals <= {2 * FAN_IN}").groupBy(_SLICE_KEY).agg(union_expr)
    )
    if max_outlines <= 2 * FAN_IN:
        return unskewed
    skewed = outlines.filter(f"rivals > {2 * FAN_IN}").selectExpr(
        *_SLICE_KEY, "edges", "pmod(xxhash64(fid), rivals) AS salt"
    )
    while max_outlines > 2 * FAN_IN:
        salted = skewed.withColumn("salt", expr(f"salt div {FAN_IN}"))
        skewed = (
            salted.repartition(*_SLICE_KEY, "salt")
            .groupBy(*_SLICE_KEY, "salt")
            .agg(union_expr)
        )
        max_outlines = -(-max_outlines // FAN_IN)
    return unskewed.unionByName(skewed.groupBy(_SLICE_KEY).agg(union_expr))
