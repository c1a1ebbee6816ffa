"""Compute per-cell layer coverage and aggregate cell values back to features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hectagrid.execution import materialize
from hectagrid.functions.common import Sql, double, named, percent
from hectagrid.functions.edges import (
    AREA_REL_TOLERANCE,
    length_in_box,
    edge_intersects_box,
)
from hectagrid.functions.geometry import BOUNDS, LINE, Box, dimension, is_polygon
from hectagrid.operators.grid import Grid
from hectagrid.operators.joins import lookup_join
from hectagrid.operators.overlay import (
    SLICE_BOX,
    clip_to_grid,
    compute_edge_terms,
    join_strips_to_cells,
)
from hectagrid.operators.ranking import with_count_below
from hectagrid.operators.shapes import (
    FEATURE_KEY,
    MIN_AREA,
    build_outlines,
    select_usable_features,
    with_area,
)

LAYER_CELL_KEY = ("layer_name", "square_id")
RANK_DECIMALS = 2


def build_polygon_outlines(features: DataFrame, srid: int) -> DataFrame:
    """Build the outlines of the usable polygons, keyed by layer and fid."""
    return build_outlines(
        select_usable_features(features.filter(is_polygon()), srid, *FEATURE_KEY)
    )


def compute_layer_coverage(
    features: DataFrame, grid: Grid, sign: Sql = "1"
) -> DataFrame:
    """Count intersecting ``features`` and sum their clipped ``area`` per layer and cell.

    Rows whose ``sign`` is -1 are subtracted, which retracts a previous geometry.
    """
    shapes = select_usable_features(
        features, grid.lattice.srid, *FEATURE_KEY, f"{sign} AS sign"
    )
    return (
        clip_to_grid(build_outlines(shapes), grid)
        .groupBy(*LAYER_CELL_KEY)
        .agg(*named(features="sum(sign)", area="sum(sign * shared_area)"))
    )


def polygon_cover(features: DataFrame, grid: Grid) -> DataFrame:
    """Sum polygon ``area`` per layer and cell, omitting cells with no coverage.

    This is cheaper than a full overlay: it skips points, lines, boundary contact tests and layer
    totals. Edges are aggregated directly by layer and cell in one shuffle, without building
    clipped pieces.
    """
    candidates = join_strips_to_cells(
        build_polygon_outlines(features, grid.lattice.srid), grid
    )
    return (
        compute_edge_terms(
            candidates, SLICE_BOX, "e.side != 0 AND greatest(e.y0, e.y1) > slice_ymin"
        )
        .groupBy(*LAYER_CELL_KEY)
        .agg(*named(area="sum(area_term)", scale=f"sum({SLICE_BOX.area})"))
        .filter(f"area > {double(AREA_REL_TOLERANCE)} * scale")
        .drop("scale")
    )


def line_lengths(features: DataFrame, grid: Grid) -> DataFrame:
    """Count intersecting ``lines`` and sum their clipped ``length_m`` per layer and cell.

    Segments on the cell boundary are included.
    """
    lines = select_usable_features(
        features.filter(f"{dimension()} = {LINE}"), grid.lattice.srid, *FEATURE_KEY
    )
    # An edge on the boundary between two slices of a cell counts only in the right or upper one.
    on_inner_boundary = """e.start = slice_xmax AND slice_xmax < xmax
        OR least(e.y0, e.y1) = slice_ymax AND slice_ymax < ymax"""
    return (
        join_strips_to_cells(build_outlines(lines), grid)
        .selectExpr("*", "explode(edges) AS e")
        .filter(edge_intersects_box("e", SLICE_BOX))
        .groupBy(*LAYER_CELL_KEY, "fid")
        .agg(
            *named(
                length_m=f"sum(if({on_inner_boundary}, 0D, {length_in_box('e', SLICE_BOX)}))"
            )
        )
        .groupBy(*LAYER_CELL_KEY)
        .agg(*named(lines="count(*)", length_m="sum(length_m)"))
    )


def apportion_amounts(features: DataFrame, grid: Grid) -> DataFrame:
    """Apportion each feature's ``amount`` to the cells it intersects and sum per layer and cell.

    Features with area are weighted by intersection area, and any share outside the grid is
    dropped. All other features are split equally among their cells.
    """
    with_amount = features.filter("amount IS NOT NULL")
    usable_features = select_usable_features(
        with_amount, grid.lattice.srid, *FEATURE_KEY, "amount"
    )
    has_area = f"area >= {double(MIN_AREA)}"
    pieces = materialize(
        clip_to_grid(with_area(build_outlines(usable_features)), grid).drop(*BOUNDS)
    )
    cell_counts = (
        pieces.filter(f"NOT {has_area}")
        .groupBy(*FEATURE_KEY)
        .agg(*named(cells="count(*)"))
    )
    weight = f"if({has_area}, shared_area / area, 1 / cells)"
    return (
        lookup_join(pieces, cell_counts, FEATURE_KEY)
        .selectExpr(*LAYER_CELL_KEY, f"amount * {weight} AS part")
        .groupBy(*LAYER_CELL_KEY)
        .agg(*named(features="count(*)", amount="sum(part)"))
    )


def compute_area_on_grid(features: DataFrame, grid: Grid) -> DataFrame:
    """Compute each usable polygon's total area, intersecting cell count and area on the grid."""
    polygons = build_polygon_outlines(features, grid.lattice.srid)
    clipped_totals = (
        clip_to_grid(polygons, grid)
        .groupBy(*FEATURE_KEY)
        .agg(*named(cells="count(*)", area_on_grid="sum(shared_area)"))
    )
    percent_on_grid = (
        f"if(area < {double(MIN_AREA)}, NULL, {percent('area_on_grid', 'area')})"
    )
    return (
        with_area(polygons)
        .drop("edges")
        .join(clipped_totals, list(FEATURE_KEY), "left")
        .fillna({"cells": 0, "area_on_grid": 0.0})
        .withColumn("percent_on_grid", expr(percent_on_grid))
    )


def compute_zonal_statistics(
    zones: DataFrame, category_sums: DataFrame, grid: Grid
) -> DataFrame:
    """Compute the min, max and area-weighted mean of cell scores per polygon and category."""
    pieces = clip_to_grid(
        build_polygon_outlines(zones, grid.lattice.srid), grid, contact=False
    ).filter(f"shared_area > {double(MIN_AREA)}")
    scores = category_sums.select("square_id", "category_name", "category_score")
    return (
        lookup_join(pieces, scores, "square_id", "inner")
        .groupBy(*FEATURE_KEY, "category_name")
        .agg(
            *named(
                cells="count(*)",
                shared_area="sum(shared_area)",
                mean_score="sum(category_score * shared_area) / sum(shared_area)",
                min_score="min(category_score)",
                max_score="max(category_score)",
            )
        )
    )


def rank_polygons(
    features: DataFrame, total_scores: DataFrame, grid: Grid
) -> DataFrame:
    """Return each usable polygon's ``area``, ``score`` and rank by descending score.

    The score is the sum of cell scores, each weighted by the fraction of the cell that the polygon
    covers. Ties share a rank.
    """
    polygons = build_polygon_outlines(features, grid.lattice.srid)
    polygon_scores = (
        lookup_join(
            clip_to_grid(polygons, grid, contact=False), total_scores, "square_id"
        )
        .groupBy(*FEATURE_KEY)
        .agg(*named(score=f"sum(total_score * shared_area / {Box.named().area})"))
    )
    scored = (
        with_area(polygons)
        .drop("edges")
        .join(polygon_scores, list(FEATURE_KEY), "left")
    )
    ranked = with_count_below(
        materialize(scored.fillna({"score": 0.0})), f"round(-score, {RANK_DECIMALS})"
    )
    return ranked.selectExpr(
        *FEATURE_KEY, "area", "score", "rows_below + 1 AS score_rank"
    )
