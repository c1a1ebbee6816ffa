"""Overlay the input layers with grids and other geometries, and compute coverage metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hectagrid.functions.common import named
from hectagrid.operators import coverage, dissolve, intersections, overlay
from hectagrid.operators.grid import POSITION_COLUMNS
from hectagrid.operators.joins import broadcast_if_small
from hectagrid.operators.layers import classify_layers
from hectagrid.operators.shapes import (
    FEATURE_KEY,
    build_outlines,
    select_usable_features,
)
from hectagrid.plans import layers, publishing
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study

OVERLAY_COLUMNS = (
    "origin_layer",
    "origin_featureid",
    "square_id",
    "area_overlap",
    "item_percentage_overlap",
    "item_percentage_population",
)
COARSE_SQUARE_M = 250.0
DISTRICTS_LAYER = "districts"


def overlay_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one piece per feature-cell intersection, with its area and cell and layer shares."""
    pieces = layers.overlay_layers(Study(spark, data_dir), Workspace(spark, output_dir))
    return pieces.select(*OVERLAY_COLUMNS)


def overlay_regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip all layers to an unbounded 250 m grid, which requires no grid table."""
    study = Study(spark, data_dir)
    lattice = replace(study.lattice, size=COARSE_SQUARE_M)
    outlines = build_outlines(
        select_usable_features(study.features, lattice.srid, *FEATURE_KEY)
    )
    layer_kinds = broadcast_if_small(classify_layers(study.features, lattice.srid))
    pieces = overlay.clip_to_lattice(outlines, lattice).join(layer_kinds, "layer_name")
    return overlay.with_overlap(pieces).select(
        *FEATURE_KEY, *POSITION_COLUMNS, "area_overlap", "item_percentage_overlap"
    )


def overlay_irregular_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature count and area of each non-district layer per district."""
    study = Study(spark, data_dir)
    other_features = study.features.filter(col("layer_name") != DISTRICTS_LAYER)
    district_totals = intersections.overlay_units(
        other_features, study.features_of([DISTRICTS_LAYER]), study.lattice
    )
    return district_totals.withColumnRenamed("unit_fid", "district_fid")


def cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered piece with its layer's total coverage of the square."""
    study = Study(spark, data_dir)
    layer_totals = study.pieces.groupBy("origin_layer").agg(
        *named(share_base="sum(area_overlap)")
    )
    pieces = study.pieces.join(broadcast_if_small(layer_totals), "origin_layer")
    return overlay.with_cell_totals(pieces, study.lattice.square_area).select(
        "id",
        *overlay.LAYER_SQUARE_KEY,
        "pieces",
        "complete_overlap_square",
        "complete_percentage_overlap_square",
        "complete_percentage_population",
    )


def off_grid_area_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each polygon's on-grid area to detect area lost in gaps or outside the grid."""
    study = Study(spark, data_dir)
    return coverage.compute_area_on_grid(study.features, study.grid)


def dissolved_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's dissolved area per cell alongside the sum that double-counts overlaps."""
    study = Study(spark, data_dir)
    return dissolve.dissolved_cover(study.features, study.grid)


def approx_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each layer's polygon area per cell as a quick preview before a full overlay."""
    study = Study(spark, data_dir)
    cell_coverage = coverage.polygon_cover(study.features, study.grid)
    return cell_coverage.withColumnRenamed("area", "area_estimate")


def line_length_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line length in metres per layer and cell; overlays give lines only a nominal 1 m²."""
    study = Study(spark, data_dir)
    return coverage.line_lengths(study.features, study.grid)


def apportion_amounts_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion feature amounts, such as resident counts, to cells by area."""
    study = Study(spark, data_dir)
    return coverage.apportion_amounts(study.features, study.grid)


def regrid_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regrid the delivered layers to 250 m by area weighting, as their geometry is unavailable."""
    study = Study(spark, data_dir)
    target = replace(study.lattice, size=COARSE_SQUARE_M)
    return publishing.regrid_pieces(study, Workspace(spark, output_dir), target)
