"""Publish results as gridded layers for downstream rules and as files and layers for map clients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from hectagrid.execution import collect_bounded, run_concurrently, materialize
from hectagrid.functions.common import to_column_exprs, is_in, text
from hectagrid.functions.geometry import BOUNDS, Box
from hectagrid.functions.wkt import box_to_wkt
from hectagrid.lattice import Lattice
from hectagrid.model import default_outputs
from hectagrid.operators import neighbourhood
from hectagrid.operators.layers import classify_layers, with_feature_ids
from hectagrid.operators.overlay import (
    cut_features,
    aggregate_layer_cells,
    with_overlap,
)
from hectagrid.operators.region_borders import build_region_polygons
from hectagrid.sources.delimited import read_delimited, write_delimited
from hectagrid.sources.journal import UNEDITED
from hectagrid.sources.workspace import GRIDDED, Workspace
from hectagrid.study import Study

EXPORT_PATH = "export/cells"
EXPORT_SCHEMA = "square_id string, total_score double, srid int, wkt string"
PYRAMID_TABLE = "pyramid"
REGIONS_TABLE = "regions"
UNMATCHED_SQUARES_REPORT = "reports/squares_without_cell"
UNMATCHED_PIECES_REPORT = "reports/pieces_without_cell"


def _with_piece_ids(
    workspace: Workspace, rows: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Assign negative IDs to the pieces of ``layers``, below the IDs of all other stored layers.

    The rows are materialized first so that task retries produce the same IDs.
    """
    entries = workspace.journal.latest(GRIDDED).values()
    min_id = 0
    if other_entries := [entry for entry in entries if entry.owner not in layers]:
        [min_id] = (
            workspace.read_layers(other_entries).selectExpr("least(min(id), 0)").first()
        )
    return materialize(rows).withColumn(
        "id", min_id - 1 - monotonically_increasing_id()
    )


def pregrid_scored_layers(study: Study, workspace: Workspace) -> DataFrame:
    """Grid the layers that have feature scores and store them in the delivered layer format.

    Each piece inherits its feature's full score, so intersect rules can read it without geometry.
    """
    srid = study.lattice.srid
    layer_kinds = collect_bounded(
        classify_layers(study.features, srid).filter("is_scored"), "layers"
    )
    layers = [row.layer_name for row in layer_kinds]
    has_polygons = is_in(
        "origin_layer", (row.layer_name for row in layer_kinds if row.has_polygons)
    )
    pieces = cut_features(
        study.features_of(layers), study.grid, "score AS feature_score"
    )
    gridded = with_overlap(
        pieces.withColumn("has_polygons", expr(has_polygons))
    ).select(
        "square_id", "origin_layer", "origin_featureid", "area_overlap", "feature_score"
    )
    pieces_with_ids = _with_piece_ids(workspace, gridded, layers)
    lineages = dict.fromkeys(layers, UNEDITED)
    return workspace.gridded.replace(
        pieces_with_ids, default_outputs(layers), srid, lineages
    )


def store_score_layer(
    study: Study,
    workspace: Workspace,
    layer: str,
    squares: DataFrame,
    score_column: str,
) -> DataFrame:
    """Store per-square scores as a gridded layer with a single feature spanning all the squares.

    Returns the materialized squares to avoid recomputing them.
    """
    piece_columns = to_column_exprs(
        origin_layer=text(layer),
        origin_featureid="1L",
        area_overlap="0D",
        feature_score=score_column,
    )
    pieces = _with_piece_ids(workspace, squares.withColumns(piece_columns), [layer])
    workspace.gridded.replace(pieces, default_outputs([layer]), study.lattice.srid)
    return pieces.select(squares.columns)


def export_scores(
    study: Study, workspace: Workspace, total_scores: DataFrame
) -> DataFrame:
    """Export scored cells and their WKT polygons to delimited files, then read them back.

    Scored squares with no matching grid cell have no geometry and are written to a report instead.
    """
    srid = study.lattice.srid
    scores_with_bounds = materialize(study.grid.with_bounds(total_scores))
    cells = scores_with_bounds.filter("xmin IS NOT NULL").selectExpr(
        "square_id",
        "total_score",
        f"{srid:d} AS srid",
        f"{box_to_wkt(Box.named())} AS wkt",
    )
    run_concurrently(
        study.spark,
        lambda: write_delimited(cells, workspace, EXPORT_PATH),
        lambda: workspace.replace(
            UNMATCHED_SQUARES_REPORT,
            scores_with_bounds.filter("xmin IS NULL").drop(*BOUNDS),
        ),
    )
    exported = read_delimited(study.spark, workspace.path(EXPORT_PATH), EXPORT_SCHEMA)
    return exported.fillna({"square_id": ""})


def store_pyramid(
    study: Study, workspace: Workspace, scored_cells: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Store block aggregates for overview maps, partitioned by block size."""
    blocks = neighbourhood.build_pyramid(scored_cells, study.lattice, sizes)
    return workspace.replace(PYRAMID_TABLE, blocks, "size_m").select(blocks.columns)


def regrid_pieces(study: Study, workspace: Workspace, target: Lattice) -> DataFrame:
    """Regrid the delivered layers to ``target`` and report pieces with no matching grid cell."""
    sums_with_bounds = materialize(
        study.grid.with_bounds(aggregate_layer_cells(study.pieces))
    )
    unmatched_squares = sums_with_bounds.filter("xmin IS NULL").select("square_id")
    workspace.replace(
        UNMATCHED_PIECES_REPORT,
        study.pieces.join(unmatched_squares, "square_id", "left_semi"),
    )
    return neighbourhood.regrid(sums_with_bounds.filter("xmin IS NOT NULL"), target)


def store_regions(study: Study, workspace: Workspace, members: DataFrame) -> DataFrame:
    """Store region boundaries as a polygon layer that can be reused as an input layer."""
    polygons = materialize(build_region_polygons(members, study.lattice))
    layer = with_feature_ids(polygons, order=["region_id"]).withColumn(
        "layer_name", lit(REGIONS_TABLE)
    )
    return workspace.replace(REGIONS_TABLE, layer)
