"""Batch and streaming queries that update results incrementally as the inputs change.

The streaming queries replay a stored table in two batches. The job runs once per batch,
so it stops midway and restarts from its checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hectagrid.execution import run_concurrently
from hectagrid.functions.geometry import BOUNDS
from hectagrid.operators import edits as edit_ops
from hectagrid.operators.layers import with_geometry_summary
from hectagrid.operators.rollup import CATEGORY_SQUARE_KEY
from hectagrid.operators.shapes import FEATURE_KEY
from hectagrid.plans import layers, refresh
from hectagrid.queries.rollups import MEASURE_COLUMNS
from hectagrid.sources.workspace import Workspace
from hectagrid.streaming import edits as edit_streams
from hectagrid.streaming import sums as sum_streams
from hectagrid.streaming.feed import replay
from hectagrid.study import Study

EDIT_ARRIVAL_ORDER = ("received_at", "edit_id")


def merge_feature_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into a copy of the layers and return the current features."""
    study = Study(spark, data_dir)
    current_features = refresh.merge_edits(
        study, Workspace(spark, output_dir), study.edits
    )
    return (
        with_geometry_summary(current_features)
        .fillna({"vertices": 0})
        .select(
            *FEATURE_KEY,
            "change",
            "kind",
            "srid",
            "vertices",
            *BOUNDS,
            "score",
            "amount"
        )
    )


def coverage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each layer's feature count and area before and after the edits, per affected cell."""
    study = Study(spark, data_dir)
    return edit_ops.compute_coverage_change(study.features, study.edits, study.grid)


def refresh_categories_after_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overlay the input layers, apply the edits incrementally and return the category tables."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    run_concurrently(
        spark,
        lambda: layers.overlay_layers(study, workspace),
        lambda: refresh.get_or_create_tracked_features(study, workspace),
        study.model.load,
    )
    category_tables = refresh.refresh_categories(
        study, workspace, study.edits, include_delivered=False
    )
    return category_tables.select(*CATEGORY_SQUARE_KEY, *MEASURE_COLUMNS)


def stream_overlay_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip each inserted or updated geometry in the edit stream to the grid."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    job = partial(edit_streams.overlay_edits, grid=study.grid, workspace=workspace)
    return replay(
        study.edits, EDIT_ARRIVAL_ORDER, workspace, edit_streams.EDIT_PIECES, job
    )


def stream_category_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running category totals over the stream of delivered pieces."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    job = partial(sum_streams.roll_up_pieces, study=study, workspace=workspace)
    return replay(study.pieces, ["id"], workspace, sum_streams.CATEGORY_SUMS, job)


def stream_layer_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each layer's feature count and area per cell over the edit stream."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    job = partial(sum_streams.track_cover, study=study, workspace=workspace)
    return replay(
        study.edits, EDIT_ARRIVAL_ORDER, workspace, sum_streams.LAYER_COVER, job
    )


def stream_edit_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count streamed edits per layer and day to show which layers need recomputing."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    job = partial(edit_streams.count_activity, workspace=workspace)
    return replay(
        study.edits, EDIT_ARRIVAL_ORDER, workspace, edit_streams.EDIT_ACTIVITY, job
    )


def stream_protected_site_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on each streamed settlement or infrastructure edit that intersects a protected site."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    job = partial(
        edit_streams.alert_on_sites,
        layers=study.model.layers_of("settlement", "infrastructure"),
        site_index=edit_streams.index_sites(
            study.features_of(["protected_sites"]), study.lattice
        ),
        lattice=study.lattice,
        workspace=workspace,
    )
    return replay(
        study.edits, EDIT_ARRIVAL_ORDER, workspace, edit_streams.SITE_ALERTS, job
    )
