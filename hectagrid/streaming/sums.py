"""Maintain per-cell aggregates incrementally instead of recomputing them."""

from pyspark.sql import DataFrame

from hectagrid.execution import run_concurrently, materialize
from hectagrid.functions.common import named
from hectagrid.functions.edges import snap_area_to_zero
from hectagrid.operators import rollup
from hectagrid.operators.coverage import LAYER_CELL_KEY, compute_layer_coverage
from hectagrid.operators.edits import get_changed_features
from hectagrid.operators.shapes import FEATURE_KEY
from hectagrid.operators.sieve import semi_join
from hectagrid.plans.refresh import get_or_create_tracked_features
from hectagrid.sources.keyed_table import KeyedTable
from hectagrid.sources.workspace import Workspace
from hectagrid.streaming.feed import process_available_batches, upsert_aggregate
from hectagrid.study import Study

CATEGORY_SUMS = "category_sums"
LAYER_COVER = "layer_cover"
COVERING_FEATURES = "layer_cover_features"


def roll_up_pieces(pieces: DataFrame, study: Study, workspace: Workspace) -> DataFrame:
    """Add incoming pieces to the stored category aggregates and return the updated aggregates."""
    aggregates = rollup.with_coverage(
        rollup.aggregate_categories(pieces, study.model), study.lattice
    )
    return upsert_aggregate(
        aggregates, KeyedTable(workspace, CATEGORY_SUMS, rollup.CATEGORY_SQUARE_KEY)
    )


def track_cover(edits: DataFrame, study: Study, workspace: Workspace) -> DataFrame:
    """Apply edits to the feature count and area per layer and cell, and return that coverage.

    An edit newer than its feature's latest edit retracts the old geometry and adds the new one.
    Batch ``n`` reads both tables as they were before version ``n + 1`` and writes that version,
    so retries are idempotent. Each batch reads only the buckets that contain its keys.
    """
    key = list(LAYER_CELL_KEY)
    coverage_table = KeyedTable(workspace, LAYER_COVER, key)

    def init_coverage() -> None:
        if not coverage_table.exists():
            coverage_table.upsert(compute_layer_coverage(study.features, study.grid))

    feature_table, _ = run_concurrently(
        study.spark,
        lambda: get_or_create_tracked_features(study, workspace, COVERING_FEATURES),
        init_coverage,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changed_features = materialize(
            get_changed_features(
                feature_table.read(version, near=batch), batch, version
            )
        )
        signed_geom_expr = "stack(2, -1, previous_geom, 1, geom) AS (sign, geom)"
        shapes = changed_features.selectExpr(*FEATURE_KEY, signed_geom_expr)

        def update_coverage() -> None:
            delta = materialize(compute_layer_coverage(shapes, study.grid, sign="sign"))
            existing = semi_join(coverage_table.read(version, near=delta), delta, key)
            agg_exprs = named(
                features="sum(features)", area=snap_area_to_zero("sum(area)")
            )
            coverage_table.upsert(
                existing.unionByName(delta).groupBy(key).agg(*agg_exprs), version
            )

        run_concurrently(
            study.spark,
            update_coverage,
            lambda: feature_table.upsert(
                changed_features.drop("previous_geom"), version
            ),
        )

    process_available_batches(edits, workspace, LAYER_COVER, process_batch)
    return coverage_table.read().filter("features > 0")
