"""Apply a change feed to input layers, with last-write-wins semantics per feature."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hectagrid.execution import materialize
from hectagrid.functions.common import floor_div, named, evaluate_once, total
from hectagrid.functions.geometry import bounds, is_usable, vertices
from hectagrid.operators.grid import BLOCK_ROWS, Grid, block_index
from hectagrid.operators.joins import lookup_join
from hectagrid.operators.overlay import cut_features
from hectagrid.operators.shapes import FEATURE_KEY
from hectagrid.operators.sieve import semi_join

_KEY = list(FEATURE_KEY)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each feature, by timestamp and then edit id.

    Rows flagged as ``deleted`` have a null geometry and score.
    """
    latest_edit = "max_by(struct(edit_type, geom, score, edited_at, edit_id), struct(edited_at, edit_id))"
    return (
        edits.groupBy(_KEY)
        .agg(*named(last=latest_edit))
        .selectExpr("*", "last.edit_type = 'delete' AS deleted")
        .selectExpr(
            *_KEY,
            "if(deleted, NULL, last.geom) AS geom",
            "if(deleted, NULL, last.score) AS score",
            "deleted",
            "last.edited_at",
            "last.edit_id",
        )
    )


def with_tracking_columns(features: DataFrame) -> DataFrame:
    """Add the change-tracking columns that later edits are compared against."""
    return features.selectExpr(
        "*",
        "true AS is_original",
        "false AS deleted",
        "timestamp(NULL) AS edited_at",
        "bigint(NULL) AS edit_id",
        "0 AS merged_in",
    )


def get_changed_features(
    tracked: DataFrame, edits: DataFrame, version: int
) -> DataFrame:
    """Return the rows to upsert, with their ``previous_geom``, for features with a newer edit.

    Deleted features remain as tombstones so that a late-arriving older edit cannot restore them.
    Columns absent from the edits keep their values, and ``merged_in`` is set to ``version``.
    """
    existing = semi_join(tracked, edits.select(_KEY).distinct(), _KEY).selectExpr(
        "* EXCEPT (geom, score, deleted, edited_at, edit_id)",
        "geom AS previous_geom",
        "struct(edited_at, edit_id) AS applied",
    )
    return (
        get_latest_edits(edits)
        .join(existing, _KEY, "left")
        .filter("applied.edit_id IS NULL OR struct(edited_at, edit_id) > applied")
        .fillna({"is_original": False})
        .withColumn("merged_in", lit(version))
        .select(*tracked.columns, "previous_geom")
    )


def get_current_features(tracked: DataFrame) -> DataFrame:
    """Return the non-deleted features, with ``change`` set to 'kept', 'replaced' or 'added'."""
    return tracked.filter("NOT deleted").selectExpr(
        "* EXCEPT (is_original, deleted, edited_at, edit_id)",
        """CASE WHEN edit_id IS NULL THEN 'kept'
                WHEN is_original THEN 'replaced' ELSE 'added' END AS change""",
    )


def compute_coverage_change(
    features: DataFrame, edits: DataFrame, grid: Grid
) -> DataFrame:
    """Compute feature count and area before and after the edits, per affected layer and cell.

    Edited features are clipped first. Unedited features are clipped only if they are near an
    affected cell, and just once for both states.
    """
    latest_edits = materialize(get_latest_edits(edits).select(*_KEY, "geom"))
    previous = features.join(latest_edits.select(_KEY), _KEY).selectExpr(
        *_KEY, "geom", "true AS before"
    )
    edited = previous.union(latest_edits.selectExpr(*_KEY, "geom", "false"))
    edited_coverage = materialize(
        _aggregate_coverage(edited.withColumn("after", ~col("before")), grid)
    )

    affected_cells = edited_coverage.select("layer_name", "square_id")
    unedited_nearby = filter_features_near_cells(features, affected_cells, grid).join(
        latest_edits, _KEY, "left_anti"
    )
    both_states = unedited_nearby.selectExpr(
        *_KEY, "geom", "true AS before", "true AS after"
    )
    unedited_coverage = _aggregate_coverage(both_states, grid).join(
        affected_cells, affected_cells.columns
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in edited_coverage.columns
        if name not in affected_cells.columns
    }
    return (
        edited_coverage.unionByName(unedited_coverage)
        .groupBy(affected_cells.columns)
        .agg(*named(**sum_exprs))
    )


def filter_features_near_cells(
    features: DataFrame, cells: DataFrame, grid: Grid
) -> DataFrame:
    """Keep usable features whose bounds intersect a bucket of ``cells(layer_name, square_id)``."""
    lattice, box = grid.lattice, bounds("points")
    bucket_key = ["layer_name", "strip", "block"]
    target_buckets = (
        cells.join(grid.slices(), "square_id").select(bucket_key).distinct()
    )
    strip_range = lattice.column_before(box.xmin), lattice.column(box.xmax)
    block_range = floor_div(lattice.row_before(box.ymin), BLOCK_ROWS), block_index(
        box.ymax, lattice
    )
    feature_buckets = (
        features.filter(is_usable(lattice.srid))
        .selectExpr(*_KEY, evaluate_once(points=vertices()))
        .selectExpr(*_KEY, "points", f"sequence({', '.join(block_range)}) AS blocks")
        .selectExpr(
            *_KEY, "blocks", f"explode(sequence({', '.join(strip_range)})) AS strip"
        )
        .selectExpr(*_KEY, "strip", "explode(blocks) AS block")
    )
    matched_keys = (
        lookup_join(feature_buckets, target_buckets, bucket_key, "inner")
        .select(_KEY)
        .distinct()
    )
    return features.join(matched_keys, _KEY)


def _aggregate_coverage(shapes: DataFrame, grid: Grid) -> DataFrame:
    return (
        cut_features(shapes, grid, "before", "after")
        .groupBy(*named(layer_name="origin_layer"), "square_id")
        .agg(
            *named(
                features_before="count_if(before)",
                features_after="count_if(after)",
                area_before=total("if(before, shared_area, NULL)"),
                area_after=total("if(after, shared_area, NULL)"),
            )
        )
    )
