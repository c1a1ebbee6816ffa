"""Streaming jobs that process the change feed of the input layers.

Each edit must be counted once no matter how late a duplicate arrives, so deduplication uses no
watermark. The state holds one small key per edit; on a cluster, use the RocksDB state store.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hectagrid.execution import run_concurrently, create_local_df, materialize
from hectagrid.functions.common import named
from hectagrid.functions.geometry import is_polygon
from hectagrid.lattice import Lattice
from hectagrid.operators.grid import Grid
from hectagrid.operators.intersections import find_intersecting_pairs
from hectagrid.operators.joins import broadcast_if_small
from hectagrid.operators.layers import find_unusable_features
from hectagrid.operators.overlay import clip_to_grid
from hectagrid.operators.shapes import (
    FEATURE_KEY,
    build_outlines,
    split_into_strips,
    select_usable_features,
)
from hectagrid.sources.keyed_table import KeyedTable
from hectagrid.sources.workspace import Workspace
from hectagrid.streaming.feed import process_available_batches, upsert_aggregate

EDIT_PIECES = "edit_pieces"
QUARANTINED_EDITS = "quarantine/edits"
SITE_ALERTS = "site_alerts"
EDIT_ACTIVITY = "edit_activity"

LATE_AFTER_HOURS = 24

_MICROS_PER_HOUR = 3_600_000_000
_PIECE_SCHEMA = """edit_id bigint, square_id string, layer_name string, fid bigint,
    area_overlap double, feature_score double"""
_ALERT_SCHEMA = """edit_id bigint, site_fid bigint, layer_name string, fid bigint,
    edited_at timestamp"""


def _get_distinct_upserts(edits: DataFrame) -> DataFrame:
    return edits.filter("edit_type != 'delete'").dropDuplicates(["edit_id"])


def overlay_edits(edits: DataFrame, grid: Grid, workspace: Workspace) -> DataFrame:
    """Append the grid pieces of inserted or updated geometries, and quarantine unusable ones.

    A point or line counts as one square metre per cell. Returns all pieces stored so far.
    """
    srid = grid.lattice.srid

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        has_area = f"{is_polygon()} AS has_area"
        shapes = select_usable_features(
            batch, srid, "edit_id", *FEATURE_KEY, "score", has_area
        )
        unusable = find_unusable_features(batch, srid)
        pieces = clip_to_grid(build_outlines(shapes), grid).selectExpr(
            "edit_id",
            "square_id",
            *FEATURE_KEY,
            "if(has_area, shared_area, 1D) AS area_overlap",
            "score AS feature_score",
        )
        run_concurrently(
            workspace.spark,
            lambda: workspace.replace(f"{EDIT_PIECES}/batch={batch_id}", pieces),
            lambda: workspace.replace(
                f"{QUARANTINED_EDITS}/batch={batch_id}", unusable
            ),
        )

    process_available_batches(
        _get_distinct_upserts(edits), workspace, EDIT_PIECES, process_batch
    )
    return _read_all_batches(workspace, EDIT_PIECES, _PIECE_SCHEMA)


def index_sites(sites: DataFrame, lattice: Lattice) -> DataFrame:
    """Build the spatial index of sites that :func:`alert_on_sites` reuses across batches."""
    return materialize(
        split_into_strips(
            build_outlines(
                select_usable_features(sites, lattice.srid, "fid AS site_fid")
            ),
            lattice,
        )
    )


def alert_on_sites(
    edits: DataFrame,
    layers: Sequence[str],
    site_index: DataFrame,
    lattice: Lattice,
    workspace: Workspace,
) -> DataFrame:
    """Append an alert per intersecting edit-site pair for the given layers. Return all alerts so far."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        shapes = select_usable_features(
            batch, lattice.srid, "edit_id", *FEATURE_KEY, "edited_at"
        )
        edit_strips = materialize(split_into_strips(build_outlines(shapes), lattice))
        buckets = broadcast_if_small(edit_strips.select("strip", "block").distinct())
        candidate_sites = site_index.join(buckets, buckets.columns, "left_semi")
        alerts = find_intersecting_pairs(edit_strips, candidate_sites, lattice)
        workspace.replace(f"{SITE_ALERTS}/batch={batch_id}", alerts.drop("shared_area"))

    monitored_edits = edits.filter(col("layer_name").isin(list(layers)))
    process_available_batches(
        _get_distinct_upserts(monitored_edits), workspace, SITE_ALERTS, process_batch
    )
    return _read_all_batches(workspace, SITE_ALERTS, _ALERT_SCHEMA)


def _read_all_batches(workspace: Workspace, name: str, schema: str) -> DataFrame:
    if not workspace.folder.has(name):
        return create_local_df(workspace.spark, [], schema)
    return workspace.read(name, schema).drop("batch")


def count_activity(edits: DataFrame, workspace: Workspace) -> DataFrame:
    """Maintain edit counts per layer and UTC day. Late edits update the day of their event time.

    Streaming does not support distinct counts, so each edit is expanded into one token for the edit
    and one for its feature. Tokens are deduplicated and then counted. Deduplication first runs
    locally within each task, so that a frequently edited feature does not cause skew.
    """
    day = f"date_from_unix_date(int(floor(unix_micros(edited_at) / {24 * _MICROS_PER_HOUR})))"
    delay = "unix_micros(received_at) - unix_micros(edited_at)"
    key = ["layer_name", "edit_day"]
    tokens = edits.selectExpr(
        "layer_name",
        f"{day} AS edit_day",
        "edit_type",
        f"{delay} > {LATE_AFTER_HOURS * _MICROS_PER_HOUR} AS is_late",
        "stack(2, true, edit_id, false, fid) AS (is_edit, token)",
    )
    counts = (
        tokens.mapInArrow(_deduplicate_within_batches, tokens.schema)
        .dropDuplicates([*key, "is_edit", "token"])
        .groupBy(key)
        .agg(
            *named(
                edits="count_if(is_edit)",
                features="count_if(NOT is_edit)",
                inserts="count_if(is_edit AND edit_type = 'insert')",
                updates="count_if(is_edit AND edit_type = 'update')",
                deletes="count_if(is_edit AND edit_type = 'delete')",
                late_edits="count_if(is_edit AND is_late)",
            )
        )
    )
    return upsert_aggregate(counts, KeyedTable(workspace, EDIT_ACTIVITY, key))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.cast(batch.schema).to_batches()
