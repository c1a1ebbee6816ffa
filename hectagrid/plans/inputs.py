"""Ingest and validate grids, layers and delivered pieces, quarantining invalid rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from hectagrid.execution import run_concurrently, materialize, repartition_if_few_files
from hectagrid.functions.common import is_in
from hectagrid.operators import grid as grids
from hectagrid.operators.layers import find_unusable_features, with_feature_ids
from hectagrid.operators.shapes import FEATURE_KEY
from hectagrid.operators.uploads import MALFORMED_RECORD, RECORD_KEY, validate_records
from hectagrid.operators.validation import validate_pieces
from hectagrid.operators.validity import validate_geometries
from hectagrid.sources import schemas
from hectagrid.sources.delimited import read_delimited
from hectagrid.sources.workspace import Workspace, with_layer_partition
from hectagrid.study import Study

CELLS_TABLE = "cells"
GENERATED_GRID_TABLE = "square_grid.parquet"
INGESTED_LAYERS_TABLE = "ingested_layers"
NUMBERED_LAYERS_TABLE = "numbered_layers"
ACCEPTED_PIECES_TABLE = "accepted_pieces"
GRID_QUARANTINE_TABLE = "quarantine/grid_rows"
FEATURE_QUARANTINE_TABLE = "quarantine/features"
RECORD_QUARANTINE_TABLE = "quarantine/records"
PIECE_QUARANTINE_TABLE = "quarantine/pieces"
INVALID_GEOMETRIES_REPORT = "reports/invalid_shapes"


def load_grid(study: Study, workspace: Workspace) -> DataFrame:
    """Validate the input grid, write valid cells and quarantine the rest; return all rows."""
    grid_rows = study.table("square_grid", declared=False)
    schemas.require_columns(
        grid_rows, schemas.INPUT_SCHEMAS["square_grid"], "square_grid"
    )
    validated = materialize(grids.validate_grid_rows(grid_rows, study.lattice))
    run_concurrently(
        study.spark,
        lambda: workspace.replace(
            CELLS_TABLE, validated.filter("status = 'ok'").drop("status")
        ),
        lambda: _quarantine_grid_rows(workspace, validated),
    )
    return validated


def _quarantine_grid_rows(workspace: Workspace, validated: DataFrame) -> None:
    invalid_rows = validated.filter("status != 'ok'").selectExpr(
        "fid", "square_id", "status AS reason"
    )
    workspace.replace(GRID_QUARANTINE_TABLE, invalid_rows)


def quarantine_unusable_inputs(
    study: Study, workspace: Workspace, layers: Collection[str]
) -> None:
    """Quarantine the grid rows and features of ``layers`` that clipping skips, with reasons."""
    if not layers:
        return
    unusable = find_unusable_features(study.features_of(layers), study.lattice.srid)
    workspace.replace_rows(
        FEATURE_QUARANTINE_TABLE, unusable, outdated=is_in("layer_name", layers)
    )
    validated = grids.validate_grid_rows(study.table("square_grid"), study.lattice)
    _quarantine_grid_rows(workspace, validated)


def make_grid(study: Study, workspace: Workspace) -> DataFrame:
    """Write a grid on the study's lattice that covers its layers, and return the cells."""
    cells = grids.generate_covering_cells(study.features, study.lattice)
    workspace.replace(
        GENERATED_GRID_TABLE, grids.to_grid_rows(cells, study.lattice.srid)
    )
    return cells


def ingest_files(workspace: Workspace, path: str, srid: int) -> DataFrame:
    """Append valid records from delimited files to the typed layers and quarantine the rest.

    Records already in either table are skipped, so the load is safe to retry after any failure.
    A malformed record is quarantined in full and does not block a corrected version.
    Returns every record loaded so far with its ``status``.
    """
    record_key = list(RECORD_KEY)
    dedup_key = [*RECORD_KEY, MALFORMED_RECORD]
    records = read_delimited(
        workspace.spark, path, schemas.INPUT_SCHEMAS["layer_uploads"], MALFORMED_RECORD
    )
    records = records.fillna({"file_name": ""})
    for table in filter(
        workspace.has, (INGESTED_LAYERS_TABLE, RECORD_QUARANTINE_TABLE)
    ):
        existing = workspace.read(table, records.select(dedup_key).schema)
        join_condition = [
            records[name].eqNullSafe(existing[name]) for name in dedup_key
        ]
        records = records.join(existing, join_condition, "left_anti")
    validated = materialize(
        validate_records(
            repartition_if_few_files(records.dropDuplicates(dedup_key), *dedup_key),
            srid,
        )
    )
    valid_records = validated.filter("status = 'ok'").select(*record_key, "feature.*")
    invalid_records = validated.filter("status != 'ok'").selectExpr(
        *record_key, "text.*", "status AS reason"
    )
    accepted, quarantined = run_concurrently(
        workspace.spark,
        lambda: workspace.append(
            INGESTED_LAYERS_TABLE,
            with_layer_partition(valid_records, "layer_name"),
            "layer",
        ),
        lambda: workspace.append(RECORD_QUARANTINE_TABLE, invalid_records),
    )
    return accepted.selectExpr("* EXCEPT (layer)", "'ok' AS status").unionByName(
        quarantined.selectExpr(*record_key, "reason AS status"),
        allowMissingColumns=True,
    )


def assign_record_ids(
    workspace: Workspace, records: DataFrame, id_column: str = "fid"
) -> DataFrame:
    """Write records partitioned by layer, assigning IDs from 1 and preserving existing IDs."""
    deduplicated = records.filter("layer_name IS NOT NULL").dropDuplicates(
        list(RECORD_KEY)
    )
    records_with_ids = with_feature_ids(
        deduplicated, id_column, by=["layer_name"], order=RECORD_KEY
    )
    return workspace.replace(
        NUMBERED_LAYERS_TABLE,
        with_layer_partition(records_with_ids, "layer_name"),
        "layer",
    )


def audit_layers(study: Study, workspace: Workspace) -> DataFrame:
    """Report invalid features with their geometries and reasons; return all validation results."""
    validated = materialize(validate_geometries(study.features, study.lattice.srid))
    invalid = validated.filter("NOT is_valid").drop("is_valid")
    workspace.replace(
        INVALID_GEOMETRIES_REPORT, study.features.join(invalid, list(FEATURE_KEY))
    )
    return validated


def validate_and_store_pieces(study: Study, workspace: Workspace) -> DataFrame:
    """Write valid delivered pieces partitioned by layer and quarantine the rest; return all rows."""
    validated = materialize(validate_pieces(study.pieces, study.grid.cells))
    valid_pieces = with_layer_partition(
        validated.filter("status = 'ok'").drop("status"), "origin_layer"
    )
    invalid_pieces = validated.filter("status != 'ok'").withColumnRenamed(
        "status", "reason"
    )
    run_concurrently(
        study.spark,
        lambda: workspace.replace(ACCEPTED_PIECES_TABLE, valid_pieces, "layer"),
        lambda: workspace.replace(PIECE_QUARANTINE_TABLE, invalid_pieces),
    )
    return validated
