"""Overlay layers in batches so that an interrupted run can be resumed."""

from itertools import batched

from pyspark.sql import DataFrame

from hectagrid.execution import distinct_names, create_local_df
from hectagrid.functions.common import named
from hectagrid.model import default_outputs
from hectagrid.plans.layers import store_overlays
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study

FINISHED_LAYERS_TABLE = "finished_layers"
LAYERS_PER_STEP = 16


def get_finished_layers(workspace: Workspace) -> list[str]:
    """Return the names of the layers marked as fully written."""
    return (
        distinct_names(workspace.read(FINISHED_LAYERS_TABLE), "layer_name")
        if workspace.has(FINISHED_LAYERS_TABLE)
        else []
    )


def overlay_pending(
    study: Study,
    workspace: Workspace,
    *,
    layers_per_step: int = LAYERS_PER_STEP,
    max_steps: int | None = None,
) -> list[str]:
    """Write overlays for unfinished layers and return the names of those still pending.

    A layer is marked as finished only after its table is fully written. Partial output from an
    interrupted run is overwritten. ``max_steps`` limits the number of batches to fit a time window.
    """
    finished = set(get_finished_layers(workspace))
    pending = sorted(set(distinct_names(study.features, "layer_name")) - finished)
    for batch in list(batched(pending, layers_per_step))[:max_steps]:
        store_overlays(study, workspace, default_outputs(batch))
        workspace.append(
            FINISHED_LAYERS_TABLE,
            create_local_df(study.spark, zip(batch), "layer_name string"),
        )
        finished.update(batch)
    return [name for name in pending if name not in finished]


def resume_overlay(
    study: Study, workspace: Workspace, max_steps: int | None = None
) -> DataFrame:
    """Overlay the pending layers and return a summary of all finished layers."""
    overlay_pending(study, workspace, max_steps=max_steps)
    return summarise_finished(workspace)


def summarise_finished(workspace: Workspace) -> DataFrame:
    """Return the piece, feature and cell counts and total area of each finished layer's table."""
    layers = get_finished_layers(workspace)
    aggregations = {
        "pieces": "count(*)",
        "features": "count(DISTINCT origin_featureid)",
        "cells": "count(DISTINCT square_id)",
        "area_overlap": "sum(area_overlap)",
    }
    pieces = workspace.overlays.read(default_outputs(layers))
    layer_stats = pieces.groupBy(*named(layer_name="origin_layer")).agg(
        *named(**aggregations)
    )
    layer_names = create_local_df(workspace.spark, zip(layers), "layer_name string")
    return layer_names.join(layer_stats, "layer_name", "left").fillna(0)
