"""End-to-end pipeline from input layers to the combined suitability map."""

import logging

from pyspark.sql import DataFrame

from hectagrid.execution import run_concurrently
from hectagrid.operators.rules import BUILT_IN, RuleKinds
from hectagrid.plans.bookkeeping import (
    MODEL_ERRORS_REPORT,
    report_model_errors,
    with_recorded_memberships,
)
from hectagrid.plans.categories import combine_categories, rebuild_categories
from hectagrid.plans.layers import calculate_layers
from hectagrid.plans.lookup import LayerLookup, union_pieces
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study

log = logging.getLogger(__name__)


def build_map(
    study: Study, workspace: Workspace, kinds: RuleKinds = BUILT_IN
) -> DataFrame:
    """Validate the model, calculate every layer, roll up every category and publish the map.

    Each stage reads the previous stage's stored output, and a rerun overwrites all outputs.
    Delivered layers are read from the study, and workspace-only members from their stored tables.
    """
    current_study = with_recorded_memberships(study, workspace)
    current_study.model.load()
    member_layers = current_study.model.layers_of(*current_study.model.categories)
    calculated_pieces, existing_pieces, error_count = run_concurrently(
        study.spark,
        lambda: calculate_layers(current_study, workspace, kinds=kinds),
        lambda: LayerLookup(
            current_study, workspace, member_layers, inputs_first=True
        ).pieces(),
        lambda: report_model_errors(study, workspace, kinds).count(),
    )
    if error_count:
        log.warning(
            "the scoring model has %d faults, see %s",
            error_count,
            workspace.path(MODEL_ERRORS_REPORT),
        )
    rebuild_categories(
        current_study,
        workspace,
        pieces=union_pieces(calculated_pieces, existing_pieces),
    )
    return combine_categories(current_study, workspace)
