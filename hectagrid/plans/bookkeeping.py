"""Maintain the workspace's catalog, category memberships and model validation reports."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from hectagrid.execution import create_local_df, materialize
from hectagrid.functions.common import is_in
from hectagrid.model import OUTPUT_SUFFIX
from hectagrid.operators import catalog
from hectagrid.operators.rules import BUILT_IN, RuleKinds
from hectagrid.operators.validation import get_known_layers, find_model_errors
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study

CATALOG_TABLE = "geometry_columns"
DEFINITIONS_TABLE = "category_definition"
MEMBERSHIPS_TABLE = "recorded_memberships"
MODEL_ERRORS_REPORT = "reports/model_faults"
UNKNOWN_RULES_REPORT = "reports/unknown_rules"


def _register(
    study: Study,
    workspace: Workspace,
    output_names: DataFrame,
    features: DataFrame | None,
) -> DataFrame:
    outputs = catalog.build_output_entries(output_names, study.lattice.srid)
    inputs = (
        outputs.limit(0) if features is None else catalog.build_input_entries(features)
    )
    return workspace.extend_copy(
        CATALOG_TABLE,
        study.table(CATALOG_TABLE),
        lambda existing: catalog.find_missing_entries(existing, inputs, outputs),
    )


def register_tables(
    study: Study,
    workspace: Workspace,
    outputs: Iterable[str],
    features: DataFrame | None = None,
) -> DataFrame:
    """Register output tables and the layers in ``features`` in the workspace's catalog copy."""
    output_names = create_local_df(
        study.spark, [(name,) for name in outputs], "name string"
    )
    return _register(study, workspace, output_names, features)


def register_model(study: Study, workspace: Workspace) -> DataFrame:
    """Register all input layers and model outputs in the workspace's catalog copy."""
    return _register(
        study, workspace, catalog.model_output_names(study.model), study.features
    )


def assign_layers(
    study: Study, workspace: Workspace, category: str, layers: DataFrame
) -> DataFrame:
    """Add layers to a category in the workspace's definitions copy, skipping existing members.

    ``layers`` must have a ``layer_name`` column; ``output_layer_name`` is optional. Later jobs in
    this workspace treat these layers as members of the category.
    """
    if "output_layer_name" not in layers.columns:
        layers = layers.selectExpr(
            "*", f"concat(layer_name, '{OUTPUT_SUFFIX}') output_layer_name"
        )
    model = study.model

    def append_missing_memberships(existing: DataFrame) -> DataFrame:
        missing = materialize(
            catalog.find_missing_memberships(
                existing, model.category_rows, category, layers
            )
        )
        workspace.append(MEMBERSHIPS_TABLE, missing.drop("id"))
        return missing

    return workspace.extend_copy(
        DEFINITIONS_TABLE, model.definitions, append_missing_memberships
    )


def with_recorded_memberships(study: Study, workspace: Workspace) -> Study:
    """Return the study with the memberships that earlier jobs recorded in the workspace.

    They are unioned with the current definitions, so later model changes also take effect.
    """
    if not workspace.has(MEMBERSHIPS_TABLE):
        return study
    memberships = workspace.read(MEMBERSHIPS_TABLE)
    definitions = study.table(DEFINITIONS_TABLE).unionByName(
        memberships, allowMissingColumns=True
    )
    return study.with_tables(**{DEFINITIONS_TABLE: definitions})


def report_model_errors(
    study: Study, workspace: Workspace, kinds: RuleKinds = BUILT_IN
) -> DataFrame:
    """Write and return the model's validation errors."""
    errors = find_model_errors(
        study.model, get_known_layers(study.features, study.pieces), kinds
    )
    return workspace.replace(MODEL_ERRORS_REPORT, errors)


def report_unknown_rules(
    study: Study, workspace: Workspace, layers: Collection[str], kinds: RuleKinds
) -> None:
    """Report the rules of the given layers that are skipped because their kind is unknown."""
    rules = study.model.rules_of(layers)
    skipped = [
        (rule.layer, rule.kind, rule.weight) for rule in rules if rule.kind not in kinds
    ]
    report = create_local_df(
        workspace.spark, skipped, "layer_name string, kind string, weight double"
    )
    workspace.replace_rows(
        UNKNOWN_RULES_REPORT, report, outdated=is_in("layer_name", layers)
    )
