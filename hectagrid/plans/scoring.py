"""Score layers that are already clipped to the grid. The input data is never modified."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hectagrid.execution import (
    run_concurrently,
    distinct_names,
    create_local_df,
    materialize,
)
from hectagrid.functions.common import is_in
from hectagrid.operators import rules as rule_ops
from hectagrid.operators.rules import BUILT_IN, RuleKinds
from hectagrid.plans.bookkeeping import report_unknown_rules, with_recorded_memberships
from hectagrid.plans.lookup import LayerLookup
from hectagrid.sources.files import to_folder_name
from hectagrid.sources.journal import Lineage
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study

RULE_RESULTS_DIR = "rule_results"
CIRCULAR_LAYERS_REPORT = "reports/circular_layers"


def run_area_rule(
    study: Study,
    workspace: Workspace,
    layer: str | None = None,
    weight: float | None = 100.0,
    output: str | None = None,
) -> DataFrame:
    """Add the area rule's term to the scores of a computed or delivered layer.

    The result overwrites the layer's table, or is written to ``output`` if given. Downstream rules
    and rollups read it, so successive rules accumulate. If ``layer`` is None, the rule is previewed
    on all layers as delivered and the result is stored separately.
    """
    rule = partial(rule_ops.area_rule, weight=weight)
    if layer is None:
        return _store_rule_result(workspace, output or "area_rule", rule(study.pieces))
    return _update_layer(study, workspace, layer, rule, output)


def run_intersect_rule(
    study: Study,
    workspace: Workspace,
    layer: str | None,
    second_layer: str,
    weight: float | None = 100.0,
    output: str | None = None,
) -> DataFrame:
    """Add the intersect rule's term to the scores of a computed or delivered layer.

    The second layer is read from stored or delivered pieces if available; otherwise its geometries
    are clipped to the grid. The result is stored as described in :func:`run_area_rule`.
    """
    lookup = LayerLookup(study, workspace, [second_layer])
    if lookup.shaped:
        run_concurrently(study.spark, lookup.require_known, study.grid.slices)
    second_layer_df = (
        study.features_of(lookup.shaped) if lookup.shaped else lookup.pieces()
    )

    def apply_rule(pieces: DataFrame) -> DataFrame:
        scored = rule_ops.intersect_rule(pieces, second_layer_df, study.grid, weight)
        return scored.select(*pieces.columns, "sources")

    if layer is None:
        other_pieces = study.pieces.filter(col("origin_layer") != second_layer)
        return _store_rule_result(
            workspace, output or "intersect_rule", apply_rule(other_pieces)
        )
    return _update_layer(study, workspace, layer, apply_rule, output)


def _store_rule_result(
    workspace: Workspace, output: str, pieces: DataFrame
) -> DataFrame:
    return workspace.replace(f"{RULE_RESULTS_DIR}/{to_folder_name(output)}", pieces)


def _update_layer(
    study: Study,
    workspace: Workspace,
    layer: str,
    rule: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    lookup = LayerLookup(study, workspace, [layer])
    lookup.require_pieces()
    if entry := lookup.stored.get(layer):
        layer = entry.owner
        family = workspace.family(entry.family)
        tables = entry.tables
        pieces = workspace.read_layers([entry])
        lineage = Lineage(entry.basis.version)
    else:
        family = workspace.gridded
        tables = study.model.layer_outputs([layer])[layer]
        pieces = study.pieces_of([layer])
        lineage = Lineage()
    scored = materialize(rule(pieces))
    outputs = {layer: [output] if output else tables}
    family.replace(scored, outputs, study.lattice.srid, {layer: lineage})
    return scored


def rescore_category(
    study: Study, workspace: Workspace, category: str, kinds: RuleKinds = BUILT_IN
) -> DataFrame:
    """Rescore a category's delivered layers from zero with the current rules, without clipping.

    Rules read the delivered scores of their second layers, so layer order does not matter.
    """
    study = with_recorded_memberships(study, workspace)
    delivered_layers = _get_delivered_layers(study)
    layers = [
        layer for layer in study.model.layers_of(category) if layer in delivered_layers
    ]
    rules = study.model.rules_of(layers)
    scores = _get_second_layer_scores(
        study, workspace, rule_ops.second_layers(rules, kinds)
    )
    rescored = rule_ops.rescore(_with_shares(study, layers), rules, scores, kinds)
    stored_pieces, _ = run_concurrently(
        study.spark,
        lambda: _store_gridded_layers(study, workspace, rescored, layers),
        lambda: report_unknown_rules(study, workspace, layers, kinds),
    )
    return stored_pieces


def rescore_in_order(
    study: Study, workspace: Workspace, kinds: RuleKinds = BUILT_IN
) -> DataFrame:
    """Rescore all delivered layers that have rules in dependency order, using the updated scores.

    Layers in or downstream of a dependency cycle are reported and keep their scores. Returns all
    pieces with a ``status`` of 'rescored', 'cycle' or 'kept'.
    """
    delivered_layers = _get_delivered_layers(study)
    levels, circular_layers = rule_ops.dependency_levels(
        study.model.rules_of(delivered_layers), kinds
    )
    layers = [layer for level in levels for layer in level]
    rules = study.model.rules_of(layers)
    dependencies = rule_ops.second_layers(rules, kinds)
    scores = _get_second_layer_scores(
        study, workspace, [layer for layer in dependencies if layer not in layers]
    )
    # Propagate only the dependencies' aggregated scores between levels, then rescore in one pass.
    for level in levels:
        if upstream_layers := [layer for layer in level if layer in dependencies]:
            resolved_scores = materialize(scores)
            level_rules = study.model.rules_of(upstream_layers)
            level_pieces = rule_ops.rescore(
                _with_shares(study, upstream_layers),
                level_rules,
                resolved_scores,
                kinds,
            )
            scores = resolved_scores.union(rule_ops.gridded_scores(level_pieces))
    rescored = rule_ops.rescore(_with_shares(study, layers), rules, scores, kinds)
    cycle_report = create_local_df(
        study.spark, [(layer,) for layer in circular_layers], "layer_name string"
    )
    stored_pieces, *_ = run_concurrently(
        study.spark,
        lambda: _store_gridded_layers(study, workspace, rescored, layers),
        lambda: workspace.replace(CIRCULAR_LAYERS_REPORT, cycle_report),
        lambda: report_unknown_rules(study, workspace, layers, kinds),
    )
    unchanged_pieces = study.pieces.filter(
        f"NOT {is_in('origin_layer', layers)}"
    ).selectExpr(
        "*", f"if({is_in('origin_layer', circular_layers)}, 'cycle', 'kept') AS status"
    )
    return stored_pieces.withColumn("status", lit("rescored")).unionByName(
        unchanged_pieces
    )


def _get_delivered_layers(study: Study) -> list[str]:
    """Return the delivered layer names, loading the model concurrently."""
    get_layer_names = partial(distinct_names, study.pieces, "origin_layer")
    return run_concurrently(study.spark, get_layer_names, study.model.load)[0]


def _get_second_layer_scores(
    study: Study, workspace: Workspace, layers: Sequence[str]
) -> DataFrame:
    return LayerLookup(study, workspace, layers, inputs_first=True).scores()


def _with_shares(study: Study, layers: Sequence[str]) -> DataFrame:
    return rule_ops.with_square_share(study.pieces_of(layers), study.lattice)


def _store_gridded_layers(
    study: Study, workspace: Workspace, pieces: DataFrame, layers: Sequence[str]
) -> DataFrame:
    return workspace.gridded.replace(
        pieces, study.model.layer_outputs(layers), study.lattice.srid
    )
