"""Clip input layers to the grid, score them, and write one table per layer."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hectagrid.execution import (
    run_concurrently,
    distinct_names,
    create_local_df,
    materialize,
)
from hectagrid.functions.common import Sql, is_in
from hectagrid.model import default_outputs
from hectagrid.operators import overlay
from hectagrid.operators import rules as rule_ops
from hectagrid.operators.joins import broadcast_if_small
from hectagrid.operators.layers import (
    to_layer,
    build_layer_outlines,
    aggregate_outline_totals,
)
from hectagrid.operators.rules import BUILT_IN, RuleKinds
from hectagrid.plans import bookkeeping
from hectagrid.plans.inputs import quarantine_unusable_inputs
from hectagrid.plans.lookup import LayerLookup
from hectagrid.sources.journal import MIXED_VERSIONS, UNEDITED, Lineage, JournalEntry
from hectagrid.sources.workspace import CUT, OVERLAYS, SCORED, Outputs, Workspace
from hectagrid.study import Study


def clip_and_measure(
    study: Study,
    layers: Collection[str],
    chosen: Sql = "true",
    retained_pieces: DataFrame | None = None,
) -> DataFrame:
    """Clip the features matching ``chosen`` and measure them with any stored ``retained_pieces``.

    Each polygon is repaired once and reused for both clipping and its layer's total.
    """
    features = study.features_of(layers)

    def build_outlines() -> DataFrame:
        return materialize(build_layer_outlines(features, study.lattice.srid, chosen))

    outlines, _ = run_concurrently(study.spark, build_outlines, study.grid.slices)
    selected_outlines = outlines.filter("is_chosen").selectExpr(
        *overlay.ORIGIN_ALIASES, "score", "edges"
    )
    pieces, totals = run_concurrently(
        study.spark,
        lambda: overlay.clip_to_grid(selected_outlines, study.grid),
        lambda: broadcast_if_small(aggregate_outline_totals(outlines)),
    )
    if retained_pieces is not None:
        pieces = pieces.unionByName(
            overlay.with_feature_scores(retained_pieces, features).select(
                pieces.columns
            )
        )
    return overlay.measure_pieces(pieces, totals)


def store_overlays(study: Study, workspace: Workspace, outputs: Outputs) -> DataFrame:
    """Overwrite the given layers' unscored overlays, leaving scored tables unchanged."""
    pieces = overlay.to_unscored_pieces(clip_and_measure(study, outputs))
    lineage_by_layer = dict.fromkeys(outputs, UNEDITED)
    return workspace.overlays.replace(
        pieces, outputs, study.lattice.srid, lineage_by_layer
    )


def overlay_layers(
    study: Study, workspace: Workspace, outputs: Outputs | None = None
) -> DataFrame:
    """Write unscored overlays for the given layers (default: all), leaving others unchanged."""
    if outputs is None:
        layer_names = distinct_names(study.features, "layer_name")
        outputs = _get_feature_derived_tables(workspace, OVERLAYS) | default_outputs(
            layer_names
        )
    stored, _ = run_concurrently(
        study.spark,
        lambda: store_overlays(study, workspace, outputs),
        lambda: quarantine_unusable_inputs(study, workspace, outputs),
    )
    return stored


def append_feature(
    study: Study, workspace: Workspace, layer: str, fid: int, output: str | None = None
) -> None:
    """Append one feature's unscored pieces to an overlay (default: its layer's latest table)."""
    latest_entry = workspace.journal.latest(*CUT).get(layer)
    if output or not latest_entry:
        family = workspace.overlays
        tables = [output] if output else default_outputs([layer])[layer]
    else:
        family = workspace.family(latest_entry.family)
        tables = latest_entry.tables
    pieces = overlay.to_unscored_pieces(
        clip_and_measure(study, [layer], chosen=f"fid = {fid:d}")
    )
    family.append(pieces, {layer: tables}, study.lattice.srid)
    # A separate table holding only a few features must not supersede the full layer in the journal.
    if not latest_entry or (latest_entry.family, latest_entry.tables) == (
        family.name,
        tables,
    ):
        workspace.journal.record(
            [JournalEntry(family.name, layer, tables, MIXED_VERSIONS)]
        )


def calculate_layer(
    study: Study,
    workspace: Workspace,
    layer: str,
    table: DataFrame | None = None,
    *,
    output: str | None = None,
    recalculate: bool = True,
    id_column: str = "fid",
    geometry_column: str = "geom",
    category: str | None = None,
    kinds: RuleKinds = BUILT_IN,
) -> DataFrame:
    """Calculate one layer from the study or from any ``table`` with a geometry column.

    IDs are generated if the table has no ID column. If ``category`` is given, the layer is added
    to it unless already a member. A study layer with no features raises ``ValueError``, unless it
    is already stored and being recalculated, in which case its table is truncated.
    """
    source = bookkeeping.with_recorded_memberships(study, workspace)
    if table is None:
        source = source.with_feature_columns(id_column, geometry_column)
        is_stored = layer in _get_feature_derived_tables(workspace, *CUT)
        if not (is_stored and recalculate) and source.features_of([layer]).isEmpty():
            raise ValueError(f"there is no input layer {layer}")
    else:
        layer_features = to_layer(table, layer, id_column, geometry_column)
        other_features = study.features.filter(col("layer_name") != layer).select(
            layer_features.columns
        )
        source = source.with_tables(layer_features=other_features.union(layer_features))
    outputs = {layer: [output]} if output else source.model.layer_outputs([layer])
    stored = _calculate(
        source, workspace, outputs, recalculate, kinds, from_study=table is None
    )
    if category is not None:
        schema = "layer_name string, output_layer_name string"
        membership = create_local_df(study.spark, [(layer, outputs[layer][0])], schema)
        bookkeeping.assign_layers(study, workspace, category, membership)
    return stored


def calculate_layers(
    study: Study,
    workspace: Workspace,
    layers: Sequence[str] | None = None,
    *,
    recalculate: bool = True,
    kinds: RuleKinds = BUILT_IN,
) -> DataFrame:
    """Clip, score, write and register the given input layers (default: all) in one plan.

    A stored layer with no remaining features is truncated. With ``recalculate=False``, stored
    layers instead keep their pieces, areas and shares and are rescored without any geometry
    processing, which is sufficient after a weight change.
    """
    features = study.features if layers is None else study.features_of(layers)
    layer_names, _ = run_concurrently(
        study.spark, lambda: distinct_names(features, "layer_name"), study.model.load
    )
    outputs = study.model.layer_outputs(layer_names)
    if recalculate:
        existing_outputs = _get_feature_derived_tables(workspace, *SCORED)
        outputs = {
            n: existing_outputs[n]
            for n in existing_outputs
            if layers is None or n in layers
        } | outputs
    return _calculate(study, workspace, outputs, recalculate, kinds, from_study=True)


def calculate_category(
    study: Study,
    workspace: Workspace,
    category: str,
    *,
    recalculate: bool = True,
    id_column: str = "fid",
    geometry_column: str = "geom",
    kinds: RuleKinds = BUILT_IN,
) -> DataFrame:
    """Calculate every input layer in a category."""
    study = study.with_feature_columns(id_column, geometry_column)
    study = bookkeeping.with_recorded_memberships(study, workspace)
    study.model.load()
    layers = study.model.layers_of(category)
    return calculate_layers(
        study, workspace, layers, recalculate=recalculate, kinds=kinds
    )


def _get_feature_derived_tables(
    workspace: Workspace, *families: str
) -> dict[str, list[str]]:
    """Return the table names of each stored layer derived from the study's features."""
    latest_entries = workspace.journal.latest(*families).values()
    return {
        entry.owner: entry.tables
        for entry in latest_entries
        if entry.basis.version is not None
    }


def _calculate(
    study: Study,
    workspace: Workspace,
    outputs: Outputs,
    recalculate: bool,
    kinds: RuleKinds,
    from_study: bool,
) -> DataFrame:
    reused_entries = {} if recalculate else workspace.journal.latest(*CUT)

    def build_lineage(layer: str) -> Lineage:
        if layer in reused_entries:
            return Lineage(reused_entries[layer].basis.version)
        rules_digest = (
            rule_ops.digest(study.model.rules_of([layer]), kinds)
            if recalculate
            else None
        )
        return Lineage(UNEDITED.version, rules_digest) if from_study else Lineage()

    def score_and_write() -> DataFrame:
        scored = compute_scored_pieces(study, workspace, outputs, kinds, reused_entries)
        lineage_by_layer = {layer: build_lineage(layer) for layer in outputs}
        return workspace.layers.replace(
            scored, outputs, study.lattice.srid, lineage_by_layer
        )

    features = study.features_of(outputs)
    stored, *_ = run_concurrently(
        study.spark,
        score_and_write,
        lambda: quarantine_unusable_inputs(
            study, workspace, outputs.keys() - reused_entries.keys()
        ),
        lambda: bookkeeping.register_tables(
            study, workspace, chain(*outputs.values()), features
        ),
        lambda: bookkeeping.report_unknown_rules(study, workspace, outputs, kinds),
    )
    return stored


def compute_scored_pieces(
    study: Study,
    workspace: Workspace,
    layers: Collection[str],
    kinds: RuleKinds,
    reused_entries: Mapping[str, JournalEntry],
    chosen: Sql = "true",
    retained_pieces: DataFrame | None = None,
) -> DataFrame:
    """Return the pieces of the given input layers with newly computed scores.

    These layers, and any whose geometries their rules reference, are read from the workspace if
    they are in ``reused_entries``. The rest are processed in one :func:`clip_and_measure` call.
    """
    rules = study.model.rules_of(layers)
    referenced_layers = rule_ops.second_layers(rules, kinds)
    required = {*layers, *referenced_layers}
    to_clip = sorted(required - reused_entries.keys())
    to_read = sorted(required & reused_entries.keys())

    def build_measured_pieces() -> DataFrame:
        dfs = (
            [clip_and_measure(study, to_clip, chosen, retained_pieces)]
            if to_clip or not to_read
            else []
        )
        if to_read:
            stored = workspace.read_layers(reused_entries[layer] for layer in to_read)
            dfs.append(overlay.with_feature_scores(stored, study.features_of(to_read)))
        return materialize(reduce(DataFrame.unionByName, dfs))

    pieces, lookup = run_concurrently(
        study.spark,
        build_measured_pieces,
        lambda: LayerLookup(study, workspace, referenced_layers, inputs_first=True),
    )
    gridded_scores = rule_ops.gridded_scores(lookup.pieces())
    scored = rule_ops.score_overlay(
        pieces, rules, gridded_scores, lookup.shaped, kinds, study.lattice
    )
    return scored.filter(is_in("origin_layer", layers))
