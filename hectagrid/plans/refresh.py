"""Refresh stored layers, overlays and category tables from a change feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hectagrid.execution import collect_bounded, materialize
from hectagrid.functions.common import Sql, is_in
from hectagrid.operators import edits as edit_ops
from hectagrid.operators import rules as rule_ops
from hectagrid.operators.overlay import ORIGIN_ALIASES, PIECE_ORIGIN_KEY
from hectagrid.operators.rules import BUILT_IN, RuleKinds
from hectagrid.operators.shapes import FEATURE_KEY
from hectagrid.operators.sieve import anti_join
from hectagrid.plans.bookkeeping import with_recorded_memberships
from hectagrid.plans.categories import write_categories
from hectagrid.plans.layers import compute_scored_pieces
from hectagrid.plans.lookup import LayerLookup, union_pieces
from hectagrid.sources.journal import Lineage, JournalEntry
from hectagrid.sources.keyed_table import KeyedTable
from hectagrid.sources.workspace import CUT, SCORED, Workspace
from hectagrid.study import Study

FEATURES_TABLE = "features"


def get_or_create_tracked_features(
    study: Study, workspace: Workspace, name: str = FEATURES_TABLE
) -> KeyedTable:
    """Return the workspace's editable copy of the input layers, creating it on first use."""
    table = KeyedTable(workspace, name, FEATURE_KEY)
    if not table.exists():
        table.upsert(edit_ops.with_tracking_columns(study.features))
    return table


def merge_edits(study: Study, workspace: Workspace, edits: DataFrame) -> DataFrame:
    """Upsert edits into the tracked features table and return the current features.

    The merge is idempotent. Edits may arrive out of order and across any number of runs.
    """
    table = get_or_create_tracked_features(study, workspace)
    version = table.version() + 1
    changed_features = edit_ops.get_changed_features(
        table.read(near=edits), edits, version
    )
    table.upsert(changed_features.drop("previous_geom"), version)
    return edit_ops.get_current_features(table.read())


def refresh_layers(
    study: Study, workspace: Workspace, edits: DataFrame, kinds: RuleKinds = BUILT_IN
) -> DataFrame:
    """Merge edits and incrementally update the stored layer tables to match a full recompute.

    The journal records the feature version each table was built from, so edits merged by other jobs
    are also picked up. Only features changed since that version are clipped again. A layer is
    rewritten only if it contains changed features, depends on a layer that does, or has changed
    rules. Returns the pieces of all layers.
    """
    features = merge_edits(study, workspace, edits)
    study = with_recorded_memberships(study, workspace).with_tables(
        layer_features=features
    )
    study.model.load()
    table = get_or_create_tracked_features(study, workspace)
    latest_versions = dict(
        collect_bounded(table.read().groupBy("layer_name").max("merged_in"), "layers")
    )
    outputs = study.model.layer_outputs(latest_versions)
    if stale_layers := _find_stale_layers(study, workspace, latest_versions, kinds):
        cut_entries = workspace.journal.latest(*CUT).values()
        version = table.version()
        versioned_entries = [
            e for e in cut_entries if e.owner in outputs and e.basis.version is not None
        ]
        current_entries = {
            e.owner: e
            for e in versioned_entries
            if e.basis.version >= latest_versions[e.owner]
        }
        stale_entries = {
            e.owner: e for e in versioned_entries if e.owner not in current_entries
        }
        is_changed = _is_changed_since(stale_entries)
        changed_keys = materialize(
            table.read().filter(is_changed).selectExpr(*ORIGIN_ALIASES)
        )
        unchanged_pieces = anti_join(
            workspace.read_layers(stale_entries.values()),
            changed_keys,
            PIECE_ORIGIN_KEY,
        )
        workspace.layers.replace(
            compute_scored_pieces(
                study,
                workspace,
                stale_layers,
                kinds,
                current_entries,
                is_changed,
                unchanged_pieces,
            ),
            study.model.layer_outputs(stale_layers),
            study.lattice.srid,
            {layer: Lineage(version, digest) for layer, digest in stale_layers.items()},
        )
    return workspace.layers.read(outputs)


def _find_stale_layers(
    study: Study,
    workspace: Workspace,
    latest_versions: Mapping[str, int],
    kinds: RuleKinds,
) -> dict[str, str]:
    """Map each layer whose tables are missing or stale to the digest of its current rules."""
    entries = workspace.journal.latest(*SCORED)
    stale_layers = {}
    for layer, tables in study.model.layer_outputs(latest_versions).items():
        rules, entry = study.model.rules_of([layer]), entries.get(layer)
        digest, dependencies = rule_ops.digest(rules, kinds), rule_ops.second_layers(
            rules, kinds
        )
        if (
            entry is None
            or (entry.tables, entry.basis.rules) != (tables, digest)
            or any(
                latest_versions.get(name, 0) > entry.basis.version
                for name in [layer, *dependencies]
            )
        ):
            stale_layers[layer] = digest
    return stale_layers


def _is_changed_since(entries: Mapping[str, JournalEntry]) -> Sql:
    """Build a predicate for features newer than their layer's journal entry, or without one."""
    layers_by_version: dict[int, list[str]] = {0: []}
    for layer, entry in entries.items():
        layers_by_version.setdefault(entry.basis.version, []).append(layer)
    unchanged_predicates = (
        f"merged_in <= {v:d} AND {is_in('layer_name', layers_by_version[v])}"
        for v in layers_by_version
    )
    return f"NOT ({' OR '.join(unchanged_predicates)})"


def refresh_categories(
    study: Study,
    workspace: Workspace,
    edits: DataFrame,
    *,
    include_delivered: bool = True,
    kinds: RuleKinds = BUILT_IN,
) -> DataFrame:
    """Run :func:`refresh_layers`, then rewrite and return all category tables.

    If ``include_delivered`` is false, only the input layers are aggregated.
    """
    pieces = refresh_layers(study, workspace, edits, kinds)
    study = with_recorded_memberships(study, workspace)
    categories = list(study.model.categories)
    if include_delivered:
        member_layers = study.model.layers_of(*categories)
        pieces = union_pieces(
            pieces,
            LayerLookup(study, workspace, member_layers, inputs_first=True).pieces(),
        )
    return write_categories(study, workspace, categories, pieces)
