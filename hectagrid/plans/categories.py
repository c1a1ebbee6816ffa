"""Write one table per category and the combined map of the included categories."""

import json
import logging
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from hectagrid.execution import run_concurrently, create_local_df
from hectagrid.functions.common import is_in
from hectagrid.functions.geometry import Box, box_to_polygon
from hectagrid.operators import rollup
from hectagrid.operators.catalog import COMBINED_TABLE
from hectagrid.plans.bookkeeping import register_tables, with_recorded_memberships
from hectagrid.plans.lookup import LayerLookup
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study

MISSING_LAYERS_REPORT = "reports/missing_layers"

log = logging.getLogger(__name__)


def _resolve_layers_and_report_missing(
    study: Study, workspace: Workspace, layers: Mapping[str, Sequence[str]]
) -> LayerLookup:
    """Resolve each category's layers and report those with no pieces to aggregate."""
    lookup = LayerLookup(study, workspace, chain(*layers.values()))
    if uncalculated := lookup.uncalculated():
        log.warning(
            "not calculated yet, and so left out of the sums: %s",
            ", ".join(uncalculated),
        )
    missing = [
        (
            category,
            layer,
            "not_calculated" if layer in uncalculated else "unknown_layer",
        )
        for category, members in layers.items()
        for layer in members
        if layer in lookup.shaped
    ]
    schema = "category_name string, layer_name string, problem string"
    report = create_local_df(study.spark, missing, schema)
    workspace.replace_rows(
        MISSING_LAYERS_REPORT, report, outdated=is_in("category_name", layers)
    )
    return lookup


def rebuild_categories(
    study: Study,
    workspace: Workspace,
    categories: Sequence[str] | None = None,
    pieces: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the given categories' tables (default: all) and register them in the catalog."""
    study = with_recorded_memberships(study, workspace)
    names = list(study.model.categories) if categories is None else categories
    if unknown := [name for name in names if name not in study.model.categories]:
        raise ValueError(f"the model has no category {', '.join(unknown)}")
    tables = chain(*study.model.category_outputs(names).values())
    stored, _ = run_concurrently(
        study.spark,
        lambda: write_categories(study, workspace, names, pieces),
        lambda: register_tables(study, workspace, tables),
    )
    return stored


def write_categories(
    study: Study,
    workspace: Workspace,
    categories: Sequence[str],
    pieces: DataFrame | None = None,
    *,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Overwrite only the given categories' tables with their aggregated pieces.

    By default each layer uses its latest scored output in this workspace, falling back to its
    delivered pieces; layers with neither are reported. Layers in ``leave_out`` are excluded and
    can be merged later with :func:`add_layer`.
    """
    layers = {
        name: [layer for layer in study.model.layers_of(name) if layer not in leave_out]
        for name in categories
    }
    if pieces is None:
        lookup = _resolve_layers_and_report_missing(study, workspace, layers)
        pieces = lookup.pieces()
        layers = {
            name: sorted({*members} - {*lookup.shaped})
            for name, members in layers.items()
        }
    included_pieces = pieces.filter(f"NOT {is_in('origin_layer', leave_out)}")
    sums = study.grid.with_bounds(
        rollup.aggregate_categories(included_pieces, study.model, categories)
    )
    shares = rollup.with_shares(sums, study.lattice, by=["category_name"])
    return _write_category_tables(study, workspace, shares, layers)


def add_layer(
    study: Study,
    workspace: Workspace,
    category: str,
    layer: str,
    pieces: DataFrame | None = None,
) -> DataFrame:
    """Upsert one layer into a stored category table without rereading the other layers.

    The table tracks its source layers, so merging the same layer again is a no-op.
    Returns the resulting rows, each with its change type in ``change``.
    """
    stored = workspace.categories.read(study.model.category_outputs([category]))
    first_row = stored.select("summed_from").first()
    source_layers = json.loads(first_row.summed_from) if first_row else []
    if layer in source_layers:
        return stored.withColumn("change", lit("kept"))
    if pieces is None:
        lookup = LayerLookup(study, workspace, [layer])
        lookup.require_pieces()
        pieces = lookup.pieces()
    new_pieces = pieces.filter(col("origin_layer") == layer)
    sums = rollup.upsert_category_sums(stored, new_pieces).withColumn(
        "category_name", lit(category)
    )
    merged = rollup.with_shares(study.grid.with_bounds(sums), study.lattice)
    _write_category_tables(
        study, workspace, merged, {category: [*source_layers, layer]}
    )
    return merged


def _write_category_tables(
    study: Study,
    workspace: Workspace,
    shares: DataFrame,
    layers: Mapping[str, Sequence[str]],
) -> DataFrame:
    sources = create_local_df(
        study.spark,
        [(category, json.dumps(sorted(names))) for category, names in layers.items()],
        "category_name string, summed_from string",
    )
    return workspace.categories.replace(
        rollup.with_average_score(shares).join(broadcast(sources), "category_name"),
        study.model.category_outputs(layers),
        study.lattice.srid,
    )


def combine_categories(study: Study, workspace: Workspace) -> DataFrame:
    """Overwrite the combined map with the sum of the included categories' stored tables."""
    tables = workspace.categories.read(
        study.model.category_outputs(study.model.included)
    )

    def write_combined_map() -> DataFrame:
        polygon = expr(box_to_polygon(Box.named(), study.lattice.srid))
        combined = rollup.combine_categories(tables, study.lattice).withColumn(
            "geom", polygon
        )
        return workspace.replace(COMBINED_TABLE, combined)

    stored, _ = run_concurrently(
        study.spark,
        write_combined_map,
        lambda: register_tables(study, workspace, [COMBINED_TABLE]),
    )
    return stored
