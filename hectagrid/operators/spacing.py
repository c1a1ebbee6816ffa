"""Select the highest-scoring cells as sites, subject to a minimum spacing."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hectagrid.execution import materialize
from hectagrid.functions.common import round_score, double
from hectagrid.operators.distance import cell_centres
from hectagrid.operators.tiles import TILE_KEY, with_halo

# Width of a tile and of its halo, in multiples of the spacing.
TILE_SPACINGS = 24
HALO_SPACINGS = 4


def select_spaced_sites(
    scored_cells: DataFrame,
    spacing: float,
    tile_spacings: int = TILE_SPACINGS,
    halo_spacings: int = HALO_SPACINGS,
) -> DataFrame:
    """Greedily select cells by descending ``total_score``, at least ``spacing`` apart.

    The result is identical to one sequential pass over the whole map. Each tile resolves the cells
    that depend on nothing beyond its halo; the few others are deferred to the next iteration.
    """
    size = tile_spacings * spacing
    halo = halo_spacings * spacing
    max_offset = double(size / 2 + halo - spacing)
    has_all_neighbours = " AND ".join(
        f"abs({axis} - (tile_{axis} + 0.5D) * {double(size)}) <= {max_offset}"
        for axis in "xy"
    )
    # Only the best cell at each centre can be selected, so deduplicate to avoid skewed tiles.
    candidates = (
        cell_centres(
            scored_cells, "total_score", f"-{round_score('total_score')} AS order"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY x, y ORDER BY order, square_id) AS place",
        )
        .where("place = 1")
        .selectExpr("* EXCEPT (place)", "false AS picked")
    )
    schema = candidates.schema

    def select_sites(tile: pd.DataFrame) -> pd.DataFrame:
        return _select_sites_in_tile(tile, spacing)[schema.names]

    selected_dfs = []
    while True:
        tiles = with_halo(candidates, "x", "y", size, halo).selectExpr(
            "*", f"is_own OR {has_all_neighbours} AS sees_all"
        )
        candidates = materialize(
            tiles.groupBy(TILE_KEY).applyInPandas(select_sites, schema)
        )
        selected_dfs.append(
            candidates.where("picked").select("square_id", "total_score")
        )
        if candidates.where("NOT picked").isEmpty():
            return reduce(DataFrame.union, selected_dfs)


def _select_sites_in_tile(tile: pd.DataFrame, spacing: float) -> pd.DataFrame:
    """Return newly selected or unresolved non-halo cells; previous selections take priority."""
    tile = tile.sort_values("x", ignore_index=True)
    x, y, already_selected, has_all_neighbours = (
        tile[name].to_numpy() for name in ("x", "y", "picked", "sees_all")
    )
    band_start = np.searchsorted(x, x - spacing)
    band_end = np.searchsorted(x, x + spacing, side="right")
    selected, blocked, deferred = np.zeros((3, len(tile)), dtype=bool)
    by_priority = tile.sort_values(
        ["picked", "order", "square_id"], ascending=[False, True, True]
    )
    for i in by_priority.index:
        if blocked[i]:
            continue
        band = slice(band_start[i], band_end[i])
        within_spacing = (x[band] - x[i]) ** 2 + (y[band] - y[i]) ** 2 < spacing**2
        selected[i] = already_selected[i] or (has_all_neighbours[i] and not deferred[i])
        (blocked if selected[i] else deferred)[band] |= within_spacing
    return tile.assign(picked=selected)[
        tile["is_own"] & ~already_selected & (selected | ~blocked)
    ]
