"""Compute the least-cost distance from every cell to its nearest source cell."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hectagrid.execution import materialize
from hectagrid.functions.common import double, named
from hectagrid.lattice import Lattice
from hectagrid.operators.grid import POSITION_COLUMNS
from hectagrid.operators.joins import lookup_join
from hectagrid.operators.selection import compute_available_area
from hectagrid.operators.tiles import TILE_KEY, with_halo, with_tile

TILE_SQUARES = 128

_POSITION_SCHEMA = "grid_col bigint, grid_row bigint, toll double, exit_cost double"
_NEIGHBOUR_OFFSETS = "inline(array(struct(1, 0), struct(-1, 0), struct(0, 1), struct(0, -1))) AS (east, north)"


def build_friction_surface(
    cells: DataFrame,
    obstacles: DataFrame,
    sources: DataFrame,
    lattice: Lattice,
    penalty: float,
) -> DataFrame:
    """Return cells with ``is_source`` and ``friction``: 1 + ``penalty`` * obstacle coverage."""
    source_flags = sources.selectExpr("square_id", "true AS is_source").distinct()
    return (
        cells.join(compute_available_area(obstacles, lattice), "square_id", "left")
        .join(source_flags, "square_id", "left")
        .selectExpr(
            "square_id",
            *POSITION_COLUMNS,
            f"1 + {double(penalty)} * (coalesce(area, 0D) / {lattice.square_area}) AS friction",
            "coalesce(is_source, false) AS is_source",
        )
    )


def with_route_cost(
    surface: DataFrame, lattice: Lattice, tile_squares: int = TILE_SQUARES
) -> DataFrame:
    """Add ``cost``, the minimum path cost to a source, or null if no source is reachable.

    A step between edge-adjacent cells costs its length times their mean friction. Each tile is
    solved together with its halo, then recomputed for as long as a neighbouring tile can lower
    the cost of any of its positions.
    """
    surface = materialize(surface)
    half_step_cost = f"{double(lattice.size / 2)} * friction"
    # toll is the cost of crossing a position; exit_cost is the minimum path cost on leaving it.
    positions = surface.groupBy(*POSITION_COLUMNS).agg(
        *named(
            toll=f"2 * min({half_step_cost})",
            exit_cost=f"min(if(is_source, {half_step_cost}, double('Infinity')))",
        )
    )

    def expand_to_tiles(df: DataFrame) -> DataFrame:
        return with_halo(df, *POSITION_COLUMNS, tile_squares, max(tile_squares // 4, 1))

    def relax_tiles(tiles: DataFrame) -> DataFrame:
        return tiles.groupBy(TILE_KEY).applyInPandas(_relax_tile, _POSITION_SCHEMA)

    positions = materialize(relax_tiles(expand_to_tiles(positions)))
    while not (
        stale_tiles := materialize(_find_improvable_tiles(positions, tile_squares))
    ).isEmpty():
        unchanged = with_tile(positions, *POSITION_COLUMNS, tile_squares).join(
            stale_tiles, TILE_KEY, "left_anti"
        )
        updated = relax_tiles(
            expand_to_tiles(positions).join(stale_tiles, TILE_KEY, "left_semi")
        )
        positions = materialize(updated.unionByName(unchanged.drop(*TILE_KEY)))
    entry_costs = (
        _compute_entry_costs(positions)
        .groupBy(*POSITION_COLUMNS)
        .agg(*named(entry_cost="min(offer)"))
    )
    return lookup_join(surface, entry_costs, POSITION_COLUMNS).selectExpr(
        *surface.columns, f"if(is_source, 0D, entry_cost + {half_step_cost}) AS cost"
    )


def _compute_entry_costs(positions: DataFrame) -> DataFrame:
    """Return the cost of entering each position from each neighbour with a finite exit cost."""
    return (
        positions.where("exit_cost < double('Infinity')")
        .selectExpr("*", _NEIGHBOUR_OFFSETS)
        .select(
            *named(
                grid_col="grid_col + east",
                grid_row="grid_row + north",
                offer="exit_cost",
            )
        )
    )


def _find_improvable_tiles(positions: DataFrame, tile_squares: int) -> DataFrame:
    boundary = positions.where(
        " OR ".join(
            f"pmod({axis} + 1, {tile_squares}) < 2" for axis in POSITION_COLUMNS
        )
    )
    improvable = boundary.join(
        _compute_entry_costs(boundary), list(POSITION_COLUMNS)
    ).where("offer + toll < exit_cost")
    return (
        with_tile(improvable, *POSITION_COLUMNS, tile_squares)
        .select(TILE_KEY)
        .distinct()
    )


def _relax_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Relax exit costs on a raster of one tile and its halo until they converge."""
    indices = tuple(
        tile[axis].to_numpy() - tile[axis].min() + 1 for axis in POSITION_COLUMNS
    )
    traversal_cost, cost = np.full(
        (2, indices[0].max() + 2, indices[1].max() + 2), np.inf
    )
    traversal_cost[indices], cost[indices] = tile["toll"], tile["exit_cost"]
    interior = np.s_[1:-1, 1:-1]
    while True:
        neighbour_costs = (
            cost[:-2, 1:-1],
            cost[2:, 1:-1],
            cost[1:-1, :-2],
            cost[1:-1, 2:],
        )
        candidate_cost = np.minimum.reduce(neighbour_costs) + traversal_cost[interior]
        if not (candidate_cost < cost[interior]).any():
            break
        cost[interior] = np.minimum(cost[interior], candidate_cost)
    return tile.assign(exit_cost=cost[indices]).loc[
        tile["is_own"], [*POSITION_COLUMNS, "toll", "exit_cost"]
    ]
