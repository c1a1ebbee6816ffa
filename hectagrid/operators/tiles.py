"""Partition rows into square tiles, each with a halo of nearby rows from neighbouring tiles."""

from pyspark.sql import DataFrame

from hectagrid.functions.common import Sql, double, floor_div

TILE_KEY = ["tile_x", "tile_y"]


def with_tile(rows: DataFrame, x: Sql, y: Sql, size: float) -> DataFrame:
    """Add the ``tile_x`` and ``tile_y`` of the tile that contains each row."""
    tile_exprs = (
        f"{floor_div(coord, double(size))} AS {name}"
        for coord, name in zip((x, y), TILE_KEY)
    )
    return rows.selectExpr("*", *tile_exprs)


def with_halo(rows: DataFrame, x: Sql, y: Sql, size: float, halo: float) -> DataFrame:
    """Replicate each row to every tile within ``halo``; ``is_own`` flags its containing tile."""
    tile_size, margin = double(size), double(halo)
    for coord, name in zip((x, y), TILE_KEY):
        first = floor_div(f"{coord} - {margin}", tile_size)
        last = floor_div(f"{coord} + {margin}", tile_size)
        rows = rows.selectExpr("*", f"explode(sequence({first}, {last})) AS {name}")
    is_own = (
        f"tile_x = {floor_div(x, tile_size)} AND tile_y = {floor_div(y, tile_size)}"
    )
    return rows.selectExpr("*", f"{is_own} AS is_own")
