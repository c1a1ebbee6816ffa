"""Find the nearest feature for every cell, with no limit on the distance.

Cell centres and edges are each indexed in a tile pyramid. A top-down search prunes the edge tiles
that cannot contain the nearest edge for any cell in a cell tile. The cost scales with the number
of cells and edges, not with their product or the distance between them.
"""

import math

from pyspark.sql import DataFrame

from hectagrid.execution import create_local_df, materialize, materialize_all
from hectagrid.functions.common import to_column_exprs, double, named
from hectagrid.functions.edges import winding_number_term, distance_to_point, edge_box
from hectagrid.functions.geometry import BOUNDS, Box, is_polygon, norm
from hectagrid.lattice import Lattice
from hectagrid.operators.distance import cell_centres
from hectagrid.operators.grid import Grid
from hectagrid.operators.joins import lookup_join
from hectagrid.operators.overlay import join_strips_to_cells
from hectagrid.operators.shapes import build_outlines, select_usable_features
from hectagrid.operators.tiles import TILE_KEY

# Distances that differ by at most this many metres are treated as ties.
TIE_TOLERANCE = 1e-6
LEAF_SQUARES = 3
FAN_OUT = 5

_CELLS = Box.named("cell_")
_EDGES = Box.named("edge_")
_CELL_TILE_KEY = ["cell_tile_x", "cell_tile_y"]
_EDGE_TILE_KEY = ["edge_tile_x", "edge_tile_y"]
_PRUNING_TOLERANCE = double(2 * TIE_TOLERANCE)


def find_nearest_features(layer: DataFrame, grid: Grid) -> DataFrame:
    """Return ``nearest_fid`` and ``distance_m`` for each cell centre. Ties use the lowest fid."""
    distinct_edges = (
        build_outlines(select_usable_features(layer, grid.lattice.srid, "fid"))
        .selectExpr("fid", "inline(edges)")
        .groupBy("x0", "y0", "x1", "y1")
        .agg(*named(fid="min(fid)", bounds_ground="bool_or(side != 0)"))
        .selectExpr(
            "fid", "bounds_ground", "x0 AS x", "y0 AS y", "struct(x0, y0, x1, y1) AS e"
        )
    )
    centres, edges = materialize_all(cell_centres(grid.cells), distinct_edges)
    min_x, min_y, span, has_polygons = (
        edges.unionByName(centres, allowMissingColumns=True)
        .selectExpr(
            "coalesce(min(x), 0)",
            "coalesce(min(y), 0)",
            "greatest(max(x) - min(x), max(y) - min(y), 0)",
            "bool_or(bounds_ground)",
        )
        .first()
    )
    leaf_lattice = Lattice(min_x, min_y, LEAF_SQUARES * grid.lattice.size)
    num_levels = math.ceil(math.log(span / leaf_lattice.size + 2, FAN_OUT))
    distances = _compute_edge_distances(centres, edges, leaf_lattice, num_levels)
    if has_polygons:
        distances = distances.unionByName(_find_centres_in_polygons(layer, grid))
    feature_distances = materialize(
        distances.groupBy("square_id", "fid").agg(*named(distance="min(distance)"))
    )
    min_distances = feature_distances.groupBy("square_id").agg(
        *named(distance_m="min(distance)")
    )
    nearest = (
        lookup_join(feature_distances, min_distances, "square_id", "inner")
        .filter(f"distance <= distance_m + {double(TIE_TOLERANCE)}")
        .groupBy("square_id")
        .agg(*named(nearest_fid="min(fid)", distance_m="min(distance)"))
    )
    return centres.select("square_id").join(nearest, "square_id", "left")


def _compute_edge_distances(
    centres: DataFrame, edges: DataFrame, leaf_lattice: Lattice, num_levels: int
) -> DataFrame:
    """Compute the ``distance`` from each centre to its candidate nearest edges."""
    cell_leaves, edge_leaves = materialize_all(
        _summarise_tiles(
            centres.selectExpr("*", *Box.at("x", "y").columns()), leaf_lattice
        ),
        _summarise_tiles(edges.selectExpr("*", *edge_box("e").columns()), leaf_lattice),
    )
    key_schema = ", ".join(f"{key} bigint" for key in _CELL_TILE_KEY + _EDGE_TILE_KEY)
    pairs = create_local_df(
        centres.sparkSession, [(0, 0, 0, 0, math.inf)], f"{key_schema}, reach double"
    )
    for level in reversed(range(num_levels)):
        tiles = (
            _summarise_tiles(df, leaf_lattice, FAN_OUT**level)
            for df in (cell_leaves, edge_leaves)
        )
        pairs = _refine_tile_pairs(pairs.drop(*_CELLS, "known_x", "known_y"), *tiles)

    def with_tile_key(df: DataFrame, prefix: str) -> DataFrame:
        column = leaf_lattice.column("x")
        row = leaf_lattice.row("y")
        return df.selectExpr(
            "*", f"{column} AS {prefix}_tile_x", f"{row} AS {prefix}_tile_y"
        )

    return (
        pairs.join(with_tile_key(edges, "edge").drop("x", "y"), _EDGE_TILE_KEY)
        .filter(f"{_CELLS.distance(edge_box('e'))} <= reach")
        .join(with_tile_key(centres, "cell"), _CELL_TILE_KEY)
        .selectExpr("*", f"{distance_to_point('e', 'x', 'y')} AS distance")
        .filter(
            f"distance <= {norm('x - known_x', 'y - known_y')} + {_PRUNING_TOLERANCE}"
        )
        .select("square_id", "fid", "distance")
    )


def _summarise_tiles(df: DataFrame, leaf_lattice: Lattice, width: int = 1) -> DataFrame:
    """Return the bounding box and most central ``x``, ``y`` per tile, ``width`` leaves wide."""
    column = f"{leaf_lattice.column('x')} div {width}"
    row = f"{leaf_lattice.row('y')} div {width}"
    centre_distance = norm(
        f"x - {leaf_lattice.x(f'({column} + 0.5D) * {width}')}",
        f"y - {leaf_lattice.y(f'({row} + 0.5D) * {width}')}",
    )
    central_point = {axis: f"min_by({axis}, off_centre)" for axis in "xy"}
    return (
        df.withColumns(
            to_column_exprs(tile_x=column, tile_y=row, off_centre=centre_distance)
        )
        .groupBy(TILE_KEY)
        .agg(*named(**central_point, **Box.named().extent._asdict()))
    )


def _refine_tile_pairs(
    pairs: DataFrame, cell_tiles: DataFrame, edge_tiles: DataFrame
) -> DataFrame:
    """Expand tile pairs into child pairs and prune those that cannot contain a nearest edge.

    The distance to any point on the layer is an upper bound on the distance to the layer.
    ``reach`` is the tile's tightest such bound, given by the point ``known_x``, ``known_y``.
    """

    def key_by_parent(tiles: DataFrame, prefix: str) -> DataFrame:
        return tiles.selectExpr(
            *(f"{name} div {FAN_OUT} AS {prefix}_{name}" for name in TILE_KEY),
            *(f"{name} AS next_{prefix}_{name}" for name in TILE_KEY),
            *(f"{name} AS {prefix}_{name}" for name in ("x", "y", *BOUNDS)),
        )

    max_distance = norm(
        "greatest(cell_xmax - edge_x, edge_x - cell_xmin)",
        "greatest(cell_ymax - edge_y, edge_y - cell_ymin)",
    )
    within_bound = f"{_CELLS.distance(_EDGES)} <= reach"
    tile_window = "OVER (PARTITION BY next_cell_tile_x, next_cell_tile_y)"
    return (
        pairs.join(key_by_parent(cell_tiles, "cell"), _CELL_TILE_KEY)
        .join(key_by_parent(edge_tiles, "edge"), _EDGE_TILE_KEY)
        .filter(within_bound)
        .selectExpr(
            *(f"next_{key} AS {key}" for key in _CELL_TILE_KEY + _EDGE_TILE_KEY),
            *_CELLS,
            *_EDGES,
            f"min({max_distance}) {tile_window} + {_PRUNING_TOLERANCE} AS reach",
            *(
                f"min_by(edge_{axis}, {max_distance}) {tile_window} AS known_{axis}"
                for axis in "xy"
            ),
        )
        .filter(within_bound)
        .drop(*_EDGES)
    )


def _find_centres_in_polygons(layer: DataFrame, grid: Grid) -> DataFrame:
    """Return a distance of 0 for each cell centre inside a polygon."""
    x, y = Box.named().centre_x, Box.named().centre_y
    winding_number = (
        f"aggregate(edges, 0D, (sum, e) -> sum + {winding_number_term('e', x, y)})"
    )
    in_slice = f"{x} >= slice_xmin AND {x} < slice_xmax AND {y} BETWEEN slice_ymin AND slice_ymax"
    polygons = build_outlines(
        select_usable_features(layer.filter(is_polygon()), grid.lattice.srid, "fid")
    )
    return (
        join_strips_to_cells(polygons, grid)
        .filter(f"{in_slice} AND {winding_number} > 0")
        .selectExpr("square_id", "fid", "0D AS distance")
    )
