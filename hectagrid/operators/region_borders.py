"""Polygonize each region of squares into a single polygon with holes."""

from collections.abc import Hashable, Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType

from hectagrid.execution import materialize
from hectagrid.functions.common import Sql, double, let, named
from hectagrid.functions.geometry import make_geometry, vertex
from hectagrid.lattice import Lattice
from hectagrid.operators.grid import POSITION_COLUMNS
from hectagrid.operators.tiles import TILE_KEY, with_tile

TILE_SQUARES = 128

# Mask bit for each of the four squares around a lattice point, keyed by (east, north).
_QUADRANT_BITS = {(-1, -1): 1, (1, -1): 2, (-1, 1): 4, (1, 1): 8}

# A turn (boundary corner) is keyed by its point and horizontal edge direction, sorted row-major.
_TURN_TYPE = pa.struct({"y": pa.int64(), "x": pa.int64(), "east": pa.int32()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "region_id": pa.string(),
        "first": _TURN_TYPE,
        "next": _TURN_TYPE,
        "turns": pa.list_(_TURN_TYPE),
    }
)


def build_region_polygons(members: DataFrame, lattice: Lattice) -> DataFrame:
    """Build each region's ``geom`` from full squares, with ``area``, ``perimeter`` and ``holes``.

    The squares around a lattice point determine whether the boundary turns there. Turns are
    chained into segments per tile, so the per-region step only has to order the segments.
    """
    quadrants = ", ".join(
        f"struct({e}, {n}, {bit})" for (e, n), bit in _QUADRANT_BITS.items()
    )
    points = materialize(
        members.selectExpr(
            "region_id", *POSITION_COLUMNS, f"inline(array({quadrants})) AS (e, n, bit)"
        )
        .groupBy(
            "region_id",
            *named(x="grid_col + bigint(e < 0)", y="grid_row + bigint(n < 0)"),
        )
        .agg(*named(mask="bit_or(bit)"))
    )
    edge_count = f"int({_has_quadrant(1, 1)} != {_has_quadrant(1, -1)}) + int({_has_quadrant(1, 1)} != {_has_quadrant(-1, 1)})"
    region_stats = points.groupBy("region_id").agg(
        *named(
            area=f"count_if({_has_quadrant(1, 1)}) * {lattice.square_area}",
            perimeter=f"sum({edge_count}) * {double(lattice.size)}",
        )
    )
    ring_turns = "flatten(transform(ring, number -> stretches[number].turns))"
    closed_ring = let("turns", ring_turns, "array_append(turns, turns[0])")
    vertices = f"transform({closed_ring}, turn -> {vertex(lattice.x('turn.x'), lattice.y('turn.y'))})"
    geom = make_geometry(
        "'Polygon'", lattice.srid, f"array(transform(rings, ring -> {vertices}))"
    )
    polygons = (
        with_tile(_link_turns(points), "turn.x", "turn.y", TILE_SQUARES)
        .groupBy(TILE_KEY)
        .applyInArrow(_trace_tile_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .groupBy("region_id")
        .agg(*named(stretches="sort_array(collect_list(struct(first, next, turns)))"))
        .withColumn("rings", _assemble_rings("stretches.first", "stretches.next"))
        .selectExpr("region_id", "bigint(size(rings) - 1) AS holes", f"{geom} AS geom")
    )
    return region_stats.join(polygons, "region_id")


def _link_turns(points: DataFrame) -> DataFrame:
    """Link each boundary ``turn`` to the ``next`` one, keeping the region on the left."""

    def adjacent_turn(partition_col: str, order_col: str, direction_col: str) -> Sql:
        window = f"OVER (PARTITION BY region_id, {partition_col} ORDER BY {order_col}, {direction_col})"
        return f"if({direction_col} > 0, lead(turn) {window}, lag(turn) {window})"

    turns = ", ".join(_turn_around(*quadrant) for quadrant in _QUADRANT_BITS)
    next_turn = f"if(leaves_level, {adjacent_turn('y', 'x', 'east')}, {adjacent_turn('x', 'y', 'north')})"
    return (
        points.selectExpr("*", f"inline(array_compact(array({turns})))")
        .selectExpr("*", "struct(y, x, east) AS turn")
        .selectExpr("region_id", "turn", f"{next_turn} AS next")
    )


def _has_quadrant(east: int, north: int) -> Sql:
    return f"((mask & {_QUADRANT_BITS[east, north]}) > 0)"


def _turn_around(east: int, north: int) -> Sql:
    """Return SQL for the boundary turn around one quadrant of a lattice point, null if none.

    Where the region touches itself diagonally, the boundary turns around the two exterior squares.
    This prevents self-touching rings.
    """
    is_convex = f"mask = {_QUADRANT_BITS[east, north]}"
    is_concave = f"NOT {_has_quadrant(east, north)} AND {_has_quadrant(-east, north)} AND {_has_quadrant(east, -north)}"
    exits_horizontally = f"{_has_quadrant(east, north)} = {east == north}"
    turn = f"struct({east} AS east, {north} AS north, {exits_horizontally} AS leaves_level)"
    return f"if({is_convex} OR {is_concave}, {turn}, NULL)"


def _trace_tile_segments(turns: pa.Table) -> pa.Table:
    """Chain a tile's turns into segments. A ring's lowest corner always starts a segment."""
    turns = turns.sort_by(
        [(f".turn.{axis}", "ascending") for axis in ("y", "x", "east")]
    )
    turn_keys, next_keys = (
        zip(
            turns["region_id"].to_pylist(),
            *(field.to_pylist() for field in turns[name].flatten()),
        )
        for name in ("turn", "next")
    )
    chains = _trace_chains(turn_keys, next_keys)
    indices = pa.array(chains)
    ordered_turns = turns["turn"].take(indices.values).combine_chunks()
    first_turns = turns.take([chain[0] for chain in chains])
    segments = {
        "region_id": first_turns["region_id"],
        "first": first_turns["turn"],
        "next": turns["next"].take([chain[-1] for chain in chains]),
        "turns": pa.ListArray.from_arrays(indices.offsets, ordered_turns),
    }
    return pa.table(segments).cast(_SEGMENT_SCHEMA)


@pandas_udf(ArrayType(ArrayType(IntegerType())))
def _assemble_rings(firsts: pd.Series, nexts: pd.Series) -> pd.Series:
    """Return each region's rings as segment indices. The lowest segment is on the exterior ring."""

    def to_keys(turns: Iterable[dict]) -> list[tuple]:
        return [tuple(turn.values()) for turn in turns]

    return pd.Series(map(_trace_chains, map(to_keys, firsts), map(to_keys, nexts)))


def _trace_chains(
    keys: Iterable[Hashable], following: Iterable[Hashable]
) -> list[list[int]]:
    """Build index chains by following links from each unvisited key to a missing or visited one."""
    index_by_key = {key: index for index, key in enumerate(keys)}
    successors = {index: index_by_key.get(key) for index, key in enumerate(following)}
    chains = []
    for index in range(len(successors)):
        chain = []
        while index in successors:
            chain.append(index)
            index = successors.pop(index)
        chains += [chain] if chain else []
    return chains
