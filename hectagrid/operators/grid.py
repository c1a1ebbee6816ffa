"""Validate, generate and index the grid that all layers are clipped to."""

import threading
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, struct

from hectagrid.execution import materialize
from hectagrid.functions.common import (
    Sql,
    to_column_exprs,
    floor_div,
    named,
    evaluate_once,
)
from hectagrid.functions.geometry import (
    BOUNDS,
    Box,
    bounds,
    is_non_empty,
    is_polygon,
    is_usable,
    box_to_polygon,
    vertices,
)
from hectagrid.lattice import Lattice
from hectagrid.operators.joins import lookup_join

POSITION_COLUMNS = ("grid_col", "grid_row")
CELL_COLUMNS = ("square_id", *BOUNDS)

# Shapes and cells are joined on buckets one lattice column wide and this many rows high.
BLOCK_ROWS = 8
BUCKET_KEY = ("strip", "block")
# Bounds of a slice: the part of a cell that lies in one bucket.
SLICE_BOX = Box.named("slice_")

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_SLICE = 96


def block_index(y: Sql, lattice: Lattice) -> Sql:
    """Return the index of the block of rows that contains ``y``."""
    return floor_div(lattice.row(y), BLOCK_ROWS)


def block_bottom(block: Sql, lattice: Lattice) -> Sql:
    """Return the minimum y coordinate of a block of rows."""
    return lattice.y(f"({block}) * {BLOCK_ROWS}")


class GridIndex(NamedTuple):
    """A grid's slices and the metadata collected while building them.

    ``on_grid`` tests whether a bucket lies within the grid's extent. A cell is *split* if it has
    several slices, and *odd* (irregular) unless it is exactly one lattice square.

    The last two tables exist only if the grid is too large to broadcast and its odd cells are not.
    ``slots`` looks up a slice's cell by ``strip``, ``slot`` (a row) and ``odd_id`` (null for a full
    square). ``odd_slices`` lists the slices of odd cells per bucket, if there are any.
    """

    slices: DataFrame
    on_grid: Sql
    has_split_cells: bool
    slots: DataFrame | None
    odd_slices: DataFrame | None


class Grid:
    """Cells with ``square_id``, bounds and position, and the lattice used to index them.

    Cells may be any axis-aligned rectangles, with gaps and overlaps. Clipping is fastest when they
    align with the lattice.
    """

    def __init__(
        self,
        cells: DataFrame,
        lattice: Lattice,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        self.cells = cells
        self.lattice = lattice
        self.max_broadcast_bytes = max_broadcast_bytes
        self._index: GridIndex | None = None
        self._lock = threading.Lock()

    def slices(self) -> DataFrame:
        """Return one row per cell and bucket (``strip``, ``block``), ready to join to shapes.

        ``slice_xmin`` to ``slice_ymax`` bound the cell's part in that bucket. The first
        call materializes the cells for reuse and checks whether they are small enough to broadcast.
        """
        return self.index().slices

    def index(self) -> GridIndex:
        """Return the cached :meth:`slices` and the metadata used to choose a clipping strategy."""
        with self._lock:
            if self._index is None:
                self._index = self._build_index()
            return self._index

    def with_bounds(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join cell bounds on ``square_id``; by default, unmatched rows get nulls."""
        return df.join(self.cells.select("square_id", *BOUNDS), "square_id", how)

    def _build_index(self) -> GridIndex:
        lattice = self.lattice
        first_strip = lattice.column("xmin")
        strips = f"sequence({first_strip}, greatest({lattice.column_before('xmax')}, {first_strip}))"
        first_block = block_index("ymin", lattice)
        last_block = f"greatest({floor_div(lattice.row_before('ymax'), BLOCK_ROWS)}, {first_block})"
        blocks = f"sequence({first_block}, {last_block})"
        slice_count = f"size({strips}) * size({blocks})"
        estimated_bytes = (
            f"(octet_length(square_id) + {_BYTES_PER_SLICE}L) * {slice_count}"
        )
        square = lattice.square(first_strip, lattice.row("ymin"))
        is_split = f"(size({strips}) > 1 OR size({blocks}) > 1)"
        is_irregular = " OR ".join(
            [*(f"{a} != {b}" for a, b in zip(BOUNDS, square)), is_split]
        )
        self.cells = materialize(self.cells)
        stats = self.cells.selectExpr(
            f"sum({estimated_bytes})",
            f"sum(if({is_irregular}, {estimated_bytes}, 0))",
            f"count_if({is_split})",
            f"min({first_strip})",
            f"max({lattice.column('xmax')})",
            f"min({first_block})",
            f"max({last_block})",
        )
        (
            total_bytes,
            irregular_bytes,
            split_count,
            min_strip,
            max_strip,
            min_block,
            max_block,
        ) = (n or 0 for n in stats.first())
        # This predicate holds for every slice, but the optimizer propagates it across the join to
        # the shapes, so strips outside the grid are neither built nor shuffled.
        on_grid = f"strip BETWEEN {min_strip} AND {max_strip} AND block BETWEEN {min_block} AND {max_block}"
        slices = (
            self.cells.selectExpr("square_id", *BOUNDS, f"explode({strips}) AS strip")
            .selectExpr(
                "*",
                f"greatest(xmin, {lattice.x('strip')}) AS slice_xmin",
                f"least(xmax, {lattice.x('strip + 1')}) AS slice_xmax",
                f"explode({blocks}) AS block",
            )
            .filter(on_grid)
            .selectExpr(
                "*",
                f"greatest(ymin, {block_bottom('block', lattice)}) AS slice_ymin",
                f"least(ymax, {block_bottom('block + 1', lattice)}) AS slice_ymax",
            )
        )
        slots = slices.selectExpr(
            "*",
            f"if({is_irregular}, block * {BLOCK_ROWS}, {lattice.row('ymin')}) AS slot",
            f"if({is_irregular}, square_id, NULL) AS odd_id",
        )
        slice_list = collect_list(struct("slot", "odd_id", *SLICE_BOX)).alias("odd")
        irregular_slices = (
            slots.filter("odd_id IS NOT NULL").groupBy(*BUCKET_KEY).agg(slice_list)
        )
        broadcast_irregular_only = (
            irregular_bytes <= self.max_broadcast_bytes < total_bytes
        )
        return GridIndex(
            slices=slices.hint(
                "broadcast" if total_bytes <= self.max_broadcast_bytes else "merge"
            ),
            on_grid=on_grid,
            has_split_cells=split_count > 0,
            slots=(
                slots.select("strip", "slot", "odd_id", *CELL_COLUMNS)
                if broadcast_irregular_only
                else None
            ),
            odd_slices=(
                materialize(irregular_slices)
                if broadcast_irregular_only and irregular_bytes
                else None
            ),
        )


def _with_geometry_error(grid_rows: DataFrame, srid: int) -> DataFrame:
    """Return each row's ``fid``, ``square_id``, bounds and row-level error (``fault``), if any."""
    ring = "get(get(geom.components, 0), 0)"
    # (x0, y0) and (x2, y2) are opposite corners; the ring may have either winding order.
    corners = {
        f"{axis}{i}": f"get({ring}, {i}).{axis}" for axis in "xy" for i in (0, 2)
    }
    is_rectangle = f"""{is_polygon()}
        AND size(geom.components) = 1 AND size(get(geom.components, 0)) = 1
        AND x0 != x2 AND y0 != y2
        AND (xs = array(x0, x2, x2, x0, x0) AND ys = array(y0, y0, y2, y2, y0)
             OR xs = array(x0, x0, x2, x2, x0) AND ys = array(y0, y2, y2, y0, y0))"""
    box = Box("least(x0, x2)", "least(y0, y2)", "greatest(x0, x2)", "greatest(y0, y2)")
    error_code = f"""CASE WHEN square_id IS NULL THEN 'no_id'
                     WHEN NOT {is_non_empty()} THEN 'no_geometry'
                     WHEN geom.srid != {srid:d} THEN 'wrong_srid'
                     WHEN ({is_rectangle}) IS NOT TRUE THEN 'not_rectangle' END"""
    rows = grid_rows.withColumns(
        to_column_exprs(xs=f"{ring}.x", ys=f"{ring}.y", **corners)
    )
    return rows.selectExpr(
        "fid", "square_id", *box.columns(), evaluate_once(fault=error_code)
    )


def _with_position(cells: DataFrame, lattice: Lattice) -> DataFrame:
    box = Box.named()
    return cells.withColumns(
        to_column_exprs(
            grid_col=lattice.column(box.centre_x), grid_row=lattice.row(box.centre_y)
        )
    )


def get_valid_cells(grid_rows: DataFrame, lattice: Lattice) -> DataFrame:
    """Return an input grid's valid rectangles, deduplicated on ``square_id`` by lowest fid."""
    valid_rows = _with_geometry_error(grid_rows, lattice.srid).filter("fault IS NULL")
    first_bounds = {bound: f"min_by({bound}, fid)" for bound in BOUNDS}
    return _with_position(
        valid_rows.groupBy("square_id").agg(*named(fid="min(fid)", **first_bounds)),
        lattice,
    )


def validate_grid_rows(grid_rows: DataFrame, lattice: Lattice) -> DataFrame:
    """Assign a ``status`` to every input grid row; only 'ok' rows get bounds and position."""
    rows = _with_geometry_error(grid_rows, lattice.srid)
    duplicate_ids = (
        rows.filter("fault IS NULL")
        .groupBy("square_id")
        .agg(*named(first_fid="min(fid)", uses="count(*)"))
        .filter("uses > 1")
    )
    validated = lookup_join(rows, duplicate_ids, "square_id").withColumn(
        "status", expr("coalesce(fault, if(fid > first_fid, 'repeated_id', 'ok'))")
    )
    box = Box(*(f"if(status = 'ok', {bound}, NULL)" for bound in BOUNDS))
    return _with_position(
        validated.selectExpr("fid", "square_id", "status", *box.columns()), lattice
    )


def generate_regular_cells(
    spark: SparkSession, lattice: Lattice, columns: range, rows: range
) -> DataFrame:
    """Generate the lattice squares in the given columns and rows, with ids ``<column>_<row>``."""
    width = max(len(columns), 1)
    return (
        spark.range(len(columns) * len(rows))
        .selectExpr(
            "id + 1 AS fid",
            f"{columns.start} + id % {width} AS grid_col",
            f"{rows.start} + id div {width} AS grid_row",
        )
        .selectExpr(
            "concat(grid_col, '_', grid_row) AS square_id",
            "fid",
            *lattice.square(*POSITION_COLUMNS).columns(),
            *POSITION_COLUMNS,
        )
    )


def generate_covering_cells(features: DataFrame, lattice: Lattice) -> DataFrame:
    """Generate the smallest rectangular grid that contains every vertex of the usable features."""
    box = bounds(vertices()).extent
    first_col, last_col, first_row, last_row = (
        features.filter(is_usable(lattice.srid))
        .selectExpr(
            f"coalesce({lattice.column(box.xmin)}, 0)",
            f"coalesce({lattice.column(box.xmax)}, -1)",
            f"coalesce({lattice.row(box.ymin)}, 0)",
            f"coalesce({lattice.row(box.ymax)}, -1)",
        )
        .first()
    )
    columns = range(first_col, last_col + 1)
    rows = range(first_row, last_row + 1)
    return generate_regular_cells(features.sparkSession, lattice, columns, rows)


def to_grid_rows(cells: DataFrame, srid: int) -> DataFrame:
    """Convert cells to the input grid schema: ``fid``, ``geom``, ``square_id``."""
    return cells.selectExpr(
        "fid", f"{box_to_polygon(Box.named(), srid)} AS geom", "square_id"
    )
