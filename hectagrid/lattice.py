"""Regular grid that maps coordinates to column and row indices."""

from dataclasses import dataclass

from hectagrid.functions.common import Sql, double
from hectagrid.functions.geometry import Box


@dataclass(frozen=True)
class Lattice:
    """An unbounded grid of equal-sized square cells in a planar coordinate system.

    Defaults to one-hectare cells in ETRS89 / UTM zone 32N, in metres.
    """

    origin_x: float = 585_000.0
    origin_y: float = 6_090_000.0
    size: float = 100.0
    srid: int = 25832

    def __post_init__(self) -> None:
        if self.size <= 0:
            raise ValueError(f"the size of a square must be positive, not {self.size}")

    @property
    def square_area(self) -> Sql:
        """Area of one full cell."""
        return double(self.size * self.size)

    def column(self, x: Sql) -> Sql:
        """Return the column containing ``x``; a boundary belongs to the column on its right."""
        return f"floor({self._steps(x, self.origin_x)})"

    def row(self, y: Sql) -> Sql:
        """Return the row containing ``y``; a boundary belongs to the row above it."""
        return f"floor({self._steps(y, self.origin_y)})"

    def column_before(self, x: Sql) -> Sql:
        """Like :meth:`column`, but a boundary belongs to the column on its left."""
        return f"(ceil({self._steps(x, self.origin_x)}) - 1)"

    def row_before(self, y: Sql) -> Sql:
        """Like :meth:`row`, but a boundary belongs to the row below it."""
        return f"(ceil({self._steps(y, self.origin_y)}) - 1)"

    def x(self, column: Sql) -> Sql:
        """Return the x coordinate of a column's left boundary."""
        return f"(({column}) * {double(self.size)} + {double(self.origin_x)})"

    def y(self, row: Sql) -> Sql:
        """Return the y coordinate of a row's lower boundary."""
        return f"(({row}) * {double(self.size)} + {double(self.origin_y)})"

    def square(self, column: Sql, row: Sql) -> Box:
        """Return the bounds of the cell at the given column and row."""
        return Box(
            self.x(column), self.y(row), self.x(f"{column} + 1"), self.y(f"{row} + 1")
        )

    def _steps(self, coordinate: Sql, origin: float) -> Sql:
        return f"({coordinate} - {double(origin)}) / {double(self.size)}"
