"""Accessors for the geometry struct: ``kind``, ``srid`` and components of rings of vertices."""

from __future__ import annotations

from typing import NamedTuple

from hectagrid.functions.common import Sql

GEOMETRY_TYPE = "struct<kind:string,srid:int,components:array<array<array<struct<x:double,y:double>>>>>"
BOUNDS = ("xmin", "ymin", "xmax", "ymax")
POINT, LINE, POLYGON = 0, 1, 2


class Box(NamedTuple):
    """An axis-aligned bounding box, boundary included, defined by four SQL expressions."""

    xmin: Sql
    ymin: Sql
    xmax: Sql
    ymax: Sql

    @classmethod
    def named(cls, prefix: str = "") -> Box:
        """Create a box from the columns ``xmin`` to ``ymax``, with an optional name prefix."""
        return cls(*(prefix + name for name in BOUNDS))

    @classmethod
    def at(cls, x: Sql, y: Sql) -> Box:
        """Create the bounding box of a single point."""
        return cls(x, y, x, y)

    @property
    def area(self) -> Sql:
        """Area of the box."""
        return f"(({self.xmax} - {self.xmin}) * ({self.ymax} - {self.ymin}))"

    @property
    def centre_x(self) -> Sql:
        """X coordinate of the centre."""
        return f"(({self.xmin} + {self.xmax}) / 2)"

    @property
    def centre_y(self) -> Sql:
        """Y coordinate of the centre."""
        return f"(({self.ymin} + {self.ymax}) / 2)"

    @property
    def extent(self) -> Box:
        """Aggregate bounding box of all boxes in a group."""
        return Box(
            *(
                f"{agg}({bound})"
                for agg, bound in zip(("min", "min", "max", "max"), self)
            )
        )

    def columns(self, prefix: str = "") -> list[Sql]:
        """Return select expressions aliased ``xmin`` to ``ymax``, with an optional name prefix."""
        return [f"{bound} AS {prefix}{name}" for name, bound in zip(BOUNDS, self)]

    def meets(self, other: Box) -> Sql:
        """Check whether the boxes intersect or touch."""
        return f"""({self.xmin} <= {other.xmax} AND {other.xmin} <= {self.xmax}
                AND {self.ymin} <= {other.ymax} AND {other.ymin} <= {self.ymax})"""

    def shared_area(self, other: Box) -> Sql:
        """Compute the intersection area of the boxes."""
        width = (
            f"least({self.xmax}, {other.xmax}) - greatest({self.xmin}, {other.xmin})"
        )
        height = (
            f"least({self.ymax}, {other.ymax}) - greatest({self.ymin}, {other.ymin})"
        )
        return f"(greatest({width}, 0D) * greatest({height}, 0D))"

    def distance(self, other: Box) -> Sql:
        """Compute the shortest distance between the boxes, 0 if they intersect."""
        dx = f"greatest({self.xmin} - {other.xmax}, {other.xmin} - {self.xmax}, 0D)"
        dy = f"greatest({self.ymin} - {other.ymax}, {other.ymin} - {self.ymax}, 0D)"
        return norm(dx, dy)


def norm(dx: Sql, dy: Sql) -> Sql:
    """Compute the Euclidean norm of a vector."""
    return f"sqrt(pow({dx}, 2) + pow({dy}, 2))"


def is_polygon(geom: Sql = "geom") -> Sql:
    """Check whether the geometry is a polygon or multipolygon."""
    return f"({geom}.kind IN ('Polygon', 'MultiPolygon'))"


def dimension(geom: Sql = "geom") -> Sql:
    """Return 0 for points, 1 for lines and 2 for polygons, based on the ``kind`` field."""
    return f"""CASE WHEN {is_polygon(geom)} THEN {POLYGON}
                    WHEN {geom}.kind IN ('LineString', 'MultiLineString') THEN {LINE}
                    WHEN {geom}.kind IN ('Point', 'MultiPoint') THEN {POINT} END"""


def is_non_empty(geom: Sql = "geom") -> Sql:
    """Check whether the geometry is neither null nor empty."""
    return f"({geom}.components IS NOT NULL AND size({geom}.components) > 0)"


def is_usable(srid: int, geom: Sql = "geom") -> Sql:
    """Check whether the geometry is non-empty and has the given SRID."""
    return f"({is_non_empty(geom)} AND {geom}.srid = {srid:d})"


def unusable_reason(srid: int, geom: Sql = "geom") -> Sql:
    """Return the reason a geometry cannot be overlaid on the grid, or null if it can."""
    return f"""CASE WHEN {geom} IS NULL THEN 'null_geometry'
                    WHEN NOT {is_non_empty(geom)} THEN 'empty_geometry'
                    WHEN {geom}.srid != {srid:d} THEN 'wrong_srid' END"""


def rings(geom: Sql = "geom") -> Sql:
    """Flatten the rings of all components into one array."""
    return f"flatten({geom}.components)"


def vertices(geom: Sql = "geom") -> Sql:
    """Flatten all stored vertices into one array."""
    return f"flatten({rings(geom)})"


def vertex_count(geom: Sql = "geom") -> Sql:
    """Count the stored vertices; null for a null geometry."""
    return f"bigint(array_size({vertices(geom)}))"


def bounds(points: Sql) -> Box:
    """Return the bounding box of a vertex array, with null bounds if it is empty."""
    xs, ys = f"{points}.x", f"{points}.y"
    return Box(
        f"array_min({xs})", f"array_min({ys})", f"array_max({xs})", f"array_max({ys})"
    )


def transform_segments(ring: Sql, body: Sql) -> Sql:
    """Map ``body`` over each pair of consecutive vertices ``a`` and ``b`` in a ring."""
    segment_count = f"size({ring}) - 1"
    return f"zip_with(slice({ring}, 1, {segment_count}), slice({ring}, 2, {segment_count}), (a, b) -> {body})"


def drop_consecutive_duplicates(items: Sql) -> Sql:
    """Remove consecutive duplicates from an array."""
    return f"filter({items}, (item, i) -> i = 0 OR item != {items}[i - 1])"


def vertex(x: Sql, y: Sql) -> Sql:
    """Build a vertex struct."""
    return f"named_struct('x', {x}, 'y', {y})"


def make_geometry(kind: Sql, srid: int, components: Sql) -> Sql:
    """Build a geometry struct."""
    return f"named_struct('kind', {kind}, 'srid', {srid:d}, 'components', {components})"


def box_to_polygon(box: Box, srid: int) -> Sql:
    """Convert a box to a polygon, counterclockwise from the lower left; null for a null box."""
    xs = (box.xmin, box.xmax, box.xmax, box.xmin, box.xmin)
    ys = (box.ymin, box.ymin, box.ymax, box.ymax, box.ymin)
    ring = ", ".join(map(vertex, xs, ys))
    polygon = make_geometry("'Polygon'", srid, f"array(array(array({ring})))")
    return f"CASE WHEN {box.xmin} IS NOT NULL THEN {polygon} END"
