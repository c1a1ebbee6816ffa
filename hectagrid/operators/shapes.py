"""Convert geometries to outlines, and split outlines into strips for spatial joins.

Every function passes all other columns through, so callers should select what they need first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hectagrid.execution import repartition_if_few_files
from hectagrid.functions.common import Sql, double, let, evaluate_once
from hectagrid.functions.edges import (
    clipped_edge_y_values,
    outline_area,
    path_edges,
    ring_edges,
    collapse_edges_outside_box,
    star_shaped_orientation,
)
from hectagrid.functions.geometry import Box, is_polygon, is_usable, rings
from hectagrid.functions.sweep import repaired_outline
from hectagrid.lattice import Lattice
from hectagrid.operators.grid import block_bottom, block_index

FEATURE_KEY = ("layer_name", "fid")
STRIP_COLUMNS = ("edges", "strip", "strip_xmin", "strip_xmax", "low", "high", "block")

# Areas below this many square metres are treated as zero and not used as divisors.
MIN_AREA = 0.001

# Vertical padding for strips, so that rounding errors do not cause missed intersections.
_COORDINATE_TOLERANCE = 1e-6
_MIN_BAND_COLUMNS = 8
_TALL_ROWS = 5
# Up to this many edges, replicating them to every block is cheaper than pruning them.
_FEW_EDGES = 16


def select_usable_features(features: DataFrame, srid: int, *columns: Sql) -> DataFrame:
    """Select ``columns`` and ``geom`` of griddable features, partitioned to use all cores."""
    return repartition_if_few_files(
        features.filter(is_usable(srid)), *FEATURE_KEY
    ).selectExpr(*columns, "geom")


def simple_ring_orientation(geom: Sql = "geom") -> Sql:
    """Return the orientation (1 or -1) of a single-ring polygon known to need no repair, else 0."""
    orientation = let(
        "ring", f"{geom}.components[0][0]", star_shaped_orientation("ring")
    )
    return f"if({is_polygon(geom)} AND size({rings(geom)}) = 1, {orientation}, 0D)"


def build_outlines(shapes: DataFrame) -> DataFrame:
    """Replace ``geom`` with ``edges``, the outline of the repaired geometry.

    Points, lines and star-shaped rings are handled in the JVM. Only the vertices of the remaining
    polygons go to the sweep-line repair, which handles holes, multiple components and invalid rings.
    """
    edges = f"""CASE WHEN direction != 0 THEN {ring_edges("geom.components[0][0]", "direction")}
                     WHEN {is_polygon()} THEN swept
                     ELSE {path_edges(rings())} END"""
    components_to_repair = expr(
        f"if({is_polygon()} AND direction = 0, geom.components, NULL)"
    )
    return (
        shapes.selectExpr("*", evaluate_once(direction=simple_ring_orientation()))
        .withColumn("swept", repaired_outline(components_to_repair))
        .selectExpr("* EXCEPT (geom, direction, swept)", evaluate_once(edges=edges))
    )


def with_area(outlines: DataFrame, name: str = "area") -> DataFrame:
    """Add the area enclosed by each outline."""
    return outlines.selectExpr("*", evaluate_once(**{name: outline_area("edges")}))


def split_into_strips(
    outlines: DataFrame, lattice: Lattice, reach: float = 0.0
) -> DataFrame:
    """Explode each outline into one row per bucket (``strip``, ``block``) within ``reach`` of it.

    ``low`` and ``high`` bound the shape's y range in that lattice column. Each row keeps only the
    ``edges`` needed to measure the shape in its bucket, so a very large shape becomes small rows
    distributed across the cluster. Edges beyond ``reach`` may be replaced by placeholders.
    """
    margin = double(reach)
    spans = outlines.selectExpr(
        "*",
        f"{lattice.column_before(f'array_min(edges.start) - {margin}')} AS strip",
        f"{lattice.column(f'array_max(edges.stop) + {margin}')} AS last_strip",
    )
    # Split wide shapes into bands first to avoid scanning all edges for every column.
    band_width = f"greatest(ceil(sqrt(last_strip - strip)), {_MIN_BAND_COLUMNS})"
    bands = _split_column_spans(spans, band_width, lattice, margin).drop(
        "strip_xmin", "strip_xmax"
    )
    ymin = "least(array_min(edges.y0), array_min(edges.y1))"
    ymax = "greatest(array_max(edges.y0), array_max(edges.y1))"
    # Clip to the column, as a long diagonal edge ends far above or below where it crosses it.
    clipped_y = f"flatten(transform(edges, e -> {clipped_edge_y_values('e', 'strip_xmin', 'strip_xmax')}))"
    is_tall = f"ends[1] - ends[0] > {double(_TALL_ROWS * lattice.size)}"
    y_values = let(
        "ends", f"array({ymin}, {ymax})", f"if({is_tall}, {clipped_y}, ends)"
    )
    columns = (
        _split_column_spans(bands, "1", lattice, margin)
        .selectExpr("* EXCEPT (last_strip)", evaluate_once(heights=y_values))
        .selectExpr(
            "* EXCEPT (heights)",
            f"array_min(heights) - {double(reach + _COORDINATE_TOLERANCE)} AS low",
            f"array_max(heights) + {double(reach + _COORDINATE_TOLERANCE)} AS high",
        )
    )
    return _split_into_blocks(columns, lattice, double(reach + _COORDINATE_TOLERANCE))


def _split_into_blocks(columns: DataFrame, lattice: Lattice, margin: Sql) -> DataFrame:
    """Split lattice columns into tiers, then blocks, to avoid scanning all edges for every block."""

    def prune_edges(start_block: Sql, block_count: Sql, parent_block_count: Sql) -> Sql:
        bottom = block_bottom(start_block, lattice)
        top = block_bottom(f"{start_block} + {block_count}", lattice)
        box = Box(
            "strip_xmin", f"({bottom} - {margin})", "strip_xmax", f"({top} + {margin})"
        )
        collapsed = collapse_edges_outside_box("edges", box, clearance=lattice.size)
        return f"if({parent_block_count} > {block_count} AND size(edges) > {_FEW_EDGES}, {collapsed}, edges) AS edges"

    first = block_index("low", lattice)
    last = block_index("high", lattice)
    num_blocks = f"({last} - {first} + 1)"
    return (
        columns.selectExpr("*", f"ceil(sqrt({num_blocks})) AS tier_blocks")
        .selectExpr("*", f"explode(sequence({first}, {last}, tier_blocks)) AS tier")
        .selectExpr("* EXCEPT (edges)", prune_edges("tier", "tier_blocks", num_blocks))
        .selectExpr(
            "*",
            f"explode(sequence(tier, least(tier + tier_blocks - 1, {last}))) AS block",
        )
        .selectExpr(
            "* EXCEPT (edges, tier, tier_blocks)",
            prune_edges("block", "1", "tier_blocks"),
        )
    )


def _split_column_spans(
    spans: DataFrame, columns: Sql, lattice: Lattice, margin: Sql
) -> DataFrame:
    """Split outlines spanning ``strip`` to ``last_strip`` into parts at most ``columns`` wide."""
    overlapping_edges = (
        "filter(edges, e -> e.start <= strip_xmax AND e.stop >= strip_xmin)"
    )
    last = f"least(part + {columns} - 1, last_strip)"
    return (
        spans.selectExpr(
            "*", f"explode(sequence(strip, last_strip, {columns})) AS part"
        )
        .selectExpr(
            "* EXCEPT (strip, last_strip, part)",
            "part AS strip",
            f"{last} AS last_strip",
            f"last_strip - strip < {columns} AS is_whole",
            f"{lattice.x('part')} - {margin} AS strip_xmin",
            f"{lattice.x(f'{last} + 1')} + {margin} AS strip_xmax",
        )
        .selectExpr(
            "* EXCEPT (edges, is_whole)",
            evaluate_once(edges=f"if(is_whole, edges, {overlapping_edges})"),
        )
        .filter("size(edges) > 0")
    )
