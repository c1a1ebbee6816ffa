"""Group adjacent cells into regions using connected-component labelling."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hectagrid.execution import materialize
from hectagrid.functions.common import named
from hectagrid.operators.joins import lookup_join

FIRST_TILE_SQUARES = 128
TILE_GROWTH = 8


def with_regions(cells: DataFrame, tile_squares: int = FIRST_TILE_SQUARES) -> DataFrame:
    """Add ``region_id``, ``region_cells`` and ``region_score`` to cells with a ``total_score``.

    Cells that share a side are connected, and a region's ID is its lowest ``square_id``.
    Two cells at the same position are connected only through a neighbour.
    """
    cells = materialize(cells)
    min_col, min_row, span = cells.selectExpr(
        "coalesce(min(grid_col), 0)",
        "coalesce(min(grid_row), 0)",
        "greatest(max(grid_col) - min(grid_col), max(grid_row) - min(grid_row), 0) + 2",
    ).first()
    nodes = cells.selectExpr(
        "*", f"(grid_col - {min_col}) * {span} + grid_row - {min_row} AS node"
    )
    roots = _find_component_roots(nodes.select("node").distinct(), span, tile_squares)
    members = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    region_stats = members.groupBy("root").agg(
        *named(
            is_linked="min(node) < max(node)",
            first_id="min(square_id)",
            cells="count(*)",
            score="sum(total_score)",
        )
    )
    return lookup_join(members, region_stats, "root").selectExpr(
        *cells.columns,
        "if(is_linked, first_id, square_id) AS region_id",
        "if(is_linked, cells, 1) AS region_cells",
        "if(is_linked, score, total_score) AS region_score",
    )


def _find_component_roots(nodes: DataFrame, span: int, tile_size: int) -> DataFrame:
    """Map each non-root node (column * span + row) to the lowest node in its component.

    Each pass resolves the links within tiles. Only links that cross tile borders are relabelled
    and carried into the next pass, which uses larger tiles. The number of passes therefore
    depends on the extent of the map, not on the shape of a region.
    """
    links = nodes.selectExpr(
        "node AS tail", f"explode(array(node + 1, node + {span})) AS head"
    )
    links = links.join(nodes.toDF("head"), "head", "left_semi").selectExpr(
        "tail", "head", "tail AS a", "head AS b"
    )
    roots_by_pass = []
    while True:
        tile_key = f"array({{0}} div {span} div {tile_size}, {{0}} % {span} div {tile_size})".format
        same_tile = f"{tile_key('tail')} = {tile_key('head')}"
        local_links = links.where(same_tile).selectExpr(
            f"{tile_key('tail')} AS tile", "a", "b"
        )
        local_roots = local_links.groupBy("tile").applyInPandas(
            _union_find_labels, "node bigint, root bigint"
        )
        roots_by_pass.append(materialize(local_roots))
        if tile_size >= span:
            break
        cross_tile_links = links.where(f"NOT {same_tile}")
        for endpoint in ("a", "b"):
            cross_tile_links = _relabel(cross_tile_links, endpoint, roots_by_pass[-1])
        links = materialize(cross_tile_links.dropDuplicates(["a", "b"]))
        tile_size *= TILE_GROWTH
    roots = roots_by_pass.pop()
    for earlier_roots in reversed(roots_by_pass):
        roots = materialize(_relabel(earlier_roots, "root", roots).unionByName(roots))
    return roots


def _relabel(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = rows.join(
        roots.select("node", "root").toDF(column, "new_label"), column, "left"
    )
    return joined.withColumn(column, coalesce("new_label", column)).drop("new_label")


def _union_find_labels(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find over one tile's links and return the root of each non-root node."""
    labels, endpoints = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(labels))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pd.DataFrame({"node": labels, "root": labels[parent]})[
        labels != labels[parent]
    ]
