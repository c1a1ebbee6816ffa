"""Compute neighbourhood statistics on scores and aggregate them to coarser grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from hectagrid.execution import materialize
from hectagrid.functions.common import double, floor_div, named
from hectagrid.functions.geometry import Box
from hectagrid.lattice import Lattice
from hectagrid.operators.grid import POSITION_COLUMNS
from hectagrid.operators.joins import lookup_join

# Two-sided 5% critical value of the standard normal distribution.
SIGNIFICANT_Z = 1.96
_LOCALITY_SQUARES = 32


def with_window_scores(cells: DataFrame, radius: int) -> DataFrame:
    """Add the count, sum, min and max of ``total_score`` within ``radius`` rows and columns.

    Positions are first repartitioned by spatial block, so map-side aggregation combines nearly
    all of the exploded rows and only about one row per position is shuffled.
    """
    position_stats = (
        cells.groupBy(*POSITION_COLUMNS)
        .agg(
            *named(
                cells="count(*)",
                summed="sum(total_score)",
                lowest="min(total_score)",
                highest="max(total_score)",
            )
        )
        .repartition(
            *(expr(floor_div(axis, _LOCALITY_SQUARES)) for axis in POSITION_COLUMNS)
        )
    )
    for axis in POSITION_COLUMNS:
        neighbours = f"explode(sequence({axis} - {radius:d}, {axis} + {radius:d}))"
        position_stats = position_stats.withColumn(axis, expr(neighbours))
    window_stats = position_stats.groupBy(*POSITION_COLUMNS).agg(
        *named(
            window_cells="sum(cells)",
            window_sum="sum(summed)",
            window_min="min(lowest)",
            window_max="max(highest)",
        )
    )
    return lookup_join(cells, window_stats, POSITION_COLUMNS)


def with_hotspots(cells: DataFrame, radius: int = 1) -> DataFrame:
    """Add the Getis-Ord Gi* ``z_score`` of each cell, and whether it is a hot or cold ``spot``."""
    global_stats = cells.selectExpr(
        """named_struct('n', double(count(*)), 'mean', avg(total_score),
            'deviation', if(min(total_score) = max(total_score), 0D, stddev_pop(total_score)))"""
    )
    stddev_factor = (
        "sqrt(try_divide(window_cells * (overall.n - window_cells), overall.n - 1))"
    )
    z_score = f"try_divide(window_sum - window_cells * overall.mean, overall.deviation * {stddev_factor})"
    threshold = double(SIGNIFICANT_Z)
    return (
        with_window_scores(cells, radius)
        .withColumn("overall", global_stats.scalar())
        .selectExpr(*cells.columns, f"{z_score} AS z_score")
        .selectExpr(
            "*",
            f"""CASE WHEN z_score > {threshold} THEN 'hot'
                     WHEN z_score < -{threshold} THEN 'cold' ELSE 'none' END AS spot""",
        )
    )


def build_score_surface(cells: DataFrame, total_scores: DataFrame) -> DataFrame:
    """Materialize every cell's position and ``total_score``, filling missing scores with 0."""
    surface = cells.select("square_id", *POSITION_COLUMNS).join(
        total_scores, "square_id", "left"
    )
    return materialize(surface.fillna({"total_score": 0.0}))


def build_pyramid(
    scored_cells: DataFrame, lattice: Lattice, sizes: Sequence[int]
) -> DataFrame:
    """Compute the cell count and sum, mean and max of ``total_score`` per block at each size."""
    block_keys = {
        f"block_{axis}": floor_div(f"grid_{axis} * {double(lattice.size)}", "size_m")
        for axis in ("col", "row")
    }
    return (
        scored_cells.withColumn("size_m", explode(lit(list(sizes))))
        .groupBy("size_m", *named(**block_keys))
        .agg(
            *named(
                cells="count(*)",
                score_sum="sum(total_score)",
                score_mean="avg(total_score)",
                score_max="max(total_score)",
            )
        )
    )


def regrid(cell_sums: DataFrame, target: Lattice) -> DataFrame:
    """Redistribute each layer's per-cell area and score to ``target``, weighted by overlap area."""
    cell = Box.named()
    block = target.square("block_col", "block_row")
    column_range = f"sequence({target.column('xmin')}, {target.column_before('xmax')})"
    row_range = f"sequence({target.row('ymin')}, {target.row_before('ymax')})"
    return (
        cell_sums.selectExpr("*", f"explode({column_range}) AS block_col")
        .selectExpr("*", f"explode({row_range}) AS block_row")
        .selectExpr("*", f"{cell.shared_area(block)} / {cell.area} AS share")
        .filter("share > 0")
        .groupBy("origin_layer", "block_col", "block_row")
        .agg(
            *named(
                area_overlap="sum(share * area_overlap)",
                feature_score="sum(share * feature_score)",
            )
        )
    )
