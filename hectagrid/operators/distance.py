"""Compute proximity scores and interpolated ratings within a fixed radius of each cell."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hectagrid.execution import repartition_if_few_files
from hectagrid.functions.common import double, named
from hectagrid.functions.edges import distance_to_box, snap_area_to_zero
from hectagrid.functions.geometry import Box, is_usable
from hectagrid.operators.grid import Grid
from hectagrid.operators.overlay import (
    SLICE_BOX,
    compute_edge_terms,
    join_strips_to_cells,
)
from hectagrid.operators.shapes import build_outlines
from hectagrid.operators.tiles import TILE_KEY, with_halo, with_tile


def cell_centres(cells: DataFrame, *columns: str) -> DataFrame:
    """Select each cell's ``square_id``, centre ``x`` and ``y``, and any extra ``columns``."""
    box = Box.named()
    return cells.selectExpr(
        "square_id", f"{box.centre_x} AS x", f"{box.centre_y} AS y", *columns
    )


def compute_proximity_scores(layer: DataFrame, grid: Grid, radius: float) -> DataFrame:
    """Count the ``features`` within ``radius`` of each cell and find the ``nearest_m`` distance.

    Each feature adds 1 to ``proximity_score`` if it intersects the cell, decaying linearly to 0 at
    the radius. Cells with no features in range are omitted. Identical geometries are counted and
    deduplicated first, so their distance is computed once.
    """
    distinct_geoms = (
        layer.filter(is_usable(grid.lattice.srid))
        .groupBy("geom")
        .agg(*named(fid="min(fid)", copies="count(*)"))
    )
    candidates = join_strips_to_cells(
        build_outlines(repartition_if_few_files(distinct_geoms, "fid")),
        grid,
        reach=radius,
    )
    overlaps = f"{snap_area_to_zero('sum(area_term)')} > 0"
    return (
        compute_edge_terms(candidates, SLICE_BOX)
        .groupBy("square_id", "fid", "copies")
        .agg(
            *named(
                distance=f"if({overlaps}, 0D, min({distance_to_box('e', SLICE_BOX)}))"
            )
        )
        .filter(f"distance <= {double(radius)}")
        .groupBy("square_id")
        .agg(
            *named(
                features="sum(copies)",
                nearest_m="min(distance)",
                proximity_score=f"sum(copies * (1 - distance / {double(radius)}))",
            )
        )
    )


def interpolate_ratings(
    visits: DataFrame, cells: DataFrame, radius: float
) -> DataFrame:
    """Interpolate ratings for cells within ``radius`` of a rated visit.

    Uses inverse distance weighting (IDW) with power 2, placing each visit at its cell's centre.
    Cells with rated visits of their own are flagged as ``measured`` and get the unweighted mean
    of those ratings.
    """
    centres = cell_centres(cells)
    sites = (
        visits.filter("rating IS NOT NULL")
        .groupBy("square_id")
        .agg(*named(visits="count(*)", ratings="sum(rating)"))
        .join(centres, "square_id")
        .groupBy(*named(site_x="x", site_y="y"))
        .agg(*named(visits="sum(visits)", ratings="sum(ratings)"))
    )
    squared_distance = expr("pow(x - site_x, 2) + pow(y - site_y, 2)")
    measured_mean = (
        "sum(if(squared = 0, ratings, NULL)) / sum(if(squared = 0, visits, NULL))"
    )
    idw_mean = "sum(try_divide(ratings, squared)) / sum(try_divide(visits, squared))"
    return (
        with_tile(centres, "x", "y", radius)
        .join(with_halo(sites, "site_x", "site_y", radius, radius), TILE_KEY)
        .withColumn("squared", squared_distance)
        .filter(f"squared <= {double(radius**2)}")
        .groupBy("square_id")
        .agg(
            *named(
                visits="sum(visits)",
                measured="bool_or(squared = 0)",
                rating=f"coalesce({measured_mean}, {idw_mean})",
            )
        )
    )
