"""Site selection queries that rank and select grid cells, parcels, regions and routes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from hectagrid.functions.common import round_score
from hectagrid.functions.wkt import to_wkt
from hectagrid.operators import (
    allocation,
    coverage,
    neighbourhood,
    pareto,
    regions,
    rollup,
    routes,
    selection,
    spacing,
)
from hectagrid.operators.grid import POSITION_COLUMNS
from hectagrid.operators.overlay import cut_features
from hectagrid.plans import publishing
from hectagrid.queries.rollups import get_scored_cells
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study

COMPETING_USES = ("nature", "water", "farming")
FARMLAND_LAYERS = ("crop_blocks", "pasture")
HIGH_SCORE_THRESHOLD = 8_000


def top_cells_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring cells in each category."""
    study = Study(spark, data_dir)
    top_cells = selection.select_top_squares(
        rollup.aggregate_categories(study.pieces, study.model), 100
    )
    return top_cells.select("category_name", "place", "square_id", "category_score")


def screen_restricted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the scored cells, ruling out those that intersect any restriction layer."""
    study = Study(spark, data_dir)
    restriction_layers = study.model.layers_of("restrictions")
    restriction_pieces = cut_features(
        study.features_of(restriction_layers), study.grid
    ).unionByName(study.pieces_of(restriction_layers), allowMissingColumns=True)
    return selection.apply_restrictions(
        get_scored_cells(study).select("square_id", "total_score"), restriction_pieces
    )


def rank_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank land parcels by their share of the total scores of the cells they overlap."""
    study = Study(spark, data_dir)
    scores = rollup.compute_total_scores(study.pieces, study.model)
    ranked = coverage.rank_polygons(study.features_of(["parcels"]), scores, study.grid)
    return ranked.selectExpr("fid", "area", "score AS parcel_score", "score_rank")


def pareto_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells on the Pareto front of the nature, water and farming scores."""
    study = Study(spark, data_dir)
    front = pareto.find_pareto_front(
        rollup.build_score_vectors(study.pieces, study.model, COMPETING_USES)
    )
    columns = [
        f"coalesce(scores[{i}], 0D) AS {name}" for i, name in enumerate(COMPETING_USES)
    ]
    return front.selectExpr("square_id", *columns)


def select_cells_to_area_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-scoring farmland cells until they cover 20% of the total farmland area."""
    study = Study(spark, data_dir)
    farmland = selection.compute_available_area(
        study.pieces_of(FARMLAND_LAYERS), study.lattice
    )
    candidates = farmland.join(
        rollup.compute_total_scores(study.pieces, study.model), "square_id"
    )
    return selection.select_to_area_target(candidates, one_in=5).selectExpr(
        "square_id",
        "place",
        "total_score",
        "area AS farmland",
        "running_area AS running_farmland",
    )


def allocate_land_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate cells to nature, water or farming to maximise the score, capping each use at 20%."""
    study = Study(spark, data_dir)
    vectors = rollup.build_score_vectors(study.pieces, study.model, COMPETING_USES)
    return allocation.allocate(vectors, COMPETING_USES, Fraction(1, 5))


def pick_spaced_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top cells with a positive score, subject to a minimum spacing of 500 m."""
    candidates = get_scored_cells(Study(spark, data_dir)).filter(
        f"{round_score('total_score')} > 0"
    )
    return spacing.select_spaced_sites(candidates, spacing=500)


def _build_score_surface(study: Study) -> DataFrame:
    scores = rollup.compute_total_scores(study.pieces, study.model)
    return neighbourhood.build_score_surface(study.grid.cells, scores)


def neighbourhood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the total scores over a 5x5 moving window to account for neighbouring cells."""
    return neighbourhood.with_window_scores(
        _build_score_surface(Study(spark, data_dir)), radius=2
    ).selectExpr(
        "square_id",
        "total_score",
        "window_cells",
        "window_sum / window_cells AS window_mean",
        "window_min",
        "window_max",
    )


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect statistically significant clusters of high or low total scores."""
    return neighbourhood.with_hotspots(
        _build_score_surface(Study(spark, data_dir))
    ).drop(*POSITION_COLUMNS)


def _get_region_members(study: Study) -> DataFrame:
    high_score_cells = get_scored_cells(study).filter(
        f"{round_score('total_score')} >= {HIGH_SCORE_THRESHOLD}"
    )
    return regions.with_regions(
        high_score_cells.select("square_id", *POSITION_COLUMNS, "total_score")
    )


def contiguous_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each high-scoring cell with its connected region, a candidate planning area."""
    return _get_region_members(Study(spark, data_dir)).drop(
        *POSITION_COLUMNS, "total_score"
    )


def region_outlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dissolve each high-scoring region into one polygon with holes and write them as a new layer."""
    study = Study(spark, data_dir)
    stored_regions = publishing.store_regions(
        study, Workspace(spark, output_dir), _get_region_members(study)
    )
    return stored_regions.selectExpr(
        "region_id", "area", "perimeter", "holes", f"{to_wkt()} AS wkt"
    )


def cost_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of a pipe from each cell to a borehole, with nature costing 10x to cross."""
    study = Study(spark, data_dir)
    nature = study.pieces_of(study.model.layers_of("nature"))
    boreholes = study.pieces_of(["boreholes"])
    surface = routes.build_friction_surface(
        study.grid.cells, nature, boreholes, study.lattice, penalty=9
    )
    return routes.with_route_cost(surface, study.lattice).select(
        "square_id", "friction", "cost"
    )
