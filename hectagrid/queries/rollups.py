"""Aggregate scored pieces into categories and the combined map, and publish the result."""

from pyspark.sql import DataFrame, SparkSession

from hectagrid.execution import repartition_if_few_files
from hectagrid.functions.common import evaluate_once
from hectagrid.functions.geometry import bounds, vertices
from hectagrid.functions.wkt import parse_wkt
from hectagrid.operators import rollup
from hectagrid.operators.overlay import aggregate_layer_cells
from hectagrid.plans import build, categories, publishing
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study

MEASURE_COLUMNS = (
    "category_area_overlap",
    "category_score",
    "category_item_percentage_overlap",
    "category_item_percentage_population",
)


def get_scored_cells(study: Study) -> DataFrame:
    """Return the grid cells that have a ``total_score`` from the delivered layers."""
    return study.grid.cells.join(
        rollup.compute_total_scores(study.pieces, study.model), "square_id"
    )


def build_suitability_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the combined map of all input and delivered layers from scratch and store it."""
    combined_map = build.build_map(Study(spark, data_dir), Workspace(spark, output_dir))
    return combined_map.select("square_id", *MEASURE_COLUMNS)


def layer_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each delivered layer by square so that it can be mapped individually."""
    return aggregate_layer_cells(Study(spark, data_dir).pieces)


def rollup_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild every category table by aggregating its delivered layers per square."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    category_tables = categories.rebuild_categories(
        study, workspace, pieces=study.pieces
    )
    return category_tables.select(*rollup.CATEGORY_SQUARE_KEY, *MEASURE_COLUMNS)


def rollup_all_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the category tables from the delivered layers and combine them into one map."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    categories.rebuild_categories(study, workspace, pieces=study.pieces)
    combined_map = categories.combine_categories(study, workspace)
    return combined_map.select("square_id", *MEASURE_COLUMNS, "category_avg_score")


def category_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean piece score per category and square, treating null scores as 0."""
    study = Study(spark, data_dir)
    averages = rollup.with_average_score(
        rollup.aggregate_categories(study.pieces, study.model)
    )
    return averages.drop("category_area_overlap")


def add_layer_to_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the 'dunes' layer into the 'nature' table and return it with each row's change type."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    categories.write_categories(
        study, workspace, ["nature"], study.pieces, leave_out=["dunes"]
    )
    merged = categories.add_layer(study, workspace, "nature", "dunes", study.pieces)
    return merged.select("square_id", "change", *MEASURE_COLUMNS)


def export_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the combined map to delimited files and read it back with each polygon's bounds."""
    study = Study(spark, data_dir)
    scores = rollup.compute_total_scores(study.pieces, study.model)
    exported = publishing.export_scores(study, Workspace(spark, output_dir), scores)
    geom = evaluate_once(geom=parse_wkt("wkt", study.lattice.srid))
    parsed = repartition_if_few_files(exported, "square_id").selectExpr("*", geom)
    return parsed.selectExpr(*exported.columns, *bounds(vertices()).columns())


def score_pyramid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the combined map into 500 m, 1 km and 10 km blocks for overview maps."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return publishing.store_pyramid(
        study, workspace, get_scored_cells(study), (500, 1_000, 10_000)
    )
