"""Sample cells for field surveys, and train models on survey results and layer coverage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hectagrid.operators import selection
from hectagrid.plans import models
from hectagrid.queries.rollups import get_scored_cells
from hectagrid.queries.siting import HIGH_SCORE_THRESHOLD
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study

HOLDOUT_START = datetime(2024, 10, 1, tzinfo=UTC)


def sample_cells_for_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5% of unsurveyed cells for field checks, stratified by low, middle and high score."""
    study = Study(spark, data_dir)
    surveyed = study.table("site_surveys").select("square_id").distinct()
    cells = get_scored_cells(study).select("square_id", "total_score")
    unsurveyed = cells.join(surveyed, "square_id", "left_anti")
    return selection.stratified_sample(
        selection.with_stratum(unsurveyed, HIGH_SCORE_THRESHOLD), one_in=20
    )


def learn_layer_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the effect of each layer's coverage on field ratings to help choose area weights."""
    return models.learn_weights(Study(spark, data_dir), Workspace(spark, output_dir))


def predict_site_suitability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each square is suitable, training on earlier survey results."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return models.predict_suitability(study, workspace, HOLDOUT_START)


def cluster_cell_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster squares into eight landscape types based on their layer coverage."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return models.cluster_landscape_types(study, workspace, count=8)
