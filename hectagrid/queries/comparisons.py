"""Compare categories and layers, and summarise their score distributions."""

from pyspark.sql import DataFrame, SparkSession

from hectagrid.operators import (
    classes,
    comparison,
    coverage,
    rollup,
    sensitivity,
    sketches,
)
from hectagrid.queries.overlays import DISTRICTS_LAYER
from hectagrid.study import Study

MAIN_CATEGORIES = (
    "nature",
    "water",
    "farming",
    "settlement",
    "infrastructure",
    "culture",
)
CATEGORY_WEIGHTS = {"nature": 3.0, "water": 2.0}


def category_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the six main category scores into columns, with null where a category has no pieces."""
    study = Study(spark, data_dir)
    columns = [f"scores[{i}] AS {name}" for i, name in enumerate(MAIN_CATEGORIES)]
    vectors = rollup.build_score_vectors(study.pieces, study.model, MAIN_CATEGORIES)
    return vectors.selectExpr("square_id", *columns)


def normalized_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 0-100 index over the included categories, weighting nature and water higher."""
    study = Study(spark, data_dir)
    included_categories = study.model.included
    weights = [CATEGORY_WEIGHTS.get(name, 1.0) for name in included_categories]
    vectors = rollup.build_score_vectors(study.pieces, study.model, included_categories)
    return comparison.compute_suitability_index(vectors, weights)


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure top-decile retention when a category's weight is zeroed, halved or doubled."""
    study = Study(spark, data_dir)
    vectors = rollup.build_score_vectors(
        study.pieces, study.model, study.model.included
    )
    return sensitivity.compute_shortlist_sensitivity(vectors, study.model.included)


def explain_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each square's positive and negative score contributions and its dominant layer."""
    study = Study(spark, data_dir)
    return comparison.explain_scores(study.pieces, study.model)


def category_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and conflicting square count for each pair of included categories."""
    study = Study(spark, data_dir)
    vectors = rollup.build_score_vectors(
        study.pieces, study.model, study.model.included
    )
    return comparison.compute_correlations(vectors, study.model.included)


def layer_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered layers that co-occur in the same squares and may double-count area."""
    return comparison.compute_cooccurrence(Study(spark, data_dir).pieces)


def district_score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area-weighted mean, minimum and maximum score per category and district."""
    study = Study(spark, data_dir)
    category_totals = rollup.aggregate_categories(study.pieces, study.model)
    statistics = coverage.compute_zonal_statistics(
        study.features_of([DISTRICTS_LAYER]), category_totals, study.grid
    )
    return statistics.drop("layer_name").withColumnRenamed("fid", "district_fid")


def score_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each square's exact percentile and decile class within each category."""
    study = Study(spark, data_dir)
    category_totals = rollup.aggregate_categories(study.pieces, study.model)
    return classes.classify_by_quantiles(
        category_totals.select(*rollup.CATEGORY_SQUARE_KEY, "category_score"), 10
    )


def natural_break_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the combined map's scores into seven legend classes using natural breaks."""
    study = Study(spark, data_dir)
    return classes.classify_by_natural_breaks(
        rollup.compute_total_scores(study.pieces, study.model), 7
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per delivered layer to help choose weights and legends."""
    return sketches.estimate_score_quantiles(Study(spark, data_dir).pieces)


def approx_layer_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct square and feature counts per delivered layer and per category."""
    study = Study(spark, data_dir)
    return sketches.estimate_footprints(study.pieces, study.model)
