"""Train models on the delivered layers and field visits, and save them to the workspace."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hectagrid.execution import materialize
from hectagrid.operators import learning
from hectagrid.operators.clustering import cluster_profiles
from hectagrid.operators.joins import lookup_join
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study

LAYER_WEIGHTS_TABLE = "models/layer_weights"
SUITABILITY_MODEL_TABLE = "models/suitability"
LANDSCAPE_TYPES_TABLE = "models/landscape_types"
HOLDOUT_METRICS_REPORT = "reports/held_out_quality"


def learn_weights(
    study: Study, workspace: Workspace, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of field ratings on layer coverage; write and return the weights."""
    labels = study.visits.dropna(subset=["square_id", "rating"]).withColumnRenamed(
        "rating", "label"
    )
    model = learning.fit_ridge(
        learning.build_coverage_profiles(study.pieces, study.lattice), labels, penalty
    )
    return workspace.replace(LAYER_WEIGHTS_TABLE, model.to_table(study.spark))


def predict_suitability(
    study: Study, workspace: Workspace, holdout_start: datetime
) -> DataFrame:
    """Train on visits before ``holdout_start`` and predict a ``probability`` for every square.

    The model is saved and reloaded for inference. Holdout visits are used only for evaluation.
    """
    profiles = learning.build_coverage_profiles(
        study.pieces, study.lattice
    ).materialized()
    labeled_visits = study.visits.dropna(subset=["suitable"]).withColumnRenamed(
        "suitable", "label"
    )
    labels = lookup_join(
        labeled_visits, profiles.rows.select("square_id"), "square_id", "left_semi"
    )
    is_holdout = col("surveyed_at") >= holdout_start
    model = learning.fit_discriminant(profiles, labels.filter(~is_holdout))
    model_table = workspace.replace(
        SUITABILITY_MODEL_TABLE, model.to_table(study.spark)
    )
    probabilities = materialize(
        learning.LinearModel.from_table(model_table).probabilities(profiles)
    )
    metrics = learning.evaluate_predictions(probabilities, labels.filter(is_holdout))
    workspace.replace(HOLDOUT_METRICS_REPORT, metrics)
    return probabilities


def cluster_landscape_types(
    study: Study, workspace: Workspace, count: int
) -> DataFrame:
    """Cluster the squares, write each cluster's size and mean profile, and return the assignments."""
    clustering = cluster_profiles(
        learning.build_coverage_profiles(study.pieces, study.lattice), count
    )
    workspace.replace(LANDSCAPE_TYPES_TABLE, clustering.clusters)
    return clustering.squares
