"""Test natural breaks, sampling, sketches and fitted models against NumPy reference results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from hectagrid.execution import create_local_df
from hectagrid.operators import classes, clustering, learning, selection
from hectagrid.plans import models
from hectagrid.queries import comparisons, fieldwork, sql
from hectagrid.study import Study
from tests.builders import LATTICE, collect_by_key, pieces, table
from tests.tables import run_sql, fetch_sql_rows

SCORES_SCHEMA = "square_id string, total_score double"


@pytest.fixture(scope="module")
def delivered(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/gridded_pieces.parquet")


@pytest.fixture(scope="module")
def covers(delivered) -> pd.DataFrame:
    areas = delivered.groupby(["square_id", "origin_layer"])["area_overlap"].sum()
    return (areas.unstack(fill_value=0) / 10_000).clip(upper=1)


@pytest.fixture(scope="module")
def visits(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/site_surveys.parquet").drop_duplicates(
        "survey_id"
    )


def optimal_loss(values: np.ndarray, num_classes: int) -> float:
    values = np.sort(values)
    min_loss = np.full((num_classes + 1, len(values) + 1), np.inf)
    min_loss[:, 0] = 0.0
    for start in range(len(values)):
        window = pd.Series(values[start:]).expanding()
        candidate_loss = (
            min_loss[:-1, start, None]
            + (window.var(ddof=0) * window.count()).to_numpy()
        )
        min_loss[1:, start + 1 :] = np.minimum(
            min_loss[1:, start + 1 :], candidate_loss
        )
    return min_loss[-1, -1]


def assert_near_optimal_breaks(classified_pdf: pd.DataFrame) -> None:
    classified_pdf = classified_pdf.sort_values("total_score")
    scores = classified_pdf["total_score"]
    class_ids = classified_pdf["score_class"]
    assert class_ids.is_monotonic_increasing
    assert class_ids.unique().tolist() == list(range(1, min(scores.nunique(), 7) + 1))
    assert class_ids.groupby(scores).nunique().max() == 1
    loss = ((scores - scores.groupby(class_ids).transform("mean")) ** 2).sum()
    assert loss <= 1.05 * optimal_loss(scores.to_numpy(), 7)


def test_natural_breaks_on_sample_data(spark, data_dir):
    assert_near_optimal_breaks(
        comparisons.natural_break_classes(spark, data_dir).toPandas()
    )


@pytest.mark.parametrize(
    "values",
    [
        [*np.random.default_rng(1).lognormal(5, 1, 150), *[0.0] * 70, -1e7, 1e12],
        [3.0, 3.0, -1.0, 8.5],
        [2.0, 2.0],
    ],
    ids=["outliers_and_ties", "few_values", "one_value"],
)
def test_natural_breaks_are_near_optimal(spark, values):
    scores_df = create_local_df(
        spark, [(str(i), value) for i, value in enumerate(values)], SCORES_SCHEMA
    )
    assert_near_optimal_breaks(
        classes.classify_by_natural_breaks(scores_df, 7).toPandas()
    )


def test_stratified_sample_is_exact_unbiased_and_deterministic(spark):
    squares_df = spark.range(-21, 9_500).selectExpr(
        "string(id) square_id", "double(id) total_score"
    )
    sample_pdf, repartitioned_pdf = (
        selection.stratified_sample(selection.with_stratum(df, 8_000), 20).toPandas()
        for df in (squares_df, squares_df.repartition(7))
    )
    assert set(sample_pdf["square_id"]) == set(repartitioned_pdf["square_id"])
    strata = {
        "low": range(-21, 1),
        "middle": range(1, 8_000),
        "high": range(8_000, 9_500),
    }
    for stratum, scores in strata.items():
        stratum_pdf = sample_pdf[sample_pdf["stratum"] == stratum]
        assert len(stratum_pdf) == math.ceil(len(scores) / 20)
        assert stratum_pdf["sample_weight"].sum() == pytest.approx(len(scores))
        std_error = np.std(scores) / math.sqrt(len(stratum_pdf))
        assert abs(stratum_pdf["total_score"].mean() - np.mean(scores)) < 4 * std_error


def test_survey_sample_excludes_surveyed_cells(spark, data_dir):
    query = """
        SELECT square_id, CASE WHEN round(total_score, 6) <= 0 THEN 'low'
                               WHEN round(total_score, 6) < 8000 THEN 'middle' ELSE 'high' END
        FROM cells JOIN total_scores USING (square_id) ANTI JOIN site_surveys USING (square_id)"""
    strata = pd.Series(dict(fetch_sql_rows(data_dir, query)))
    sample_pdf = fieldwork.sample_cells_for_survey(spark, data_dir).toPandas()
    assert sample_pdf["stratum"].tolist() == strata[sample_pdf["square_id"]].tolist()
    assert (
        dict(zip(sample_pdf["stratum"], sample_pdf["stratum_size"]))
        == strata.value_counts().to_dict()
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, delivered):
    estimates = comparisons.approx_score_quantiles(spark, data_dir).collect()
    scores = delivered.dropna(subset="feature_score").groupby("origin_layer")[
        "feature_score"
    ]
    assert len(estimates) == 7 * scores.ngroups
    for layer, percentile, n, score in estimates:
        values = scores.get_group(layer)
        assert n == len(values) and (values == score).any()
        assert (values < score).sum() <= (percentile / 100 + 0.002) * n + 1
        assert (values <= score).sum() >= (percentile / 100 - 0.002) * n - 1


def test_approx_footprints_are_within_tolerance(spark, data_dir, delivered):
    categorised_pdf = delivered.merge(
        run_sql(data_dir, sql.get_query_sql("memberships")).to_pandas()
    )
    groups = {("layer", name): rows for name, rows in delivered.groupby("origin_layer")}
    groups |= {
        ("category", name): rows
        for name, rows in categorised_pdf.groupby("category_name")
    }
    estimates = comparisons.approx_layer_footprints(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        rows = groups[row.scope, row.name]
        num_features = len(rows.drop_duplicates(["origin_layer", "origin_featureid"]))
        assert row.pieces == len(rows)
        assert row.squares == pytest.approx(
            rows["square_id"].nunique(), rel=0.05, abs=2
        )
        assert row.features == pytest.approx(num_features, rel=0.05, abs=2)


def test_learned_weights_match_ridge_regression(spark, data_dir, covers, visits):
    rated_pdf = visits.dropna(subset=["square_id", "rating"])
    design = (
        covers.reindex(rated_pdf["square_id"], fill_value=0)
        .assign(intercept=1.0)
        .to_numpy()
    )
    penalty = np.eye(design.shape[1])[:-1]
    targets = np.concatenate([rated_pdf["rating"], np.zeros(len(penalty))])
    *weights, intercept = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]
    weights_pdf = (
        fieldwork.learn_layer_weights(spark, data_dir)
        .toPandas()
        .set_index("origin_layer")
    )
    assert weights_pdf["weight"][covers.columns].tolist() == pytest.approx(
        weights, abs=1e-6
    )
    assert weights_pdf["intercept"].to_numpy() == pytest.approx(intercept)
    assert set(weights_pdf["visits"]) == {len(rated_pdf)}


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_predictions_generalise_to_holdout_set(
    spark, data_dir, covers, visits, workspace
):
    labelled_pdf = visits.dropna(subset=["surveyed_at", "suitable"]).astype(
        {"suitable": bool}
    )
    labelled_pdf = labelled_pdf[labelled_pdf["square_id"].isin(covers.index)]
    is_train = labelled_pdf["surveyed_at"] < pd.Timestamp("2024-10-01", tz="UTC")
    train_pdf = labelled_pdf[is_train]
    holdout_pdf = labelled_pdf[~is_train]
    design = covers.assign(intercept=1.0)
    coefficients = np.linalg.lstsq(
        design.loc[train_pdf["square_id"]], train_pdf["suitable"].astype(float)
    )[0]
    labels = holdout_pdf["suitable"].to_numpy()
    baseline_auc = area_under_roc(
        design.loc[holdout_pdf["square_id"]].to_numpy() @ coefficients, labels
    )

    predictions_df = fieldwork.predict_site_suitability(
        spark, data_dir, workspace.folder.path
    )

    probability = predictions_df.toPandas().set_index("square_id")["probability"]
    assert (
        sorted(probability.index) == sorted(covers.index)
        and probability.between(0, 1).all()
    )
    auc = area_under_roc(probability[holdout_pdf["square_id"]].to_numpy(), labels)
    assert auc >= max(baseline_auc - 0.01, 0.6)
    metrics = workspace.read(models.HOLDOUT_METRICS_REPORT).first()
    assert (metrics.visits, metrics.area_under_roc) == (
        len(holdout_pdf),
        pytest.approx(auc),
    )
    assert metrics.brier_score < labels.var()


def test_holdout_labels_do_not_leak_into_predictions(spark, data_dir, workspace):
    study = Study(spark, data_dir)
    flipped_label = col("suitable") != (col("surveyed_at") >= fieldwork.HOLDOUT_START)
    surveys_df = study.table("site_surveys").withColumn("suitable", flipped_label)
    results = []
    for variant in (study, study.with_tables(site_surveys=surveys_df)):
        predictions_df = models.predict_suitability(
            variant, workspace, fieldwork.HOLDOUT_START
        )
        auc = workspace.read(models.HOLDOUT_METRICS_REPORT).first().area_under_roc
        results.append(
            (collect_by_key(predictions_df, "square_id", "probability"), auc)
        )
    (original_probs, original_auc), (flipped_probs, flipped_auc) = results
    assert original_probs == pytest.approx(
        flipped_probs
    ) and original_auc == pytest.approx(1 - flipped_auc)


def test_empty_or_single_class_labels_yield_smoothed_prior(spark):
    rows = pieces(("a", "x", 100, 0), ("a", "y", None, 0), ("b", "z", 1e6, 0))
    profiles = learning.build_coverage_profiles(
        table(spark, "gridded_pieces", rows), LATTICE
    )
    for labels, expected in (
        ([], 0.5),
        ([("x", True), ("y", True), ("y", True)], 0.875),
    ):
        labelled_df = create_local_df(spark, labels, "square_id string, label boolean")
        predictions_df = learning.fit_discriminant(profiles, labelled_df).probabilities(
            profiles
        )
        assert collect_by_key(
            predictions_df, "square_id", "probability"
        ) == dict.fromkeys("xyz", expected)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_kmeans_loss(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 8, replace=False
    )
    while True:
        sq_distances = squared_distances(points, centroids)
        means = (
            pd.DataFrame(points).groupby(sq_distances.argmin(axis=1)).mean().to_numpy()
        )
        if np.array_equal(means, centroids):
            return sq_distances.min(axis=1).sum()
        centroids = means


def test_clustering_loss_is_close_to_converged_kmeans(
    spark, data_dir, covers, workspace
):
    clustered_df = fieldwork.cluster_cell_profiles(
        spark, data_dir, workspace.folder.path
    )
    clustered_pdf = clustered_df.toPandas().set_index("square_id").loc[covers.index]
    points = covers.to_numpy()
    cluster_ids = clustered_pdf["cluster"].to_numpy()
    sq_distances = squared_distances(
        points, covers.groupby(cluster_ids).mean().to_numpy()
    )
    assert set(cluster_ids) == set(range(8))
    assert clustered_pdf["distance"].to_numpy() ** 2 == pytest.approx(
        sq_distances[range(len(cluster_ids)), cluster_ids]
    )
    assert (sq_distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    best_loss = min(reference_kmeans_loss(points, seed) for seed in range(10))
    assert (clustered_pdf["distance"] ** 2).sum() <= 1.05 * best_loss
    sizes = collect_by_key(
        workspace.read(models.LANDSCAPE_TYPES_TABLE), "cluster", "squares"
    )
    assert sizes == dict(enumerate(np.bincount(cluster_ids)))


@pytest.mark.parametrize("different", [2, 4])
def test_rare_profiles_fill_empty_clusters(spark, different):
    rows = pieces(
        *(("a", f"s{i}", 1_000 * min(i, different - 1), 0) for i in range(60))
    )
    profiles = learning.build_coverage_profiles(
        table(spark, "gridded_pieces", rows), LATTICE
    )
    squares_pdf = clustering.cluster_profiles(profiles, 4).squares.toPandas()
    assert squares_pdf["cluster"].nunique() == different
    assert squares_pdf["distance"].max() < 1e-9


def test_finds_small_outlier_cluster_in_large_dataset(spark):
    common_profile = "array(id % 3 / 10 + id % 1000 / 1e6, 0D)"
    profiles_df = spark.range(100_000).selectExpr(
        "string(id) AS square_id",
        f"if(id IN (777, 77777), array(0D, 1D), {common_profile}) AS cover",
    )
    clusters_df = clustering.cluster_profiles(
        learning.CoverageProfiles(profiles_df, ["a", "b"]), 4
    ).clusters
    assert sorted(row.squares for row in clusters_df.collect()) == [
        2,
        33_332,
        33_333,
        33_333,
    ]
