"""Test boosted trees against a reference traversal and classifier accuracy on held-out labels."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from hectagrid.execution import create_local_df
from hectagrid.llm import queries
from hectagrid.llm.boosting import BoostingParams, fit_forest
from hectagrid.llm.frames import bounded_sample, held_out
from hectagrid.llm.quality_classifier import (
    filter_accepted,
    score_quality,
    train_classifier,
)
from tests.builders import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    collect_checking_passthrough,
    get_executed_plan,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 2] > -0.2)).astype(int)
    forest = fit_forest(features[:2_000], labels[:2_000])
    probabilities = forest.probabilities(features[2_000:])
    assert ((probabilities > 0.5) == labels[2_000:]).mean() > 0.97

    for row, probability in zip(features[2_000:2_020], probabilities):
        margin = forest.prior
        for feature, threshold, leaf_value in zip(
            forest.feature, forest.threshold, forest.leaf_value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (1 if row[feature[node]] <= threshold[node] else 2)
            margin += leaf_value[node - len(feature)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_decision_stump_matches_hand_computed_values():
    params = BoostingParams(trees=1, depth=1, learning_rate=1)
    features = np.array([[7, 1], [7, 2], [7, 4], [7, 9.0]])
    forest = fit_forest(features, np.array([0, 0, 1, 1]), params)
    assert (forest.prior, forest.feature[0, 0], forest.threshold[0, 0]) == (0, 1, 3)
    assert forest.leaf_value[0] == pytest.approx([-1 / 1.5, 1 / 1.5])


def test_per_class_recall_on_held_out_documents(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_df = predictions_df.groupBy("quality").agg(
        expr("avg(int(predicted = quality)) AS right")
    )
    recall = collect_by_key(recall_df, "quality", "right")
    assert recall[0] >= 0.9 and recall[1] >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped_label = when(held_out(5), 1 - col("quality")).otherwise(col("quality"))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_documents(spark, data_dir)
    baseline_forest = queries.train_classifier_from_labels(docs, data_dir)
    flipped_forest = queries.train_classifier_from_labels(
        docs.repartition(5), str(tmp_path)
    )
    assert np.array_equal(baseline_forest.leaf_value, flipped_forest.leaf_value)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions: int) -> list:
        return bounded_sample(
            spark.range(5_000, numPartitions=num_partitions), 40, ["id"]
        ).collect()

    assert len(collect_sample(1)) == 40 and collect_sample(1) == collect_sample(7)


def test_handles_edge_case_rows_invalid_labels_and_empty_input(spark):
    # Deliberately corrupt every other text to create the low-quality examples.
    texts = [generate_text(n).replace(" ", "$$$ " if n % 2 else " ") for n in range(40)]
    label_rows = [(n, 1 - n % 2) for n in range(40)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (99, 0),
        (2, 7),
    ]
    docs = make_numbered_documents(spark, texts)
    labels_df = create_local_df(spark, label_rows, LABELS_SCHEMA)
    forest = train_classifier(docs, labels_df)
    assert sorted(row.doc_id for row in filter_accepted(docs, forest).collect()) == [
        *range(0, 40, 2)
    ]

    edge_case_docs = make_edge_case_documents(spark, "SCORE", "predicted", "quality")
    scored_df = score_quality(
        edge_case_docs, train_classifier(edge_case_docs, labels_df)
    )
    rows = collect_checking_passthrough(scored_df)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        get_executed_plan(scored_df.filter("predicted = 1")).count("ArrowEvalPython")
        == 1
    )
    assert filter_accepted(edge_case_docs, forest).columns == edge_case_docs.columns

    untrained_forest = train_classifier(docs.limit(0), labels_df)
    assert {row.score for row in score_quality(docs, untrained_forest).collect()} == {
        0.5
    }
    assert score_quality(docs.limit(0), forest).count() == 0
