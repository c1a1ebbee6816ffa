"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from hectagrid.execution import materialize
from hectagrid.llm import blocks
from hectagrid.llm.boosting import BoostingParams, Forest, fit_forest
from hectagrid.llm.frames import bounded_sample
from hectagrid.llm.text_statistics import compute_statistics

MAX_TRAINING_ROWS = 200_000
# Below 0.5 to favour recall: dropping a good document costs more than keeping a borderline one.
ACCEPT_THRESHOLD = 0.3

SIZE_FEATURES = ("n_words", "n_lines")
RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_capitalised_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_stops", "n_words"),
    ("n_commas", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_upper", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_punctuation", "word_chars"),
)
FEATURE_COUNT = len(SIZE_FEATURES) + len(RATIO_FEATURES)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees to ``labels(doc_id, quality)``, using only text statistics as features.

    Samples at most ``max_rows`` labelled documents by a hash of their ids. Labels other than 0 and
    1, or with no matching document, are ignored. Rows are deduplicated, and a document with both
    labels is an example of both classes. With no labels, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = bounded_sample(materialize(matched_labels), max_rows, ["doc_id"])
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            blocks.apply_text_udf(_extract_feature_lists, "array<double>").alias("x"),
        )
        .distinct()
    )
    # Sample again, since an id shared by many distinct texts could push the total past max_rows.
    sample = bounded_sample(materialize(examples), max_rows, ["doc_id", "x"]).toArrow()
    features = (
        sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURE_COUNT)
    )
    return fit_forest(features, sample["quality"].to_numpy(), params)


def score_quality(
    docs: DataFrame, forest: Forest, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``predicted``, 1 if score >= threshold.

    Requires no shuffle. A null or empty text is scored like any other, with all statistics 0.
    """
    scored = docs.withColumn("score", _score(forest))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_accepted(
    docs: DataFrame, forest: Forest, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return the input rows, unchanged, for which :func:`score_quality` predicts 1."""
    return docs.filter(_score(forest) >= threshold)


def _score(forest: Forest) -> Column:
    return blocks.apply_text_udf(
        lambda texts: pa.array(forest.probabilities(_extract_features(texts))), "double"
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = compute_statistics(texts)
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIO_FEATURES
    ]
    return np.column_stack([*(counts[name] for name in SIZE_FEATURES), *ratios])


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return blocks.make_list_array(
        np.arange(len(texts) + 1) * FEATURE_COUNT, _extract_features(texts).ravel()
    )
