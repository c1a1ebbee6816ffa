"""Classify scores for map legends."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hectagrid.execution import collect_bounded, materialize
from hectagrid.functions.common import round_score, named
from hectagrid.operators.ranking import with_count_below

NEW_BINS_PER_PASS = 500


def classify_by_quantiles(
    category_scores: DataFrame, num_classes: int = 10
) -> DataFrame:
    """Add each grid cell's exact ``percentile`` and quantile ``score_class`` per category."""
    ranked_df = with_count_below(
        materialize(category_scores), round_score("category_score"), ["category_name"]
    )
    return ranked_df.selectExpr(
        *category_scores.columns,
        "100D * rows_below / group_rows AS percentile",
        f"int(1 + {num_classes:d} * rows_below div group_rows) AS score_class",
    )


def classify_by_natural_breaks(
    scores: DataFrame, num_classes: int = 7, tolerance: float = 0.04
) -> DataFrame:
    """Add a ``score_class`` for each ``total_score`` using Jenks natural breaks.

    Breaks are computed on a histogram to minimize the within-class sum of squared errors (SSE).
    The bins with the highest SSE are split until the result is guaranteed to be within a relative
    ``tolerance`` of the optimum. The bound holds because replacing each score with its bin mean
    changes the root SSE of any classification by at most the root of the total within-bin SSE.
    """
    values_df = materialize(
        scores.withColumn("value", expr(round_score("total_score")))
    )
    bin_edges: Sequence[float] = []
    while True:
        histogram = _collect_histogram(values_df, bin_edges)
        break_indices, sse = _find_optimal_breaks(
            histogram["mean"].to_numpy(), histogram["rows"].to_numpy(), num_classes
        )
        within_bin_sse = histogram["loss"].sum()
        sse_lower_bound = max(np.sqrt(sse) - np.sqrt(within_bin_sse), 0) ** 2
        if (
            within_bin_sse == 0
            or sse + within_bin_sse <= (1 + tolerance) * sse_lower_bound
        ):
            break
        bin_edges = _refine_cuts(histogram)
    classified_df = _with_bin(
        values_df, histogram["lowest"].iloc[break_indices].tolist()
    )
    return classified_df.selectExpr(*scores.columns, "int(bin) + 1 AS score_class")


def _with_bin(df: DataFrame, bin_edges: Sequence[float]) -> DataFrame:
    """Add a zero-based ``bin`` index: the number of bin edges at or below ``value``."""
    if not bin_edges:
        return df.withColumn("bin", lit(0.0))
    bucketizer = Bucketizer(
        splits=[-np.inf, *bin_edges, np.inf], inputCol="value", outputCol="bin"
    )
    return bucketizer.transform(df)


def _collect_histogram(df: DataFrame, bin_edges: Sequence[float]) -> pd.DataFrame:
    agg_exprs = {
        "lowest": "min(value)",
        "highest": "max(value)",
        "rows": "count(*)",
        "mean": "avg(value)",
        "loss": "if(min(value) = max(value), 0D, var_pop(value) * count(*))",
    }
    bins_df = (
        _with_bin(df, bin_edges).groupBy("bin").agg(*named(**agg_exprs)).drop("bin")
    )
    return pd.DataFrame(
        sorted(collect_bounded(bins_df, "bins")), columns=list(agg_exprs), dtype=float
    )


def _refine_cuts(histogram: pd.DataFrame) -> list[float]:
    """Return evenly spaced edges within each bin, allocating more to bins with higher SSE."""
    weights = np.cbrt(histogram["loss"])
    edge_counts = 1 + np.floor(NEW_BINS_PER_PASS * weights / weights.sum()).astype(int)
    edge_counts += weights >= weights.mean()
    bin_edges = map(np.linspace, histogram["lowest"], histogram["highest"], edge_counts)
    return np.unique(np.concatenate(list(bin_edges))).tolist()


def _find_optimal_breaks(
    means: np.ndarray, rows: np.ndarray, num_classes: int
) -> tuple[list[int], float]:
    """Run exact Fisher-Jenks optimization on bin means weighted by their row counts.

    Return the starting bin index of each class except the lowest, and the minimum SSE.
    """
    num_bins = len(means)
    num_classes = min(num_classes, num_bins)
    min_sse = np.full((num_classes + 1, num_bins + 1), np.inf)
    min_sse[0, 0] = 0.0
    backpointers = np.zeros(min_sse.shape, dtype=int)
    for end in range(1, num_bins + 1):
        offsets, weights = means[:end][::-1] - means[end - 1], rows[:end][::-1]
        counts, sums, sums_of_squares = (
            (weights * offsets**power).cumsum() for power in range(3)
        )
        segment_sse = sums_of_squares - sums**2 / counts
        candidate_sse = min_sse[:-1, :end] + np.maximum(segment_sse[::-1], 0.0)
        backpointers[1:, end], min_sse[1:, end] = candidate_sse.argmin(
            axis=1
        ), candidate_sse.min(axis=1)
    break_indices, end = [], num_bins
    for class_count in range(num_classes, 1, -1):
        end = backpointers[class_count, end]
        break_indices.insert(0, end)
    return break_indices, min_sse[num_classes, num_bins]
