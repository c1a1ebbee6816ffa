"""Train and evaluate linear models on per-layer coverage, using field visits as labels."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from hectagrid.execution import (
    collect_bounded,
    distinct_names,
    create_local_df,
    materialize,
)
from hectagrid.functions.common import double, named
from hectagrid.lattice import Lattice
from hectagrid.operators.joins import lookup_join
from hectagrid.operators.ranking import with_running_totals

# Lower bound on the mean squared error, so a perfect fit does not give probabilities of 0 or 1.
_MIN_SQUARED_ERROR = 0.02
# Round off floating-point noise caused by nondeterministic summation order.
_PROBABILITY_DECIMALS = 9


@dataclass(frozen=True)
class CoverageProfiles:
    """Per-square ``cover`` arrays in ``rows``, with the fraction covered by each of ``layers``."""

    rows: DataFrame
    layers: list[str]

    def materialized(self) -> Self:
        """Return a copy with ``rows`` materialized for reuse."""
        return replace(self, rows=materialize(self.rows))


def build_coverage_profiles(pieces: DataFrame, lattice: Lattice) -> CoverageProfiles:
    """Build a profile for every square with pieces, capping each layer's coverage at 1."""
    layers = distinct_names(pieces, "origin_layer")
    layer_indices = create_local_df(
        pieces.sparkSession, enumerate(layers), "slot int, origin_layer string"
    )
    coverage_exprs = ", ".join(
        f"least(sum(if(slot = {slot}, area, 0D)) / {lattice.square_area}, 1D)"
        for slot in range(len(layers))
    )
    coverage = (
        pieces.join(broadcast(layer_indices), "origin_layer")
        .selectExpr("square_id", "slot", "coalesce(area_overlap, 0D) AS area")
        .groupBy("square_id")
        .agg(*named(cover=f"cast(array({coverage_exprs}) AS array<double>)"))
    )
    return CoverageProfiles(coverage, layers)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one coverage weight per layer, trained on ``visits`` samples."""

    weights: dict[str, float]
    intercept: float
    visits: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per layer."""
        rows = [(*item, self.intercept, self.visits) for item in self.weights.items()]
        schema = "origin_layer string, weight double, intercept double, visits bigint"
        return create_local_df(spark, rows, schema)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model serialized by :meth:`to_table`."""
        rows = collect_bounded(table, "layers")
        weights = {row.origin_layer: row.weight for row in rows}
        return (
            cls(weights, rows[0].intercept, rows[0].visits) if rows else cls({}, 0.0, 0)
        )

    def probabilities(self, profiles: CoverageProfiles) -> DataFrame:
        """Predict each square's ``probability`` from its log odds. Unseen layers get weight 0."""
        weights = ", ".join(
            double(self.weights.get(layer, 0.0)) for layer in profiles.layers
        )
        terms = f"zip_with(cover, array({weights}), (share, weight) -> share * weight)"
        log_odds = (
            f"aggregate({terms}, {double(self.intercept)}, (sum, term) -> sum + term)"
        )
        probability = f"round(1 / (1 + exp(-{log_odds})), {_PROBABILITY_DECIMALS})"
        return profiles.rows.selectExpr("square_id", f"{probability} AS probability")


def _compute_moments(
    profiles: CoverageProfiles, labelled: DataFrame
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the count, means and scatter matrix of coverage and ``label`` in one pass.

    Visits to squares without a profile get zero coverage.
    """
    num_terms = len(profiles.layers) + 2
    coverage = f"coalesce(cover, array_repeat(0D, {len(profiles.layers)}))"
    samples = lookup_join(labelled, profiles.rows, "square_id").selectExpr(
        f"concat(array(1D), {coverage}, array(double(label))) AS terms"
    )
    sum_exprs = ", ".join(f"sum(products[{column}])" for column in range(num_terms))
    matrix_rows = (
        samples.mapInPandas(_compute_gram_matrices, "row int, products array<double>")
        .groupBy("row")
        .agg(expr(f"array({sum_exprs})"))
    )
    gram = np.array(
        [values for _, values in sorted(collect_bounded(matrix_rows, "layers"))]
    )
    if not len(gram):
        return 0, np.zeros(num_terms - 1), np.zeros((num_terms - 1, num_terms - 1))
    count, totals = gram[0, 0], gram[0, 1:]
    return round(count), totals / count, gram[1:, 1:] - np.outer(totals, totals) / count


def _compute_gram_matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        terms = np.stack(batch["terms"])
        yield pd.DataFrame(
            {"row": range(terms.shape[1]), "products": list(terms.T @ terms)}
        )


def fit_ridge(
    profiles: CoverageProfiles, labelled: DataFrame, penalty: float = 1.0
) -> LinearModel:
    """Fit ridge regression with an L2 ``penalty`` on the weights but not on the intercept."""
    n_visits, means, scatter = _compute_moments(profiles, labelled)
    if not n_visits:
        return LinearModel({}, 0.0, 0)
    regularised = scatter[:-1, :-1] + penalty * np.eye(len(profiles.layers))
    weights = np.linalg.solve(regularised, scatter[:-1, -1])
    intercept = means[-1] - means[:-1] @ weights
    return LinearModel(
        dict(zip(profiles.layers, weights.tolist())), float(intercept), n_visits
    )


def fit_discriminant(profiles: CoverageProfiles, labelled: DataFrame) -> LinearModel:
    """Fit the log odds of a true ``label`` using linear discriminant analysis (LDA).

    LDA coefficients are proportional to the least-squares coefficients, so unlike logistic
    regression this needs only one pass over the visits.
    """
    n_visits, means, scatter = _compute_moments(profiles, labelled)
    sum_squares = np.diag(scatter)[:-1]
    has_variance = sum_squares > 1e-9 * n_visits * means[:-1] ** 2
    scale = np.where(
        has_variance, 1 / np.sqrt(np.where(has_variance, sum_squares, 1.0)), 0.0
    )
    standardised = scatter[:-1, :-1] * np.outer(scale, scale) + 1e-6 * np.eye(
        len(scale)
    )
    coefs = scale * np.linalg.solve(standardised, scale * scatter[:-1, -1])
    explained_ss = coefs @ scatter[:-1, -1]
    mse = max((scatter[-1, -1] - explained_ss) / max(n_visits, 1), _MIN_SQUARED_ERROR)
    prior = (n_visits * means[-1] + 0.5) / (n_visits + 1)
    r_squared = explained_ss / scatter[-1, -1] if scatter[-1, -1] > 0 else 0.0
    midpoint = means[:-1] @ coefs + r_squared * (0.5 - prior)
    intercept = math.log(prior / (1 - prior)) - midpoint / mse
    return LinearModel(
        dict(zip(profiles.layers, (coefs / mse).tolist())), float(intercept), n_visits
    )


def evaluate_predictions(probabilities: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return one row with the count of ``visits`` with a prediction, ROC AUC and Brier score."""
    label_counts = (
        lookup_join(labelled, probabilities, "square_id", "inner")
        .groupBy("probability")
        .agg(*named(yes="double(count_if(label))", no="double(count_if(NOT label))"))
    )
    squared_error = "sum(yes * pow(1 - probability, 2) + no * pow(probability, 2))"
    return with_running_totals(
        label_counts, ["probability"], no_so_far="no"
    ).selectExpr(
        "coalesce(bigint(sum(yes + no)), 0) AS visits",
        "try_divide(sum(yes * (no_so_far - no / 2)), sum(yes) * sum(no)) AS area_under_roc",
        f"{squared_error} / sum(yes + no) AS brier_score",
    )
