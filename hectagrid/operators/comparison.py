"""Compare categories and layers square by square."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from hectagrid.execution import create_local_df, materialize
from hectagrid.functions.common import round_score, double, named, string_array, total
from hectagrid.model import Model
from hectagrid.operators.rollup import join_categories

_CORRELATIONS_SCHEMA = """
    category_a string, category_b string, squares bigint, correlation double, conflicts bigint"""


def compute_suitability_index(
    vectors: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Min-max scale each category's scores to 0-100 and compute the weighted mean per square.

    Missing scores are treated as 0. Categories with no scores are excluded, as are their weights.
    """
    vectors = materialize(vectors)
    scores = [f"coalesce(scores[{i}], 0D)" for i in range(len(weights))]
    stats = vectors.selectExpr(
        "count(*)",
        *(
            f"struct(count(scores[{i}]), min({s}), max({s}))"
            for i, s in enumerate(scores)
        ),
    ).first()[1:]
    total_weight = sum(weight for weight, (count, _, _) in zip(weights, stats) if count)
    terms = [
        f"{double(weight)} * (({score} - {double(min_score)}) / {double(max_score - min_score)})"
        for score, weight, (count, min_score, max_score) in zip(scores, weights, stats)
        if count and max_score > min_score
    ]
    return vectors.selectExpr(
        "square_id",
        f"100 * try_divide({' + '.join(['0D', *terms])}, {double(total_weight)}) AS suitability",
        "size(array_compact(scores)) AS categories_present",
    )


def explain_scores(pieces: DataFrame, model: Model) -> DataFrame:
    """Return layer gains, losses and the dominant layer for each square of the combined map."""
    dominant_layer = (
        f"min(struct(-{round_score('abs(contribution)')}, origin_layer, contribution))"
    )
    return (
        join_categories(pieces, model, model.included)
        .groupBy("square_id", "origin_layer")
        .agg(*named(contribution=total("feature_score")))
        .groupBy("square_id")
        .agg(
            *named(
                layers="int(count(*))",
                gains="sum(greatest(contribution, 0D))",
                losses="sum(least(contribution, 0D))",
                main_layer=f"{dominant_layer}.origin_layer",
                main_contribution=f"{dominant_layer}.contribution",
            )
        )
    )


def compute_correlations(vectors: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute Pearson correlation and count opposite-sign squares per pair of scored categories.

    All pairs are computed in a single pass over the score vectors. Missing scores are treated as 0.
    """
    indices = range(len(categories))
    pair_exprs = [
        f"""named_struct('a', {a}, 'b', {b}, 'squares', count(*),
            'used', count(scores[{a}]) > 0 AND count(scores[{b}]) > 0,
            'correlation', if(min(s{a}) = max(s{a}) OR min(s{b}) = max(s{b}), NULL,
                try_divide(covar_pop(s{a}, s{b}), stddev_pop(s{a}) * stddev_pop(s{b}))),
            'conflicts', count_if(sign{a} * sign{b} < 0))"""
        for a, b in combinations(sorted(indices, key=categories.__getitem__), 2)
    ]
    if not pair_exprs:
        return create_local_df(vectors.sparkSession, [], _CORRELATIONS_SCHEMA)
    return (
        vectors.selectExpr(
            "scores", *(f"coalesce(scores[{i}], 0D) AS s{i}" for i in indices)
        )
        .selectExpr(
            "*", *(f"signum({round_score(f's{i}')}) AS sign{i}" for i in indices)
        )
        .agg(*named(pairs=f"array({', '.join(pair_exprs)})"))
        .selectExpr("inline(filter(pairs, pair -> pair.used))")
        .selectExpr(
            f"get({string_array(categories)}, a) AS category_a",
            f"get({string_array(categories)}, b) AS category_b",
            "squares",
            "correlation",
            "conflicts",
        )
    )


def compute_cooccurrence(pieces: DataFrame) -> DataFrame:
    """Compute co-occurrence count, Jaccard index and lift for layer pairs with area in a square.

    Squares are pre-aggregated by layer set before pairs are generated. Set size is bounded by the
    number of layers, regardless of how many pieces a square has.
    """
    layer_set_counts = materialize(
        pieces.filter("area_overlap > 0")
        .groupBy("square_id")
        .agg(*named(layers="sort_array(collect_set(origin_layer))"))
        .groupBy("layers")
        .agg(*named(squares="count(*)"))
    )
    exploded = layer_set_counts.selectExpr(
        "layers", "squares", "posexplode(layers) AS (i, layer_a)"
    )
    layer_counts = exploded.groupBy("layer_a").agg(*named(squares_a="sum(squares)"))
    return (
        exploded.selectExpr(
            "*", "explode(slice(layers, i + 2, size(layers))) AS layer_b"
        )
        .groupBy("layer_a", "layer_b")
        .agg(*named(squares_both="sum(squares)"))
        .join(layer_counts, "layer_a")
        .join(layer_counts.toDF("layer_b", "squares_b"), "layer_b")
        .withColumn("squares", layer_set_counts.selectExpr("sum(squares)").scalar())
        .selectExpr(
            "layer_a",
            "layer_b",
            "squares_a",
            "squares_b",
            "squares_both",
            "squares_both / (squares_a + squares_b - squares_both) AS jaccard",
            "double(squares_both) * squares / (double(squares_a) * squares_b) AS lift",
        )
    )
