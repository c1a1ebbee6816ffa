"""Compute approximate statistics for gridded layers in one pass using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from hectagrid.execution import materialize
from hectagrid.functions.common import double, named
from hectagrid.model import Model

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# HyperLogLog distinct counts use 2**SKETCH_BITS registers, for a standard error of about 0.8%.
SKETCH_BITS = 14


def estimate_score_quantiles(
    pieces: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the approximate ``score`` per layer and ``percentile``, with the exact count ``n``."""
    quantiles = ", ".join(double(percentile / 100) for percentile in percentiles)
    scores = (
        f"percentile_approx(feature_score, array({quantiles}), {QUANTILE_ACCURACY})"
    )
    return (
        pieces.filter("feature_score IS NOT NULL")
        .groupBy("origin_layer")
        .agg(*named(n="count(*)", scores=scores))
        .select("*", posexplode(lit(list(percentiles))).alias("i", "percentile"))
        .selectExpr("origin_layer", "percentile", "n", "scores[i] AS score")
    )


def estimate_footprints(pieces: DataFrame, model: Model) -> DataFrame:
    """Count ``pieces`` and estimate distinct ``squares`` and ``features`` per layer and category.

    Category estimates merge the sketches of the category's layers, which avoids a second pass.
    """
    layer_sketches = materialize(
        pieces.groupBy("origin_layer").agg(
            *named(
                pieces="count(*)",
                squares=f"hll_sketch_agg(xxhash64(square_id), {SKETCH_BITS})",
                features=f"hll_sketch_agg(xxhash64(origin_layer, origin_featureid), {SKETCH_BITS})",
            )
        )
    )
    category_sketches = layer_sketches.join(
        model.memberships(model.categories), "origin_layer"
    )
    measures = ("pieces", "squares", "features")
    return (
        layer_sketches.selectExpr("'layer' AS scope", "origin_layer AS name", *measures)
        .union(category_sketches.selectExpr("'category'", "category_name", *measures))
        .groupBy("scope", "name")
        .agg(
            *named(
                pieces="sum(pieces)",
                squares="hll_sketch_estimate(hll_union_agg(squares))",
                features="hll_sketch_estimate(hll_union_agg(features))",
            )
        )
    )
