"""Aggregate scored pieces per square, by category and for the combined map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hectagrid.execution import materialize
from hectagrid.functions.common import named, is_in, percent, text, total
from hectagrid.functions.geometry import BOUNDS
from hectagrid.lattice import Lattice
from hectagrid.model import Model
from hectagrid.operators.joins import broadcast_if_small

CATEGORY_SQUARE_KEY = ("category_name", "square_id")
CATEGORY_AGGREGATES = {
    "pieces": "count(*)",
    "category_area_overlap": total("area_overlap"),
    "category_score": total("feature_score"),
}


def join_categories(
    pieces: DataFrame, model: Model, categories: Sequence[str] | None
) -> DataFrame:
    """Join each piece to those of ``categories`` (default: all) that contain its layer."""
    categories = list(model.categories) if categories is None else categories
    # The join would also drop the other layers, but only a filter is pushed down to the scan.
    filtered = pieces.filter(is_in("origin_layer", model.layers_of(*categories)))
    return filtered.join(model.memberships(categories), "origin_layer")


def aggregate_categories(
    pieces: DataFrame, model: Model, categories: Sequence[str] | None = None
) -> DataFrame:
    """Count ``pieces`` and sum their area and score per category and square; nulls count as 0."""
    return (
        join_categories(pieces, model, categories)
        .groupBy(*CATEGORY_SQUARE_KEY)
        .agg(*named(**CATEGORY_AGGREGATES))
    )


def with_average_score(sums: DataFrame) -> DataFrame:
    """Add ``category_avg_score``, the mean score of the category's pieces in the square."""
    return sums.withColumn("category_avg_score", expr("category_score / pieces"))


def with_coverage(sums: DataFrame, lattice: Lattice) -> DataFrame:
    """Add the summed area as a percentage of a full square; it can exceed 100 if pieces overlap."""
    coverage = percent("category_area_overlap", lattice.square_area)
    return sums.withColumn("category_item_percentage_overlap", expr(coverage))


def with_shares(sums: DataFrame, lattice: Lattice, by: Sequence[str] = ()) -> DataFrame:
    """Add the coverage and each square's percentage of the total area in its ``by`` group."""
    sums = materialize(sums)
    totals = sums.groupBy(*by).agg(*named(whole="sum(category_area_overlap)"))
    if by:
        with_total = sums.join(broadcast_if_small(totals), list(by))
    else:
        with_total = sums.withColumn("whole", totals.scalar())
    share = expr(percent("category_area_overlap", "whole"))
    shares = with_total.withColumn("category_item_percentage_population", share).drop(
        "whole"
    )
    return with_coverage(shares, lattice)


def combine_categories(category_tables: DataFrame, lattice: Lattice) -> DataFrame:
    """Sum the category tables per square. Average scores are summed, not averaged again."""
    sum_exprs = {
        name: f"sum({name})" for name in (*CATEGORY_AGGREGATES, "category_avg_score")
    }
    bound_exprs = {bound: f"max({bound})" for bound in BOUNDS}
    return with_shares(
        category_tables.groupBy("square_id").agg(*named(**sum_exprs, **bound_exprs)),
        lattice,
    )


def upsert_category_sums(sums: DataFrame, pieces: DataFrame) -> DataFrame:
    """Upsert pieces into one category's sums; ``change`` is 'updated', 'inserted' or 'kept'."""
    increments = pieces.groupBy("square_id").agg(*named(**CATEGORY_AGGREGATES))
    combined = sums.select(
        "square_id", *CATEGORY_AGGREGATES, lit(True).alias("known")
    ).unionByName(increments.withColumn("known", lit(False)))
    change = """CASE WHEN bool_and(known) THEN 'kept'
                     WHEN bool_or(known) THEN 'updated' ELSE 'inserted' END"""
    sum_exprs = {name: f"sum({name})" for name in CATEGORY_AGGREGATES}
    return combined.groupBy("square_id").agg(*named(change=change, **sum_exprs))


def compute_total_scores(pieces: DataFrame, model: Model) -> DataFrame:
    """Return the ``total_score`` over the included categories for each square that has pieces."""
    included = join_categories(pieces, model, model.included)
    return included.groupBy("square_id").agg(*named(total_score=total("feature_score")))


def build_score_vectors(
    pieces: DataFrame, model: Model, categories: Sequence[str]
) -> DataFrame:
    """Build a ``scores`` array per square: one element per category, null if it has no pieces."""
    sum_exprs = ", ".join(
        f"sum(if(category_name = {text(name)}, coalesce(feature_score, 0D), NULL))"
        for name in categories
    )
    return (
        join_categories(pieces, model, categories)
        .groupBy("square_id")
        .agg(*named(scores=f"cast(array({sum_exprs}) AS array<double>)"))
    )
