"""Measure how sensitive the top-ranked squares are to the weight of each category."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from hectagrid.execution import collect_bounded, create_local_df, materialize
from hectagrid.functions.common import SCORE_DECIMALS, Sql, round_score, double, named
from hectagrid.operators.joins import broadcast_if_small
from hectagrid.operators.ranking import with_rank

QUANTILE_ACCURACY = 2_000

# Scores that differ by more than this remain distinct when rounded for comparison.
_SCORE_MARGIN = double(2 * 10.0**-SCORE_DECIMALS)
_BASELINE_SCENARIO = 0


def compute_shortlist_sensitivity(
    vectors: DataFrame,
    categories: Sequence[str],
    weight_percents: Sequence[int] = (0, 50, 200),
    shortlist_fraction: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Count the baseline shortlist squares retained for each scored category and weight.

    No scenario needs a full sort. Each shortlist is defined by its cutoff square, which is found
    exactly by ranking only the few squares near the cutoff.
    """
    category_indices = range(len(categories))
    baseline = " + ".join(
        ["0D", *(f"coalesce(scores[{i}], 0D)" for i in category_indices)]
    )
    vectors = materialize(vectors.selectExpr("*", f"{baseline} AS baseline"))
    counts = vectors.selectExpr(
        "count(*)", *(f"count(scores[{i}])" for i in category_indices)
    )
    num_squares, *score_counts = counts.first()
    shortlist_size = math.ceil(num_squares * shortlist_fraction)
    weight_changes = [
        (i, weight)
        for i in category_indices
        if score_counts[i]
        for weight in weight_percents
    ]
    score_exprs = [
        f"baseline + {double(w / 100 - 1)} * coalesce(scores[{i}], 0D)"
        for i, w in weight_changes
    ]
    scenarios = vectors.selectExpr(
        "square_id",
        "baseline",
        f"posexplode(array({', '.join(['baseline', *score_exprs])})) AS (scenario, score)",
    )
    cutoffs = (
        _find_shortlist_cutoffs(
            scenarios, shortlist_size, num_squares, len(weight_changes) + 1
        )
        if num_squares
        else {}
    )
    cutoffs_df = create_local_df(
        vectors.sparkSession,
        [
            (
                scenario,
                categories[i],
                weight,
                shortlist_size,
                cutoffs[scenario],
                cutoffs[_BASELINE_SCENARIO],
            )
            for scenario, (i, weight) in enumerate(
                weight_changes, start=_BASELINE_SCENARIO + 1
            )
        ],
        """scenario int, category_name string, weight_percent int, shortlist bigint,
           last struct<score:double,id:string>, baseline_last struct<score:double,id:string>""",
    )
    in_both_shortlists = f"{_is_within_cutoff('score', 'last')} AND {_is_within_cutoff('baseline', 'baseline_last')}"
    return (
        scenarios.join(broadcast(cutoffs_df), "scenario")
        .groupBy("category_name", "weight_percent", "shortlist")
        .agg(
            *named(
                kept=f"count_if({in_both_shortlists})", cutoff_score="max(last.score)"
            )
        )
    )


def _is_within_cutoff(score: Sql, cutoff: Sql) -> Sql:
    """Return a predicate for whether a square ranks at or above a shortlist's cutoff square."""
    rounded_score = round_score(score)
    rounded_cutoff = round_score(f"{cutoff}.score")
    return f"""if(abs({score} - {cutoff}.score) > {_SCORE_MARGIN}, {score} > {cutoff}.score,
                  {rounded_score} > {rounded_cutoff} OR {rounded_score} = {rounded_cutoff} AND square_id <= {cutoff}.id)"""


def _find_shortlist_cutoffs(
    scenarios: DataFrame, shortlist_size: int, num_squares: int, num_scenarios: int
) -> dict:
    """Map each scenario to the score and ID of the square at rank ``shortlist_size``."""
    quantile = 1 - shortlist_size / num_squares
    margin = 3 / QUANTILE_ACCURACY + 2 / num_squares
    cutoff_rows = _search_quantile_band(
        scenarios, shortlist_size, max(quantile - margin, 0), min(quantile + margin, 1)
    )
    if len(cutoff_rows) < num_scenarios:
        cutoff_rows = _search_quantile_band(scenarios, shortlist_size, 0, 1)
    return {row.scenario: (row.score, row.square_id) for row in cutoff_rows}


def _search_quantile_band(
    scenarios: DataFrame, shortlist_size: int, low: float, high: float
) -> list[Row]:
    """Find cutoffs by ranking squares between two approximate quantiles and counting those above."""
    band = f"percentile_approx(score, array({double(low)}, {double(high)}), {QUANTILE_ACCURACY})"
    with_band = scenarios.join(
        broadcast_if_small(scenarios.groupBy("scenario").agg(*named(band=band))),
        "scenario",
    )
    rank_offsets = with_band.groupBy("scenario").agg(
        *named(ahead=f"count_if(score > band[1] + {_SCORE_MARGIN})")
    )
    candidates = with_band.filter(
        f"score BETWEEN band[0] - {_SCORE_MARGIN} AND band[1] + {_SCORE_MARGIN}"
    ).selectExpr("scenario", "square_id", "score", f"-{round_score('score')} AS order")
    ranked = with_rank(candidates, ["order", "square_id"], ["scenario"]).join(
        rank_offsets, "scenario"
    )
    return collect_bounded(
        ranked.filter(f"ahead + place = {shortlist_size}"), "scenarios"
    )
