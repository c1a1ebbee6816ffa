"""Allocate squares to competing uses under quotas, approximately maximising the total score.

Each use has a price (a Lagrange multiplier), and each square is assigned to the use with the
highest score minus price. Any price vector also gives an upper bound on the optimum (Lagrangian
duality), so the price search can stop as soon as the duality gap is within tolerance.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from hectagrid.execution import collect_bounded, materialize
from hectagrid.functions.common import round_score, double, string_array
from hectagrid.operators.ranking import with_rank

# Offsets along each axis of the price ellipsoid, evaluated in every pass along with its centre.
_TRIAL_STEPS = np.array([-0.3, -0.1, -0.03, 0.03, 0.1, 0.3])
_EPSILON = 1e-12


def allocate(
    vectors: DataFrame,
    uses: Sequence[str],
    max_share: Fraction,
    tolerance: float = 0.006,
) -> DataFrame:
    """Assign squares to uses where they score above 0, capping each use at ``max_share`` of all squares.

    The total ``category_score`` is within ``tolerance`` of the optimum under the quotas. Raises
    ``ArithmeticError`` if rounding error makes that bound impossible to prove.
    """
    if not uses or tolerance <= 0:
        raise ValueError(
            "an allocation needs at least one use and a positive tolerance"
        )
    use_indices = range(len(uses))
    # Prices cannot separate squares with equal scores, so break ties with deterministic jitter.
    jitter_scale = double(tolerance / 4 / 2**32)
    bids = materialize(
        vectors.selectExpr(
            "*",
            *(f"""if({round_score(f"scores[{i}]")} > 0,
                       scores[{i}] * (1 + {jitter_scale} * pmod(xxhash64(square_id, {i}), {2**32})),
                       0D) AS bid{i}""" for i in use_indices),
        )
    )
    top_bid = f"greatest(0D, {', '.join(f'bid{i}' for i in use_indices)})"
    num_squares, top_bid_sum, max_bid = bids.selectExpr(
        "count(*)", f"sum({top_bid})", f"max({top_bid})"
    ).first()
    quota = math.floor(num_squares * max_share)
    prices = np.zeros(len(uses))
    if quota and max_bid:
        max_price = min(max_bid, top_bid_sum / quota)
        prices = _search_prices(
            bids, _Ellipsoid(len(uses), max_price), quota, tolerance * 3 / 4
        )
    assignments = _choose_uses(bids, [prices]).selectExpr(
        "square_id",
        f"get({string_array(uses)}, use) AS category_name",
        "scores[use] AS category_score",
    )
    ranked = with_rank(
        assignments, [desc("category_score"), "square_id"], ["category_name"]
    )
    return ranked.filter(f"place <= {quota}").select(assignments.columns)


def _choose_uses(bids: DataFrame, trials: Sequence[np.ndarray]) -> DataFrame:
    """Select each square's best ``use`` and its ``bid`` per ``trial``, if the gain is positive."""
    use_indices = range(len(trials[0]))
    price_arrays = ", ".join(
        f"array({', '.join(map(double, prices))})" for prices in trials
    )
    gains = [f"bid{i} - prices[{i}]" for i in use_indices]
    use_cases = " ".join(f"WHEN {gain} THEN {i}" for i, gain in enumerate(gains))
    bid_cases = " ".join(f"WHEN {i} THEN bid{i}" for i in use_indices)
    return (
        bids.selectExpr("*", f"posexplode(array({price_arrays})) AS (trial, prices)")
        .selectExpr("*", f"greatest(0D, {', '.join(gains)}) AS gain")
        .filter("gain > 0")
        .selectExpr("*", f"CASE gain {use_cases} END AS use")
        .selectExpr("*", f"CASE use {bid_cases} END AS bid")
    )


class _Ellipsoid:
    """Search region containing the optimal prices: ``centre + axes @ z`` for z in the unit ball."""

    def __init__(self, uses: int, max_price: float) -> None:
        self.centre = np.full(uses, max_price / 2)
        self.axes = np.eye(uses) * max_price * math.sqrt(uses) / 2
        self.normals = -np.eye(uses)
        self.limits = np.zeros(uses)

    def trials(self) -> np.ndarray:
        """Return candidate price vectors: the centre first, then points along each axis."""
        offsets = np.multiply.outer(_TRIAL_STEPS, self.axes.T).reshape(
            -1, len(self.centre)
        )
        return np.maximum(np.vstack([self.centre, self.centre + offsets]), 0.0)

    def narrow(self, normals: np.ndarray, limits: np.ndarray) -> bool:
        """Apply the cuts ``normals @ prices <= limits`` and return whether the ellipsoid shrank."""
        self.normals = np.vstack([self.normals, normals])
        self.limits = np.append(self.limits, limits)
        ndim, has_shrunk = len(self.centre), False
        while True:
            scaled_normals = self.normals @ self.axes
            depths = (self.normals @ self.centre - self.limits) / np.linalg.norm(
                scaled_normals, axis=1
            )
            depth = depths.max()
            cut_normal = scaled_normals[depths.argmax()]
            if not -0.5 / ndim < depth < 1:
                return has_shrunk
            direction = cut_normal / np.linalg.norm(cut_normal)
            step = self.axes @ direction
            axial_scale = ndim * (1 - depth) / (ndim + 1)
            ortho_scale = ndim * math.sqrt((1 - depth**2) / max(ndim**2 - 1, 1))
            self.centre = self.centre - (1 - axial_scale) * step
            self.axes = ortho_scale * self.axes + (
                axial_scale - ortho_scale
            ) * np.outer(step, direction)
            has_shrunk = True


def _search_prices(
    bids: DataFrame, ellipsoid: _Ellipsoid, quota: int, max_gap: float
) -> np.ndarray:
    """Search for prices that minimise the dual upper bound using the ellipsoid method.

    The bound is convex in the prices and its subgradient is each use's unfilled quota, so every
    trial rules out a half-space. Trials per pass grow only linearly with the number of uses.
    """
    best_prices = ellipsoid.centre
    best_lower_bound = 0.0
    upper_bound = math.inf
    while True:
        trials = ellipsoid.trials()
        demand = np.zeros_like(trials)
        bid_sums = np.zeros_like(trials)
        trial_stats = (
            _choose_uses(bids, trials)
            .groupBy("trial", "use")
            .agg(F.count("*"), F.sum("bid"))
        )
        for trial, use, count, bid_sum in collect_bounded(trial_stats, "price trials"):
            demand[trial, use], bid_sums[trial, use] = count, bid_sum
        # An over-quota use keeps its top squares, so the prorated sum is a lower bound.
        lower_bounds = (bid_sums * quota / np.maximum(demand, quota)).sum(axis=1)
        if lower_bounds.max() > best_lower_bound:
            best_prices = trials[lower_bounds.argmax()]
            best_lower_bound = lower_bounds.max()
        subgradients = quota - demand
        upper_bound = min(
            upper_bound, (bid_sums + trials * subgradients).sum(axis=1).min()
        )
        if best_lower_bound >= (1 - max_gap) * upper_bound:
            return best_prices
        if not ellipsoid.narrow(
            subgradients, (1 + _EPSILON) * upper_bound - bid_sums.sum(axis=1)
        ):
            raise ArithmeticError(
                f"only {best_lower_bound / upper_bound:.6%} of the best sum is provable"
            )
