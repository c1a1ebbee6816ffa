"""Vectorized BagMinHash signatures (Ertl, 2018) for batches of multisets.

Each unit of an element's weight has a Poisson process of rate 1, whose points are assigned to
random signature components. A component holds the minimum arrival time over all units in the
multiset, so two multisets match in it with probability equal to their weighted Jaccard similarity.

Units are not simulated individually. They form a hierarchy whose top nodes are the ranges (0, 1],
(1, 2], (2, 4], (4, 8] and so on, each a single process with the summed rate. A point descends by
one random bit per level and is accepted if it reaches a unit within the weight. A process stops
once it exceeds the signature's maximum component, which for most elements happens immediately.
"""

from typing import NamedTuple

import numpy as np

from hectagrid.llm.blocks import salt_hashes, mix64, expand_run_lengths


class Bags(NamedTuple):
    """``count`` non-empty multisets, stored as distinct elements with bag index and integer weight."""

    count: int
    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute a signature of ``size`` 32-bit components per bag, independent of the other bags."""
    element_idx, node = expand_run_lengths(np.frexp(bags.weight - 1)[1] + 1)
    lower_bound = (1 << node) >> 1
    rate = np.maximum(lower_bound, 1)[:, None]
    remaining_weight = (bags.weight[element_idx] - lower_bound)[:, None]
    seed, bag = (
        salt_hashes(bags.element[element_idx], node)[:, None],
        bags.bag[element_idx][:, None],
    )
    last_time = np.zeros((len(element_idx), 1))

    min_times = np.full(bags.count * size, np.inf)
    draw_count = 0
    while len(seed):
        # Draw more points each iteration for the few long-running processes.
        draw_idx = np.arange(draw_count, draw_count := draw_count + 1 + draw_count // 2)
        hashes = salt_hashes(seed, draw_idx)
        times = (
            last_time - np.log(((hashes >> 12) + 0.5) / 2.0**52).cumsum(axis=1) / rate
        )
        random_bits = (mix64(hashes) >> 1).view(np.int64)
        is_accepted = random_bits & (rate - 1) < remaining_weight
        component = bag * size + ((random_bits >> 31) * size >> 32)
        np.minimum.at(min_times, component[is_accepted], times[is_accepted])

        last_time = times[:, -1:]
        active_idx = np.flatnonzero(
            last_time < min_times.reshape(-1, size).max(axis=1)[bag]
        )
        seed, bag, rate, remaining_weight, last_time = (
            values[active_idx]
            for values in (seed, bag, rate, remaining_weight, last_time)
        )
    # Cast to float32 to mask last-bit differences in log results across processors.
    return min_times.astype(np.float32).view(np.uint32).reshape(-1, size)
