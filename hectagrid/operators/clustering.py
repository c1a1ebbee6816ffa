"""Cluster squares into landscape types using k-means on their coverage profiles.

Multiple runs share each pass over the data. Centres are stored in an array of shape
(runs, clusters, layers), with NaN for clusters that have no centre.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count as count_from
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from hectagrid.execution import collect_bounded, create_local_df, materialize
from hectagrid.functions.common import named
from hectagrid.operators.learning import CoverageProfiles

NUM_RUNS = 16
# Converged when no run reduces its loss by more than this fraction in an iteration ...
MIN_RELATIVE_IMPROVEMENT = 0.005
# ... and the best run would reassign at most this fraction of the squares.
REASSIGNMENT_TOLERANCE = 0.01

_EPSILON = 1e-20


@dataclass(frozen=True)
class ClusteringResult:
    """Per-square ``cluster`` and ``distance`` to its mean, and per-cluster size and mean."""

    squares: DataFrame
    clusters: DataFrame


class _IterationResult(NamedTuple):
    """Cluster statistics for ``centres``. ``moved`` counts the reassigned squares per run."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    loss: np.ndarray
    moved: np.ndarray


def cluster_profiles(
    profiles: CoverageProfiles, num_clusters: int, seed: int = 0
) -> ClusteringResult:
    """Return the best of ``NUM_RUNS`` runs of k-means++ and Lloyd's algorithm on all squares.

    Sampling is based on a hash of the square id, so it is independent of partitioning. The loss
    decreases on every iteration until assignments stop changing, so no iteration limit is needed.
    """
    rows = materialize(profiles.rows)
    seeds = ((seed, i) for i in count_from())
    centres = _seed_empty_clusters(
        rows, np.full((NUM_RUNS, num_clusters, len(profiles.layers)), np.nan), seeds
    )
    current = _run_lloyd_iteration(rows, centres, centres)
    while True:
        updated = _run_lloyd_iteration(
            rows, _seed_empty_clusters(rows, current.means, seeds), current.centres
        )
        best_run = np.flatnonzero(
            np.isclose(updated.loss, updated.loss.min(), 1e-9, _EPSILON)
        )[0]
        loss_converged = (
            updated.loss >= (1 - MIN_RELATIVE_IMPROVEMENT) * current.loss - _EPSILON
        ).all()
        assignments_stable = (
            updated.moved[best_run]
            <= REASSIGNMENT_TOLERANCE * current.sizes[best_run].sum()
        )
        if (
            loss_converged
            and assignments_stable
            and not updated.sizes[best_run, current.sizes[best_run] == 0].any()
        ):
            return _build_clustering_result(
                rows,
                profiles.layers,
                _IterationResult(*(values[best_run] for values in current)),
            )
        current = updated


def _build_clustering_result(
    rows: DataFrame, layers: list[str], run: _IterationResult
) -> ClusteringResult:
    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _batch_to_points(batch)
            cluster_ids, _ = _find_nearest_centres(points, run.centres)
            distances = np.linalg.norm(points - run.means[cluster_ids], axis=1)
            columns = [batch["square_id"], cluster_ids.astype(np.int32), distances]
            yield pa.record_batch(columns, ["square_id", "cluster", "distance"])

    clusters = [
        (cluster, int(run.sizes[cluster]), list(zip(layers, run.means[cluster])))
        for cluster in np.flatnonzero(run.sizes)
    ]
    schema = "cluster int, squares bigint, mean_cover map<string, double>"
    return ClusteringResult(
        rows.mapInArrow(
            assign_clusters, "square_id string, cluster int, distance double"
        ),
        create_local_df(rows.sparkSession, clusters, schema),
    )


def _batch_to_points(batch: pa.RecordBatch) -> np.ndarray:
    return batch["cover"].flatten().to_numpy().reshape(len(batch), -1)


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre in one run and the squared distance (1 if no centres)."""
    partial_distances = (centres**2).sum(axis=1) - 2 * np.einsum(
        "pl,cl->pc", points, centres
    )
    cluster_ids = np.nan_to_num(partial_distances, nan=np.inf).argmin(axis=1)
    return cluster_ids, np.nan_to_num(
        ((points - centres[cluster_ids]) ** 2).sum(axis=1), nan=1.0
    )


def _seed_empty_clusters(
    rows: DataFrame, centres: np.ndarray, seeds: Iterator[tuple]
) -> np.ndarray:
    """Seed empty clusters with sampled profiles, stopping early if every profile is a centre."""
    centres = centres.copy()
    while (is_empty := np.isnan(centres).any(axis=2)).any():
        centres_by_run = {
            run: centres[run] for run in np.flatnonzero(is_empty.any(axis=1))
        }
        if not (samples := _sample_profiles(rows, centres_by_run, next(seeds))):
            break
        for run, profile in samples:
            centres[run, is_empty[run].argmax()] = profile
    return centres


def _sample_profiles(
    rows: DataFrame, centres_by_run: dict[int, np.ndarray], seed: tuple
) -> list:
    """Sample one profile per run, weighted by its squared distance to the nearest centre.

    Each square's sampling key is its weight divided by an exponential variate; the maximum is kept.
    """

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, candidates = _batch_to_points(batch), []
            for run, centres in centres_by_run.items():
                keys = (
                    _find_nearest_centres(points, centres)[1]
                    / batch[f"time{run}"].to_numpy()
                )
                candidates.append(
                    {"run": run, "speed": keys.max(), "cover": points[keys.argmax()]}
                )
            yield pa.RecordBatch.from_pylist(candidates)

    uniform = "(shiftrightunsigned(xxhash64(square_id, {:d}, {:d}, {:d}), 12) + 0.5D) / pow(2, 52)"
    exponentials = [
        f"-ln({uniform.format(*seed, run)}) AS time{run}" for run in centres_by_run
    ]
    candidates = (
        rows.selectExpr("cover", *exponentials)
        .mapInArrow(sample_batches, "run long, speed double, cover array<double>")
        .filter(col("speed") > _EPSILON)
    )
    return collect_bounded(
        candidates.groupBy("run").agg(max_by("cover", "speed")), "runs"
    )


def _run_lloyd_iteration(
    rows: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> _IterationResult:
    """Assign squares to the nearest centre per run, counting changes from ``prev_centres``."""
    num_runs, num_clusters, num_layers = centres.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_runs, num_clusters, 3 + num_layers))
        for points in map(_batch_to_points, batches):
            for run in range(num_runs):
                cluster_ids, squared_distances = _find_nearest_centres(
                    points, centres[run]
                )
                moved = (
                    cluster_ids != _find_nearest_centres(points, prev_centres[run])[0]
                )
                terms = np.column_stack(
                    [np.ones(len(points)), squared_distances, moved, points]
                )
                sums[run] += np.eye(num_clusters)[cluster_ids].T @ terms
        yield pa.record_batch({"slot": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = rows.select("cover").mapInArrow(
        compute_partial_sums, "slot long, part double"
    )
    totals = partial_sums.groupBy("slot").agg(*named(total="sum(part)")).toArrow()
    sums = np.zeros((num_runs, num_clusters, 3 + num_layers))
    sums.flat[totals["slot"].to_numpy()] = totals["total"].to_numpy()
    sizes, loss, moved = np.moveaxis(sums[..., :3], -1, 0)
    means = sums[..., 3:] / np.where(sizes > 0, sizes, np.nan)[..., None]
    return _IterationResult(centres, sizes, means, loss.sum(axis=1), moved.sum(axis=1))
