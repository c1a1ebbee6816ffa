"""Find the edge segments that bound the interior of a self-intersecting polygon.

A shape is split into vertical slabs at every vertex and intersection. Edges do not cross within a
slab, so counting them from the bottom shows where the interior begins and ends. This requires
sorting repeatedly until no intersections remain, which array expressions cannot do, so it runs in
NumPy over whole Arrow batches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

EDGE_FIELDS = ("x0", "y0", "x1", "y1", "start", "stop", "side")
OUTLINE_TYPE = ArrayType(
    StructType([StructField(name, DoubleType()) for name in EDGE_FIELDS])
)

# Segments sorted per chunk; limits the memory used by a single very complex shape.
STRETCHES_AT_A_TIME = 1_000_000


@arrow_udf(OUTLINE_TYPE)
def repaired_outline(polygons: pa.Array) -> pa.Array:
    """Return the outline of the union of a polygon's components, each filled by the even-odd rule.

    Edges keep their input order, and unsplit edges keep their original extent.
    """
    components, shape_ids = _unnest(polygons)
    rings, component_ids = _unnest(components)
    points, ring_ids = _unnest(rings)
    x, y = (field.to_numpy() for field in points.flatten())
    is_last = np.diff(ring_ids, append=-1) != 0
    next_idx = np.where(
        is_last, np.searchsorted(ring_ids, ring_ids), np.arange(len(x)) + 1
    )
    # Close any open ring, or its odd edge count would corrupt the rest of the batch.
    from_idx = np.flatnonzero(~is_last | (x != x[next_idx]) | (y != y[next_idx]))
    to_idx = next_idx[from_idx]
    start = np.minimum(x[from_idx], x[to_idx])
    stop = np.maximum(x[from_idx], x[to_idx])
    part = component_ids[ring_ids[from_idx]]
    lines = np.stack([x[from_idx], y[from_idx], x[to_idx], y[to_idx]])
    return _sweep_outlines(lines, start, stop, part, shape_ids[part], len(polygons))


@arrow_udf(OUTLINE_TYPE)
def united_outline(outline_lists: pa.Array) -> pa.Array:
    """Return the outline of the union of each list of outlines."""
    outlines, shape_ids = _unnest(outline_lists)
    edges, outline_ids = _unnest(outlines)
    fields = np.stack([field.to_numpy() for field in edges.flatten()])
    is_boundary = fields[-1] != 0
    *lines, start, stop, _ = fields[:, is_boundary]
    part = outline_ids[is_boundary]
    return _sweep_outlines(
        np.stack(lines), start, stop, part, shape_ids[part], len(outline_lists)
    )


def _unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array, returning the elements and their parent list indices."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def _sweep_outlines(lines, start, stop, part, shape_ids, shape_count: int) -> pa.Array:
    """Sweep a batch of edges sorted by shape and return one outline per shape."""
    vertical = np.flatnonzero(start == stop)
    chunks = [(vertical, start[vertical], stop[vertical], np.zeros(len(vertical)))]
    # Measure heights relative to each shape's first vertex to preserve precision.
    shifted_lines = lines.copy()
    shifted_lines[1::2] -= lines[1, np.searchsorted(shape_ids, shape_ids)]
    for edge, left, right in _iter_sorted_segments(
        shifted_lines, start, stop, shape_ids
    ):
        chunks.append(
            _merge_adjacent_segments(
                edge, left, right, _classify_boundary_sides(part[edge])
            )
        )
    edge, *segment_fields = _merge_adjacent_segments(*map(np.concatenate, zip(*chunks)))
    offsets = np.searchsorted(shape_ids[edge], np.arange(shape_count + 1)).astype(
        np.int32
    )
    edge_structs = pa.StructArray.from_arrays(
        [*lines[:, edge], *segment_fields], EDGE_FIELDS
    )
    return pa.ListArray.from_arrays(offsets, edge_structs)


def _iter_sorted_segments(lines, start, stop, shape_ids) -> Iterator[tuple]:
    """Yield ``(edge, left, right)`` segments of intersection-free slabs, each sorted bottom up."""
    non_vertical = np.flatnonzero(start < stop)
    pending = [
        (
            non_vertical,
            shape_ids[non_vertical],
            start[non_vertical],
            stop[non_vertical],
            np.empty(0),
        )
    ]
    while pending:
        for segments in _split_into_slabs(*pending.pop()):
            edge, slab, left, right = segments
            heights = np.stack(
                [_interpolate_y(lines[:, edge], x) for x in (left, right)]
            )
            order = np.argsort(
                _composite_sort_key(slab, heights.sum(axis=0)), kind="stable"
            )
            edge, slab, left, right = (values[order] for values in segments)
            gaps = np.diff(heights[:, order])
            # Without a tolerance, rounding error makes collinear edges appear to cross endlessly.
            tolerance = 8 * np.spacing(np.abs(lines[1::2, edge]).max(axis=0))
            left_gap, right_gap = np.where(
                np.abs(gaps) > tolerance[1:] + tolerance[:-1], gaps, 0.0
            )
            idx = np.flatnonzero((np.diff(slab) == 0) & (left_gap * right_gap < 0))
            x = left[idx] + (right[idx] - left[idx]) * left_gap[idx] / (
                left_gap[idx] - right_gap[idx]
            )
            in_slab = (left[idx] < x) & (x < right[idx])
            needs_split = np.isin(slab, slab[idx[in_slab]])
            yield edge[~needs_split], left[~needs_split], right[~needs_split]
            if in_slab.any():
                splits = _composite_sort_key(slab[idx[in_slab]], x[in_slab])
                pending.append(
                    (
                        edge[needs_split],
                        slab[needs_split],
                        left[needs_split],
                        right[needs_split],
                        splits,
                    )
                )


def _split_into_slabs(edge, group, start, stop, extra_splits) -> Iterator[tuple]:
    """Split edges at their group's endpoints and extra splits; yield ``(edge, slab, left, right)``."""
    split_keys = np.concatenate(
        [
            _composite_sort_key(group, start),
            _composite_sort_key(group, stop),
            extra_splits,
        ]
    )
    splits, split_idx = np.unique(split_keys, return_inverse=True)
    start_idx, stop_idx = split_idx[: 2 * len(edge)].reshape(2, -1)
    active_delta = np.bincount(start_idx, minlength=len(splits)) - np.bincount(
        stop_idx, minlength=len(splits)
    )
    chunk_ids = active_delta.cumsum().cumsum() // STRETCHES_AT_A_TIME
    chunk_bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(splits)]
    for low, high in zip(chunk_bounds, chunk_bounds[1:]):
        first_slab = start_idx.clip(low, high)
        counts = stop_idx.clip(low, high) - first_slab
        slab = np.arange(counts.sum()) + np.repeat(
            first_slab - counts.cumsum() + counts, counts
        )
        yield np.repeat(edge, counts), slab, splits.imag[slab], splits.imag[slab + 1]


def _composite_sort_key(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Encode ``(group, value)`` as a complex number, which NumPy sorts lexicographically."""
    return group + 1j * value


def _interpolate_y(lines: np.ndarray, x: np.ndarray) -> np.ndarray:
    x0, y0, x1, y1 = lines
    return np.where(x == x1, y1, y0 + (x - x0) * (y1 - y0) / (x1 - x0))


def _classify_boundary_sides(part: np.ndarray) -> np.ndarray:
    """Label segments sorted bottom up: -1 on entering the union of parts, 1 on exiting, else 0."""
    depth_delta = np.empty(len(part))
    depth_delta[np.argsort(part, kind="stable")] = 1 - 2 * (np.arange(len(part)) & 1)
    depth = depth_delta.cumsum()
    return (depth == 0).astype(float) - (depth == depth_delta)


def _merge_adjacent_segments(edge, left, right, side) -> tuple:
    """Merge adjacent segments of an edge that have the interior on the same side."""
    order = np.argsort(_composite_sort_key(edge, left), kind="stable")
    edge = edge[order]
    left = left[order]
    right = right[order]
    side = side[order]
    is_run_start = np.ones(len(edge), dtype=bool)
    is_run_start[1:] = (
        (np.diff(edge) != 0) | (np.diff(side) != 0) | (left[1:] != right[:-1])
    )
    return (
        edge[is_run_start],
        left[is_run_start],
        right[np.roll(is_run_start, -1)],
        side[is_run_start],
    )
