"""Find the Pareto front of squares across three scores."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from hectagrid.execution import materialize
from hectagrid.functions.common import round_score, double

# Maximum number of points to compare within one task.
SLAB_POINTS = 500_000

_AXES = ["a", "b", "c"]


def find_pareto_front(
    vectors: DataFrame, points_per_slab: int = SLAB_POINTS
) -> DataFrame:
    """Return the non-dominated score vectors of three categories, treating missing scores as 0.

    A vector dominates another if it is at least as high on every axis and higher on at least one.
    """
    axis_exprs = [
        f"{round_score(f'coalesce(scores[{i}], 0D)')} AS {axis}"
        for i, axis in enumerate(_AXES)
    ]
    candidates = _prune_dominated(materialize(vectors.selectExpr("*", *axis_exprs)))
    points = materialize(candidates.select(_AXES).distinct())
    front = _compute_front_by_slabs(
        points, slabs=1 + math.ceil(points.count() / points_per_slab)
    )
    return candidates.join(front.select(_AXES), _AXES, "left_semi").drop(*_AXES)


def _prune_dominated(rows: DataFrame) -> DataFrame:
    """Drop rows dominated by a few pivot points, eliminating most rows with codegen filters."""
    objectives = ["least(a, b, c)"]
    objectives += [
        f"{a} * a + {b} * b + {c} * c" for a, b, c in product((1, 8), repeat=3)
    ]
    pivots = rows.selectExpr(
        *(f"max_by(struct(a, b, c), {objective})" for objective in objectives)
    ).first()
    for pivot in set(pivots) - {None}:
        diffs = ", ".join(
            f"{axis} - {double(value)}" for axis, value in zip(_AXES, pivot)
        )
        rows = rows.where(f"greatest({diffs}) > 0 OR least({diffs}) >= 0")
    return rows


def _compute_front_by_slabs(points: DataFrame, slabs: int) -> DataFrame:
    """Compute the Pareto front of any number of distinct points.

    Points are range-partitioned into slabs along each axis in turn. A dominating point either
    shares one of a point's three slabs, where it is found locally, or lies in a higher slab on
    every axis, which is detected using running maxima over the table of slabs.
    """
    for i, axis in enumerate(_AXES):
        partitioned = points.repartitionByRange(slabs, *_AXES[i:], *_AXES[:i])
        partitioned = partitioned.withColumn(f"slab_{axis}", spark_partition_id())
        points = materialize(
            partitioned.mapInPandas(_compute_partition_front, partitioned.schema)
        )
    slab_key = ["slab_a", "slab_b"]
    slab_maxima = (
        points.sparkSession.range(slabs * slabs)
        .selectExpr(f"int(id div {slabs}) AS slab_a", f"int(id % {slabs}) AS slab_b")
        .join(
            points.groupBy(slab_key).agg(F.max("slab_c").alias("highest")),
            slab_key,
            "left",
        )
    )
    for partition_col, order_col in (slab_key, slab_key[::-1]):
        window = Window.partitionBy(partition_col).orderBy(desc(order_col))
        preceding_max = F.max("highest").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        slab_maxima = slab_maxima.withColumn("highest", preceding_max)
    return points.join(slab_maxima, slab_key).where("slab_c >= coalesce(highest, 0)")


def _compute_partition_front(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if fronts := list(map(_compute_local_front, batches)):
        yield _compute_local_front(pd.concat(fronts))


def _compute_local_front(points: pd.DataFrame) -> pd.DataFrame:
    """Find distinct non-dominated points by sweeping down ``a`` with a 2D ``b``, ``c`` front."""
    points = points.sort_values(_AXES, ascending=False)
    ascending_b: list[float] = []
    negated_c: list[float] = []
    front_indices = []
    for i, (b, c) in enumerate(zip(points["b"].tolist(), points["c"].tolist())):
        position = bisect_left(ascending_b, b)
        if position == len(ascending_b) or negated_c[position] > -c:
            dominated = slice(bisect_left(negated_c, -c), bisect_right(ascending_b, b))
            ascending_b[dominated], negated_c[dominated] = [b], [-c]
            front_indices.append(i)
    return points.iloc[front_indices]
