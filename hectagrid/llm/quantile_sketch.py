"""Mergeable quantile sketches with a bounded relative error, stored as DataFrames.

As in DDSketch (Masson, Rim and Lee, 2019), values are counted in logarithmically spaced bins.
Sketches merge by adding counts, so the result is independent of row order and partitioning, and a
sketch has at most a few thousand rows regardless of input size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.005
BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values at or below this fall into bin 0 and are estimated as 0.
MIN_INDEXABLE_VALUE = 1e-6


def build_sketches(rows: DataFrame, value: Column, by: Sequence[str]) -> DataFrame:
    """Build one sketch ``(*by, bin, count)`` per group. Values must not be negative or null."""
    log_value = log(
        greatest(value, lit(MIN_INDEXABLE_VALUE)) / MIN_INDEXABLE_VALUE
    ) / math.log(BIN_GROWTH_FACTOR)
    return rows.groupBy(*by, ceil(log_value).alias("bin")).count()


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge all sketches that share the same ``by`` key."""
    return sketches.groupBy(*by, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each ``by`` group's ``count`` and one quantile column per named probability.

    Each quantile is the smallest bin value whose cumulative fraction reaches that probability.
    """
    window = Window.partitionBy(*by)
    bin_value = (
        MIN_INDEXABLE_VALUE
        * F.pow(lit(BIN_GROWTH_FACTOR), "bin")
        * (1 - RELATIVE_ERROR)
    )
    bins = merge(sketches, by).select(
        *by,
        "count",
        when(col("bin") > 0, bin_value).otherwise(0.0).alias("value"),
        (
            F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
        ).alias("covered"),
    )
    return bins.groupBy(*by).agg(
        F.sum("count").alias("count"),
        *(
            F.min(when(col("covered") >= probability, col("value"))).alias(name)
            for name, probability in probabilities.items()
        ),
    )
