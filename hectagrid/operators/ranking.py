"""Ranks and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from hectagrid.execution import materialize
from hectagrid.functions.common import Sql
from hectagrid.operators.joins import lookup_join


def with_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **measures: Sql,
) -> DataFrame:
    """Add running totals per group. ``order`` must have no ties and ``group_by`` no null keys.

    For each measure this adds ``<name>``, the cumulative sum including the current row, and
    ``<name>_total``, the group total. A plain window would process each group in a single task.
    Instead, rows are range-partitioned and summed within each partition, and only the partition
    subtotals are combined to compute offsets.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order).selectExpr(
            "*", "true AS _all", "spark_partition_id() AS _range"
        )
    )
    keys = ["_all", *group_by]
    offset_window = (
        Window.partitionBy(keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {name: expr(f"sum({measure})") for name, measure in measures.items()}
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(sum_expr.alias(name) for name, sum_expr in sums.items()))
        .select(
            *keys,
            "_range",
            *(
                coalesce(F.sum(name).over(offset_window), lit(0)).alias(name)
                for name in sums
            ),
            *(
                F.sum(name).over(Window.partitionBy(keys)).alias(f"{name}_total")
                for name in sums
            ),
        )
    )
    return (
        partitioned.join(offsets, [*keys, "_range"], "left")
        .withColumns(
            {
                name: col(name) + sum_expr.over(local_window)
                for name, sum_expr in sums.items()
            }
        )
        .drop("_all", "_range")
    )


def with_rank(
    rows: DataFrame, order: Sequence[Column | str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based rank within each group, and ``place_total``, the group size."""
    return with_running_totals(rows, order, group_by, place="1L")


def with_count_below(
    rows: DataFrame, value: Sql, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rows_below``, the number of rows in the group with a lower value, and ``group_rows``.

    Rows are pre-aggregated by value, so even a heavily skewed value is ranked only once.
    """
    df = rows.withColumn("_value", expr(value))
    counts = with_running_totals(
        df.groupBy(*group_by, "_value").count(), ["_value"], group_by, seen="count"
    )
    ranks = counts.selectExpr(
        *group_by, "_value", "seen - count AS rows_below", "seen_total AS group_rows"
    )
    return lookup_join(df, ranks, [*group_by, "_value"]).drop("_value")
