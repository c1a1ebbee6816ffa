"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hectagrid.execution import MAX_SMALL_ROWS


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to an aggregate over the same keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. An aggregate is already partitioned by its keys, so no shuffle is added and the
    hot key stays in one task. Passing it through a generator hides that partitioning, at the cost
    of an extra shuffle of the smaller side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(lookup.selectExpr("inline(array(struct(*)))"), keys, how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Eagerly collect ``df`` and mark it for broadcast if it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, to be shuffled.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))
