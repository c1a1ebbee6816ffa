"""Collect a query's shuffle metrics with automatic broadcast joins disabled."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tests.test_scaling import settings


class Shuffle(NamedTuple):
    columns: set[str]
    rows: int


def get_shuffles(df: DataFrame) -> list[Shuffle]:
    with settings(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df.toArrow()
    return list(_iter_shuffles(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df: DataFrame) -> int:
    return sum(shuffle.rows for shuffle in get_shuffles(df))


def _iter_shuffles(node) -> Iterator[Shuffle]:
    name = node.nodeName()
    if name == "Exchange":
        records_written = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(set(node.schema().fieldNames()), records_written)
    elif name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    children = node.children()
    for index in range(children.size()):
        yield from _iter_shuffles(children.apply(index))
