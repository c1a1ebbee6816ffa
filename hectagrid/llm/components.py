"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Every step is an aggregation or a join over the edges, so no task holds a whole component or
adjacency list in memory. The number of iterations is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from hectagrid.execution import materialize_as_parquet
from hectagrid.operators.joins import lookup_join


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the graph with edges ``(a, b)``.

    The root is the smallest node in its component and has no row of its own.
    """
    edges = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while not _is_star_forest(edges := materialize_as_parquet(edges.distinct())):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def with_root(
    rows: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component root of ``node_col``, defaulting to the node itself."""
    joined = rows.join(roots.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    unconverged = bool_or("is_high") & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(unconverged.alias("tangled"))
        .filter("tangled")
        .count()
    )


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")
