"""Exact Jaccard similarity filtering, and candidate pair generation with no false negatives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from hectagrid.execution import materialize
from hectagrid.operators.joins import lookup_join

_EPSILON = 1e-6
_BITMAP_WORDS = 16


def filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs ``(a, b)`` whose ``sets(node, items)`` meet the Jaccard similarity threshold."""
    joined = pairs
    for side in "ab":
        joined = joined.join(
            sets.select("node", "items").toDF(side, f"{side}_items"), side
        )
    # Solve overlap / (total - overlap) >= t for the overlap, so the intersection is computed once.
    min_overlap = (size("a_items") + size("b_items")) * threshold / (1 + threshold)
    overlap = size(array_intersect("a_items", "b_items"))
    return joined.filter(overlap >= min_overlap - _EPSILON).select("a", "b")


def generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs ``(a, b)`` with different labels from ``sets(node, label, items)``.

    Every such pair that meets the threshold is included.

    Uses prefix and positional filtering (Xiao et al., 2008). With items sorted rarest first, the
    overlap of two sets is bounded by their suffix lengths from the first common item. That gives
    each item a ``reach``: the size of the largest set that can be similar if this is the first
    common item. Items from a passage shared by many sets sort last and are pruned.

    The join also applies a bitmap filter (Sandes et al., 2017): the Hamming distance of two bitmaps
    is a lower bound on the size of the symmetric difference. This removes most false positives.
    """
    items = sets.select("node", "label", size("items").alias("size"), explode("items"))
    items = items.withColumnRenamed("col", "item")
    cross_label_items = (
        items.groupBy("item")
        .agg(
            count("*").alias("sets"), (F.min("label") != F.max("label")).alias("mixed")
        )
        .filter("mixed")
    )
    by_frequency = sort_array(collect_list(struct("sets", "item")), asc=False)["item"]
    ranked_items = (
        lookup_join(items, cross_label_items, "item", "inner")
        .groupBy("node", "label", "size")
        .agg(by_frequency.alias("shared"), _bitmap_agg().alias("map"))
        .select(
            "node",
            "label",
            "size",
            "map",
            posexplode("shared").alias("commoner", "item"),
        )
    )
    max_match_size = (
        (col("commoner") + 1) * (1 + threshold) / threshold - col("size") + _EPSILON
    )
    prefixes = ranked_items.select(
        "item", "node", "label", "size", "map", max_match_size.alias("reach")
    )
    probe_prefixes = materialize(
        prefixes.filter(col("reach") >= threshold * col("size"))
    )
    index_prefixes = probe_prefixes.filter("reach >= size")
    index_prefixes = index_prefixes.toDF(
        "item", "b", "b_label", "b_size", "b_map", "b_reach"
    )

    hamming_sql = " + ".join(
        f"bit_count(map.word{n} ^ b_map.word{n})" for n in range(_BITMAP_WORDS)
    )
    max_distance = expr("size + b_size") * (1 - threshold) / (1 + threshold) + _EPSILON
    bitmap_filter = isnull("b_map") | (
        expr(f"map.unshared + b_map.unshared + {hamming_sql}") <= max_distance
    )
    is_candidate = (
        expr("b_size <= least(size, reach) AND size <= b_reach") & bitmap_filter
    )

    # Join against per-label aggregates first, so pairs within the same label are never generated.
    label_bounds = index_prefixes.groupBy("item", "b_label").agg(
        F.min("b_size").alias("b_size"),
        F.max("b_reach").alias("b_reach"),
        when(count("*") == 1, first("b_map")).alias("b_map"),
    )
    return (
        lookup_join(probe_prefixes, label_bounds, "item", "inner")
        .filter(expr("label != b_label") & is_candidate)
        .drop("b_size", "b_reach", "b_map")
        .join(index_prefixes, ["item", "b_label"])
        .filter(is_candidate)
        .selectExpr("greatest(node, b) AS a", "least(node, b) AS b")
        .distinct()
    )


def _bitmap_agg() -> Column:
    """Aggregate a set's shared items into an XOR bitmap, plus a count of its unshared items."""
    mask_template = f"if(pmod(shiftright(item, 6), {_BITMAP_WORDS}) = {{0}}, shiftleft(1L, item & 63), 0)"
    words = [
        expr(f"bit_xor({mask_template.format(n)}) AS word{n}")
        for n in range(_BITMAP_WORDS)
    ]
    return struct(*words, expr("size - count(*) AS unshared"))
