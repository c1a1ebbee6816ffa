"""Mix the sources of a corpus to target weights, using only DataFrame operations.

Each source is repeated for as many full epochs as its target allows. The remainder is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponential key divided by its quality, and documents are selected in key order until the target
word count is reached.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from hectagrid.execution import materialize
from hectagrid.llm.frames import (
    left_join_lookup,
    materialize_lookup,
    unique_column_name,
    sanitized_text,
    word_count,
)
from hectagrid.operators.ranking import with_running_totals, with_rank

MIN_QUALITY = 1e-6


def round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)``, cycling weights over sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    weights = array(*(lit(float(weight)) for weight in cycle))
    cycle_idx = ((col("place") - 1) % len(cycle)).cast("int")
    ranked = with_rank(sources, [col("source").asc_nulls_last()])
    return ranked.select("source", weights[cycle_idx].alias("weight"))


def letter_ratio() -> Column:
    """Return the fraction of characters that are letters or whitespace, a cheap quality score."""
    n_other_chars = regexp_count(sanitized_text(), lit(r"[^\p{L}\s]"))
    return 1 - try_divide(n_other_chars, length(sanitized_text()))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    The budget is ``budget_share`` of the total word count, split by ``weights(source, weight)``.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. A source's sampled word count is within half a sampling unit of its target.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null
    or blank text has size 0. ``quality`` defaults to :func:`letter_ratio`; documents with null or
    non-positive quality are almost certainly sampled last. Rows with the same id and text form one
    sampling unit. The result is deterministic for the given rows and seed.

    Only keys and sizes are range-partitioned and sorted to find each source's cutoff, never texts.
    """
    source = struct("source")
    key = _sampling_key(letter_ratio() if quality is None else quality, seed)
    sampling_units = materialize(
        docs.select(
            source.alias("origin"), key.alias("key"), word_count().alias("size")
        )
        .groupBy("origin", "key")
        .agg(F.sum("size").alias("size"))
    )
    source_weights = weights.groupBy(source.alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    sizes = sampling_units.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = _compute_source_targets(
        sizes.join(source_weights, "origin", "left"), budget_share, max_epochs
    )
    quotas = targets.join(_find_cutoff_keys(sampling_units, targets), "origin", "left")

    joined, lookup_col = left_join_lookup(docs, source, materialize_lookup(quotas))
    quota = col(lookup_col)
    is_sampled = coalesce(key <= quota["last_key"], lit(False))
    columns = {
        "size": word_count(),
        "source_size": quota["source_size"],
        "target": quota["target"],
        "copies": quota["epochs"] + is_sampled.cast("int"),
    }
    return (
        joined.withColumns(columns)
        .withColumn("taken", expr("size * copies"))
        .drop(lookup_col)
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as often as :func:`plan_mix` specifies."""
    row_col = unique_column_name(docs, "_row")
    plan = plan_mix(docs.withColumn(row_col, struct("*")), weights, **options)
    repeats = explode(array_repeat(lit(0), "copies"))
    return plan.select(row_col, repeats).select(f"{row_col}.*")


def _sampling_key(quality: Column, seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    return -log((bits + 0.5) / 2.0**52) / weight


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute ``(origin, source_size, target, epochs)`` by non-iterative water-filling.

    Sources reach their cap in order of size-to-weight ratio. Assuming all sources before a given
    one are capped gives a lower bound on words per unit of weight; the maximum bound is exact.
    """
    sources = materialize(sources)
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = sources.filter("weight > 0").withColumn(
        "fill", expr("source_size / weight")
    )
    running_totals = with_running_totals(
        weighted, ["fill", "origin"], words="source_size", claims="weight"
    )
    remaining_budget = budget - max_epochs * expr("words - source_size")
    remaining_weight = expr("greatest(claims_total - claims, 0) + weight")
    words_per_weight = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )

    uncapped_target = words_per_weight * greatest(
        col("weight").cast("double"), lit(0.0)
    )
    target = least(uncapped_target, col("source_size") * float(max_epochs))
    epochs = floor(target / greatest("source_size", lit(1))).cast("int")
    return sources.select(
        "origin", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _find_cutoff_keys(sampling_units: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's highest key whose sampling unit is over half within the partial epoch."""
    # Join before range partitioning so adaptive query execution can split a skewed source.
    remainders = targets.select("origin", expr("target - epochs * source_size AS rest"))
    candidates = sampling_units.join(remainders.filter("rest > 0"), "origin")
    return (
        with_running_totals(candidates, ["key"], ["origin"], words="size")
        .filter("words - size / 2 < rest")
        .groupBy("origin")
        .agg(F.max("key").alias("last_key"))
    )
