"""Quality rules whose thresholds adapt to each language and source.

Words are longer in German than in English, and a code forum has more symbols than a newspaper, so
no fixed cutoff suits them all. Instead, each metric gets a quantile sketch per language and source,
and a document fails if it is an outlier by its group's interquartile range (IQR). Unlike fixed
percentile cutoffs, this drops nothing from a group that has no outliers.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from hectagrid.execution import materialize
from hectagrid.llm import quantile_sketch
from hectagrid.llm.frames import left_join_lookup, materialize_lookup
from hectagrid.llm.text_statistics import with_statistics
from hectagrid.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A threshold check on the ratio of two text statistics, ``part / whole``.

    ``least_spread`` is a floor on the IQR, needed for ratios that are 0 in most documents. Only a
    ``two_sided`` rule also rejects low values.
    """

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return col(self.part) / greatest(self.whole, lit(1))


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.4, two_sided=True),
    "symbols": Rule("n_symbols", "word_chars", 0.01),
    "punctuation": Rule("n_punctuation", "word_chars", 0.02),
    "upper_case": Rule("n_upper", "word_chars", 0.04),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.1),
}


def sketch_measures(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Build quantile sketches ``(lang, source, rule, bin, count)`` over all documents.

    Sketches from several batches can be stored, unioned and passed to
    :func:`compute_adaptive_thresholds`.
    """
    values = create_map(
        *(x for name, rule in rules.items() for x in (lit(name), rule.value))
    )
    metrics = with_statistics(docs.select("lang", "source", "text")).select(
        "lang", "source", explode(values).alias("rule", "value")
    )
    return quantile_sketch.build_sketches(
        metrics, col("value"), ["lang", "source", "rule"]
    )


def compute_adaptive_thresholds(
    sketches: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    *,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return ``(lang, source, rule, low, high)``, ``iqr_multiplier`` IQRs beyond the quartiles.

    A null language or source forms its own group. A group with fewer than ``min_documents`` falls
    back to the quartiles of its language, computed from the merged sketches of all its sources.
    """
    keyed_sketches = materialize(
        sketches.withColumn("language_rule", struct("lang", "rule"))
    )

    def estimate_quartiles(alias: str, *by: str) -> DataFrame:
        quartiles = quantile_sketch.estimate_quantiles(
            keyed_sketches, by, lower=0.25, upper=0.75
        )
        return quartiles.select(*by, struct("count", "lower", "upper").alias(alias))

    def get_rule_setting(name: str) -> Column:
        pairs = (
            lit(x) for key, rule in rules.items() for x in (key, getattr(rule, name))
        )
        return create_map(*pairs)[col("rule")]

    per_source = estimate_quartiles("own", "language_rule", "source")
    per_language = estimate_quartiles("pooled", "language_rule")
    effective_quartiles = when(col("own.count") >= min_documents, col("own")).otherwise(
        col("pooled")
    )
    margin = iqr_multiplier * greatest(
        effective_quartiles["upper"] - effective_quartiles["lower"],
        get_rule_setting("least_spread"),
    )
    low = when(
        get_rule_setting("two_sided"), effective_quartiles["lower"] - margin
    ).otherwise(0.0)
    return (
        lookup_join(per_source, per_language, "language_rule")
        .select("language_rule.*", "source", "own", "pooled")
        .select(
            "lang",
            "source",
            "rule",
            low.alias("low"),
            (effective_quartiles["upper"] + margin).alias("high"),
        )
    )


def apply_rules(
    docs: DataFrame,
    thresholds: DataFrame | None = None,
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` flags texts that are too short to measure (including null and empty ones) or
    mostly repetitive. ``failed_rules`` lists the adaptive rules that the text violates; thresholds
    are inclusive, and a group without thresholds passes. ``kept`` is true if every check passes.
    By default, thresholds are computed from ``docs`` itself, including duplicate rows.
    """
    if thresholds is None:
        thresholds = compute_adaptive_thresholds(sketch_measures(docs, rules), rules)
    group_key = struct("lang", "source")
    limits_by_rule = map_from_entries(
        collect_list(struct("rule", struct("low", "high")))
    )
    group_limits = thresholds.groupBy(group_key.alias("group")).agg(
        limits_by_rule.alias("limits")
    )
    joined, lookup_col = left_join_lookup(
        with_statistics(docs), group_key, materialize_lookup(group_limits)
    )

    def flag_violation(rule_name: str) -> Column:
        limits = col(lookup_col)["limits"][rule_name]
        return when(
            ~rules[rule_name].value.between(limits["low"], limits["high"]),
            lit(rule_name),
        )

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = array_compact(array(*map(flag_violation, rules)))
    passes_all_rules = ~col("base_failed") & (size("failed_rules") == 0)
    flagged = joined.withColumns(
        {"base_failed": base_failed, "failed_rules": failed_rules}
    )
    return flagged.withColumn("kept", passes_all_rules).drop(lookup_col)


def filter_by_rules(
    docs: DataFrame,
    thresholds: DataFrame | None = None,
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Return the input rows, unchanged, that pass every check in :func:`apply_rules`."""
    packed = docs.select("lang", "source", "text", struct("*").alias("row"))
    return apply_rules(packed, thresholds, rules).filter("kept").select("row.*")
