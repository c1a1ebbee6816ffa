"""Test text statistics, quantile sketches and the quality thresholds derived from them."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hectagrid.execution import create_local_df
from hectagrid.llm import quantile_sketch
from hectagrid.llm.quality_rules import apply_rules, filter_by_rules
from hectagrid.llm.text_statistics import compute_statistics
from tests.builders import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    collect_checking_passthrough,
    generate_text,
    split_words,
)


def reference_statistics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
    }


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aa é#😀\0   \n\n\r", max_size=40), min_size=1, max_size=6))
def test_statistics_match_reference_implementation(texts):
    actual = compute_statistics(pa.array(["skipped", *texts])[1:])
    for n, text in enumerate(texts):
        expected = reference_statistics(text)
        assert {name: actual[name][n] for name in expected} == expected


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 2_000), np.zeros(300))
    df = create_local_df(
        spark, [(n % 7, x) for n, x in enumerate(values)], "part int, x double"
    )
    sketches_df = quantile_sketch.build_sketches(df, col("x"), ["part"]).withColumn(
        "all", lit(1)
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99, "top": 1.0}
    estimates = quantile_sketch.estimate_quantiles(
        sketches_df, ["all"], **probabilities
    ).first()
    assert estimates["count"] == len(values)
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(
            exact, rel=quantile_sketch.RELATIVE_ERROR
        )


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    # Deliberately corrupted text: typical for the forum source, an outlier for other sources.
    def generate_markup_text(seed: int) -> str:
        return generate_text(seed).replace(" ", "** ")

    rows = [(n, generate_text(n), "en", "news") for n in range(200)]
    rows += [(n, generate_markup_text(n), "en", "forum") for n in range(200, 255)]
    rows += [
        (300, generate_markup_text(300), "en", "news"),
        (301, generate_markup_text(301), "en", None),
    ]
    rows += [
        (302, generate_text(302).upper(), "en", "news"),
        (303, generate_markup_text(303), None, None),
    ]
    rows += [
        (304, generate_text(304, words=49), "en", "news"),
        (305, generate_text(305, words=50), "en", "news"),
    ]
    rejected_df = apply_rules(make_documents(spark, rows)).filter("NOT kept")
    assert collect_by_key(rejected_df, "doc_id", "base_failed failed_rules") == {
        300: (False, ["word_length", "symbols", "punctuation"]),
        301: (False, ["symbols", "punctuation"]),
        302: (False, ["upper_case"]),
        304: (True, []),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "kept", "N_WORDS", "failed_rules")
    rows = collect_checking_passthrough(apply_rules(docs))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert reference_statistics(row.text).items() <= row.asDict().items()
        assert row.kept == (row.n_words >= 50) == (not row.base_failed)
    accepted_rows = collect_checking_passthrough(filter_by_rules(docs))
    assert [row.kept for row in accepted_rows] == ["mine"] * sum(
        row.kept for row in rows
    )
    assert apply_rules(docs.limit(0)).count() == 0
