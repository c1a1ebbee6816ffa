"""Test source mixing: target sizes, full epochs and weighted sampling of the remainder."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hectagrid.execution import create_local_df
from hectagrid.llm.mixing import (
    _sampling_key,
    round_robin_weights,
    letter_ratio,
    mix_sources,
    plan_mix,
)
from tests.builders import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    collect_checking_passthrough,
    get_executed_plan,
    generate_text,
)
from tests.tables import assert_close
from tests.test_scaling import LARGE_DATA_CONF, settings

WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_twice_and_allocates_full_epochs_first(spark):
    counts = {"B": 60, "a": 7, "b": 1, None: 32}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_documents(
        spark,
        [(n, generate_text(n, 10), "en", source) for n, source in enumerate(sources)],
    )
    weights_df = round_robin_weights(docs)
    assert collect_by_key(weights_df, "source", "weight") == {
        "B": 1,
        "a": 2,
        "b": 3,
        None: 1,
    }

    plan_df = plan_mix(docs, weights_df)
    summary_df = plan_df.groupBy("source", "target").agg(
        F.sum("taken").alias("taken"),
        F.min("copies").alias("least"),
        F.max("copies").alias("most"),
    )
    assert_close(
        collect_by_key(summary_df, "source", "target taken least most"),
        {
            "B": (380, 380, 0, 1),
            "a": (210, 210, 3, 3),
            "b": (30, 30, 3, 3),
            None: (380, 380, 1, 2),
        },
    )
    assert "Python" not in get_executed_plan(plan_df)
    copies_by_doc = Counter(
        row.doc_id for row in mix_sources(docs.repartition(7), weights_df).collect()
    )
    assert copies_by_doc == +Counter(collect_by_key(plan_df, "doc_id", "copies"))


def test_sampling_matches_sorted_scan_of_each_source(spark):
    rows = [
        (n, generate_text(n, words=1 + n % 37), "en", "aaabc"[n % 5])
        for n in range(600)
    ]
    docs = make_documents(spark, rows).withColumn(
        "draw", _sampling_key(letter_ratio(), seed=0)
    )
    with settings(spark, LARGE_DATA_CONF):
        plan_rows = plan_mix(docs, round_robin_weights(docs)).collect()
    cumulative_size = Counter()
    for row in sorted(plan_rows, key=lambda row: row.draw):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_size[row.source] + row.size / 2 < remainder
        )
        cumulative_size[row.source] += row.size


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "'word' AS text",
        "if(id < 30000, 'drawn', 'unlisted') AS source",
    )
    quality = expr("CASE doc_id % 3 WHEN 0 THEN 4 WHEN 1 THEN 1 END")
    weights_df = create_local_df(
        spark, [("drawn", 0.5), ("absent", 2.0)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(docs, weights_df, budget_share=0.025, quality=quality)
    summary_df = plan_df.groupBy(expr("doc_id % 3 AS kind")).agg(
        F.sum("taken").alias("words")
    )
    word_counts = collect_by_key(summary_df, "kind", "words")
    assert word_counts[0] + word_counts[1] == 1_000 and word_counts[2] == 0
    assert word_counts[0] / word_counts[1] == pytest.approx(4, rel=0.25)


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "size", "Target", "copies", "taken")
    weights_df = round_robin_weights(docs)
    rows = collect_checking_passthrough(plan_mix(docs, weights_df))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.taken == row.copies * row.size <= 3 * row.size for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert targets[None] == 0

    mixed_df = mix_sources(docs, weights_df)
    assert mixed_df.columns == docs.columns
    assert [row.copies for row in collect_checking_passthrough(mixed_df)] == [
        "mine"
    ] * sum(r.copies for r in rows)
    assert mix_sources(docs.limit(0), round_robin_weights(docs.limit(0))).count() == 0
