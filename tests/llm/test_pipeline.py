"""Test the output of each pipeline stage, including on edge-case rows and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from hectagrid.execution import create_local_df
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_checking_passthrough,
    generate_text,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a pipeline runner that takes documents and labels and returns each stage's output."""

    def run_pipeline(docs, labels):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        labels_df = create_local_df(spark, labels, "doc_id bigint, quality int")
        labels_df.write.parquet(str(tmp_path / "labels.parquet"))
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        stage_dirs = [f"{tmp_path}/out/{name}" for name, _ in corpus_pipeline.STAGES]
        results = list(map(spark.read.parquet, stage_dirs))
        assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
        return results

    return run_pipeline


def test_each_stage_produces_expected_output(spark, run):
    rows = [
        (n, f"Skip to content\n{generate_text(n)}", "en", "ab"[n < 5])
        for n in range(20)
    ]
    # Deliberately corrupt the text to simulate low-quality documents.
    rows += [
        (n, generate_text(n).replace(" ", "### "), "en", "a") for n in range(20, 30)
    ]
    original = generate_text(30, words=200, per_line=25)
    rows += [
        (30, original, "en", "a"),
        (31, original, "en", "a"),
        (32, f"{original} x", "en", "a"),
    ]
    rows += [(33, "Skip to content", "en", "a")]
    results = run(make_documents(spark, rows), [(n, int(n < 20)) for n in range(28)])
    filtered, cleaned, deduplicated, mixed, tokenized = (
        result.collect() for result in results
    )

    assert sorted(row.doc_id for row in filtered) == [*range(20), 30, 31, 32, 33]
    assert sorted(row.doc_id for row in cleaned) == [*range(20), 30, 31, 32]
    assert [row.doc_id for row in cleaned if "Skip" in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert sorted(row.doc_id for row in deduplicated) == [*range(20), 30]
    copy_counts = Counter(row.doc_id for row in mixed)
    assert [copy_counts[n] for n in range(5)] == [3] * 5 and 8 < len(copy_counts) < 16
    assert Counter(row.doc_id for row in tokenized) == copy_counts
    assert all(
        row.n_tokens == len(row.token_ids) == len(row.decoded.split()) > 80
        for row in tokenized
    )


def test_handles_edge_case_rows_without_labels(spark, run):
    results = run(
        make_edge_case_documents(spark, "score", "size", "copies", "n_tokens"), []
    )
    assert [len(collect_checking_passthrough(result)) for result in results] == [
        12,
        12,
        8,
        19,
        19,
    ]


def test_handles_empty_corpus(spark, run):
    assert [result.count() for result in run(make_documents(spark, []), [(1, 1)])] == [
        0
    ] * 5
