"""Test corpus reports on the sample data against SQL and Python reference implementations."""

import hashlib
import os
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from hectagrid.llm import queries, sql
from hectagrid.llm.__main__ import main
from hectagrid.llm.personal_patterns import PATTERNS, find_pattern_spans
from tests.builders import collect_by_key
from tests.tables import assert_same_rows


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.language_model_scores, sql.UNIGRAM_SCORES_SQL),
        (queries.quality_verdicts, sql.TEXT_STATISTICS_SQL),
        (queries.source_mix, sql.SOURCE_TARGETS_SQL),
    ],
    ids=["unigram_scores", "text_statistics", "source_targets"],
)
def test_report_matches_reference_sql(spark, data_dir, texts, query, statement):
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts]
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        conn.register("folds", pa.table({"doc_id": list(texts), "held_out": held_out}))
        expected = pa.table(conn.sql(statement))
    assert_same_rows(
        query(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


def test_token_digests_match_reference_tokenizer(spark, data_dir, texts):
    path = f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    report_df = queries.token_digests(spark, data_dir)
    actual = collect_by_key(report_df, "doc_id", "n_tokens ids_sha256 decoded_sha256")
    for doc_id, text in texts.items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert actual[doc_id] == (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decoded),
        )


def test_reports_personal_data_without_flagging_plain_prose(spark, data_dir, texts):
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        pattern_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_pattern_spans(text)
        ]
        assert row.base_sha256 == sha256(",".join(pattern_spans))
        assert set(pattern_spans) <= set(row.spans.split(","))
        for kind in PATTERNS:
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in pattern_spans
            )
        assert (
            row.spans == "" or any(map(str.isdigit, text)) or "access_key" in row.spans
        )


@pytest.mark.parametrize(
    "report", ["licence_matches", "deduplicated_lines", "document_fingerprints"]
)
def test_cli_writes_one_row_per_document(spark, data_dir, texts, tmp_path, report):
    main([report, data_dir, str(tmp_path / "report")])
    assert sorted(pq.read_table(tmp_path / "report")["doc_id"].to_pylist()) == sorted(
        texts
    )
