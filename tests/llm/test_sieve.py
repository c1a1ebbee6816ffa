"""Test that the Bloom filter has no false negatives and splits rows without shuffling them."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from hectagrid.llm.frames import row_key
from hectagrid.llm.sieve import sift
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    collect_checking_passthrough,
    get_executed_plan,
)


@pytest.mark.parametrize("address_bits, most_strays", [(19, 5), (10, 300), (1, 15_000)])
def test_no_false_negatives_at_any_filter_saturation(spark, address_bits, most_strays):
    splits = sift(
        spark.range(20_000), col("id"), spark.range(0, 20_000, 4), address_bits
    )
    assert all("hashpartitioning(id" not in get_executed_plan(df) for df in splits)
    candidate_ids, excluded_ids = (df.toArrow()["id"].to_pylist() for df in splits)
    assert sorted(candidate_ids + excluded_ids) == list(range(20_000))
    assert all(key % 4 for key in excluded_ids)
    assert len(candidate_ids) <= 5_000 + most_strays


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "_hash", "word", "bits")
    keys_df = docs.filter("doc_id IS NULL OR doc_id IN (1, 6)").select(row_key())
    candidates_df, excluded_df = sift(docs, row_key(), keys_df)
    assert candidates_df.columns == excluded_df.columns == docs.columns
    assert Counter(
        row.doc_id for row in collect_checking_passthrough(candidates_df)
    ) == Counter([None, 1, 6, 6])
    assert sift(docs, row_key(), keys_df.limit(0)).ruled_out.count() == len(
        EDGE_CASE_ROWS
    )
    assert [df.count() for df in sift(docs.limit(0), row_key(), keys_df)] == [0, 0]
