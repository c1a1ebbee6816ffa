"""Test that fingerprints identify paragraph multisets, are additive and estimate overlap."""

import hashlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import avg, lit

from hectagrid.execution import create_local_df
from hectagrid.llm.fingerprints import (
    combine_fingerprints,
    subtract_paragraphs,
    fingerprint,
    insert,
    tanimoto_similarity,
    with_fingerprints,
)
from tests.builders import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    collect_checking_passthrough,
    get_executed_plan,
)

ZERO_FINGERPRINT = "0" * 512


def paragraph_multiset(text: str | None) -> frozenset:
    return frozenset(Counter(filter(None, (text or "").split("\n"))).items())


def assert_fingerprints_match_multisets(rows: list) -> None:
    pairs = {(paragraph_multiset(row.text), row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({row.fingerprint for row in rows})


def test_fingerprint_is_lanewise_sum_of_paragraph_hashes(spark):
    def hash_lane(paragraph: str, lane: int) -> int:
        seed = xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        digest = xxhash.xxh64_digest(hashlib.sha256(paragraph.encode()).digest(), seed)
        return int.from_bytes(digest[:2], signed=True) | 1

    paragraphs = ["Größe", "😀 b", "Größe"]
    expected = "".join(
        f"{sum(hash_lane(paragraph, n) for paragraph in paragraphs) % 2**32:08x}"
        for n in range(1, 65)
    )
    assert (
        with_fingerprints(make_numbered_documents(spark, ["\n".join(paragraphs)]))
        .first()
        .fingerprint
        == expected
    )


def test_fingerprint_depends_on_paragraph_counts_but_not_order(spark):
    texts = ["a\nb", "b\n\na\n", "a\nb\nb", "a\na\nb", "a b", "A\nb", "a\n" * 2**16, ""]
    assert_fingerprints_match_multisets(
        with_fingerprints(make_numbered_documents(spark, texts)).collect()
    )


def test_incremental_updates_and_aggregation_match_full_recompute(spark):
    updated = insert(
        subtract_paragraphs(fingerprint(lit("a\nb\nb\nc")), lit("b\na")), lit("d\nc")
    )
    row = spark.range(1).select(updated, fingerprint(lit("c\nc\nd\nb"))).first()
    parts_df = with_fingerprints(
        make_numbered_documents(spark, ["d\nc", None, "b", "c"])
    )
    assert row[0] == row[1] == combine_fingerprints(parts_df).first().fingerprint
    assert collect_by_key(
        combine_fingerprints(parts_df, ["lang"]), "lang", "fingerprint"
    ) == {"en": row[0]}
    assert (
        combine_fingerprints(parts_df.limit(0)).first().fingerprint == ZERO_FINGERPRINT
    )


def test_tanimoto_similarity_estimates_paragraph_overlap(spark):
    def make_text(trial: int, start: int) -> str:
        return "\n".join(f"{trial} {number}" for number in range(start, start + 30))

    pairs = [
        (n, make_text(trial, 0), make_text(trial, n))
        for n in (0, 3, 10, 30)
        for trial in range(40)
    ]
    similarity = tanimoto_similarity(fingerprint("a"), fingerprint("b"))
    pairs_df = create_local_df(
        spark, pairs, "shift int, a string, b string"
    ).withColumn("near", similarity)
    means = collect_by_key(
        pairs_df.groupBy("shift").agg(avg("near").alias("near")), "shift", "near"
    )
    assert means[0] == 1
    assert means == pytest.approx({n: (30 - n) / (30 + n) for n in means}, abs=0.05)


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "Fingerprint")
    rows = collect_checking_passthrough(with_fingerprints(docs))
    assert len(rows) == len(EDGE_CASE_ROWS) and rows[0].fingerprint == ZERO_FINGERPRINT
    assert_fingerprints_match_multisets(rows)
    assert "Python" not in get_executed_plan(with_fingerprints(docs.repartition(2)))
    assert with_fingerprints(docs.limit(0)).count() == 0

    zero = lit(ZERO_FINGERPRINT)
    null = lit(None).cast("string")
    cases = [
        tanimoto_similarity(zero, zero),
        tanimoto_similarity(zero, fingerprint(lit("a"))),
        tanimoto_similarity(zero, null),
    ]
    assert tuple(spark.range(1).select(*cases, insert(null, zero)).first()) == (
        1,
        0,
        None,
        None,
    )
