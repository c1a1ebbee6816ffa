"""Test licence scanning against handwritten notices and a brute-force search of all text spans."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from hectagrid.llm.licence_templates import TEMPLATES, Template
from hectagrid.llm.licences import scan_licences
from tests.builders import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    collect_checking_passthrough,
    get_executed_plan,
    generate_text,
)


def test_detects_every_template_embedded_in_other_text(spark):
    texts = [
        f"{generate_text(n)} {template.text} {generate_text(n + 1)}"
        for n, template in enumerate(TEMPLATES)
    ]
    actual = collect_by_key(
        scan_licences(make_numbered_documents(spark, texts)),
        "doc_id",
        "licence similarity",
    )
    assert actual == {n: (template.licence, 1) for n, template in enumerate(TEMPLATES)}


def test_normalises_text_and_reports_code_point_offsets(spark):
    text = "Größe 😀: RELEASED under\n * the “MIT” Licence — all rights reserved. Licensed under me."
    [row] = scan_licences(make_numbered_documents(spark, [text])).collect()
    assert [
        (match.licence, text[match.start : match.end]) for match in row.matches
    ] == [
        ("MIT", "RELEASED under\n * the “MIT” Licence"),
        ("All-Rights-Reserved", "all rights reserved"),
    ]


def test_matches_edited_licence_but_not_fragments(spark):
    mit_text = max(
        (template.text for template in TEMPLATES if template.licence == "MIT"), key=len
    )
    texts = [
        mit_text.replace("Software", "Work"),
        mit_text[:300],
        "All rights",
        "reserved",
    ]
    actual = collect_by_key(
        scan_licences(make_numbered_documents(spark, texts)),
        "doc_id",
        "licence similarity",
    )
    assert actual.pop(0) == ("MIT", pytest.approx(0.94, abs=0.03))
    assert set(actual.values()) == {(None, 0)}


def test_size_bounds_cause_no_false_negatives(spark):
    rng = random.Random(0)
    template = rng.choices("abcd", k=9)
    texts = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(300)]

    def dice_coefficient(words: list[str]) -> float:
        shared_bigrams = Counter(pairwise(words)) & Counter(pairwise(template))
        return 2 * shared_bigrams.total() / (len(words) + len(template) - 2)

    docs = make_numbered_documents(spark, map(" ".join, texts))
    scanned_df = scan_licences(
        docs, [Template("toy", " ".join(template))], threshold=0.6
    )
    actual = collect_by_key(scanned_df, "doc_id", "matches")
    assert 30 < sum(map(bool, actual.values())) < 270
    for n, words in enumerate(texts):
        spans = (words[a : b + 1] for a, b in combinations(range(len(words)), 2))
        assert bool(actual[n]) == any(dice_coefficient(span) >= 0.6 for span in spans)
        for match in actual[n]:
            assert match.similarity == dice_coefficient(
                words[match.start // 2 : match.end // 2 + 1]
            )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "licence", "Matches", "similarity")
    rows = collect_checking_passthrough(scan_licences(docs))
    assert [(row.licence, row.similarity, row.matches) for row in rows] == [
        (None, 0, [])
    ] * len(EDGE_CASE_ROWS)
    assert scan_licences(docs.limit(0)).count() == 0
    assert "Exchange" not in get_executed_plan(scan_licences(docs))
    with pytest.raises(ValueError, match="two words"):
        scan_licences(docs, [Template("short", "word")])
