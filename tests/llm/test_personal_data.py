"""Test PII patterns against reference regexes and the CRF against exhaustive path enumeration.

All names, addresses, numbers and keys in this module are synthetic test data.
"""

import re
import time
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hectagrid.execution import create_local_df
from hectagrid.llm.crf import WINDOW, Batch, Crf
from hectagrid.llm.personal_data import find_personal_data, redact, train_tagger
from hectagrid.llm.personal_examples import LABELLED_SCHEMA, generate_training_examples
from hectagrid.llm.personal_patterns import PATTERNS, find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    collect_checking_passthrough,
    get_executed_plan,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- (é07",
    "b@c.d",
    "1.2",
    "255.",
    "256.",
    "4111",
    "4111 1111 1111 1111",
    "+49 3",
]
SEQUENCE_OFFSETS = np.array([0, 2, 6, 7, 10])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_training_examples(spark))


@pytest.fixture
def field():
    rng = np.random.default_rng(0)
    batch = Batch(rng.integers(1, 6, (4, 2)), rng.integers(0, 4, 10), SEQUENCE_OFFSETS)
    return Crf(rng.normal(size=(len(WINDOW), 6, 3)) / 3, rng.normal(size=(3, 3))), batch


def score_all_paths(crf: Crf, batch: Batch) -> list[dict[tuple, float]]:
    emissions = crf.scores(batch)[:, np.argsort(batch.token)]

    def score_path(path: tuple, positions: range) -> float:
        return (
            emissions[path, positions].sum()
            + crf.transitions[path[:-1], path[1:]].sum()
        )

    sequences = [range(start, stop) for start, stop in pairwise(SEQUENCE_OFFSETS)]
    return [
        {p: score_path(p, seq) for p in product(range(3), repeat=len(seq))}
        for seq in sequences
    ]


def test_viterbi_finds_highest_scoring_path(field):
    expected = [
        label
        for paths in score_all_paths(*field)
        for label in max(paths, key=paths.get)
    ]
    assert field[0].decode(field[1]).tolist() == expected


def test_log_likelihood_gradient_matches_finite_differences(field):
    crf, batch = field
    labels = np.arange(10) ** 2 % 5 % 3

    def log_likelihood() -> float:
        return sum(
            paths[tuple(labels[start:stop])] - np.logaddexp.reduce(list(paths.values()))
            for paths, (start, stop) in zip(
                score_all_paths(crf, batch), pairwise(SEQUENCE_OFFSETS)
            )
        )

    baseline = log_likelihood()
    for params, gradient in zip(
        (crf.weights, crf.transitions), crf.gradient(batch, labels)
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


@settings(deadline=None, database=None, derandomize=True, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=25).map("".join))
def test_optimized_patterns_match_reference_patterns(text):
    assert list(find_pattern_spans(text)) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if PATTERNS[kind][1](match[0])
    ]


def test_invalid_matches_are_dropped_without_retry():
    valid = ["0001.2.3.255", "4111-1111-1111-1111", "4111111111111111003", "+1234 5678"]
    invalid = ["256.1.1.1.1", "4111111111111112", "9999 4111111111111111", "+123 4567"]
    text = ", ".join(valid + invalid)
    assert [text[start:end] for _, start, end in find_pattern_spans(text)] == valid


def test_pattern_matching_takes_linear_time_on_repetitive_input():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "a@", "a.", "+1"):
        assert not list(find_pattern_spans(fragment * 200_000 + " @."))
    assert time.process_time() - start_time < 10


def test_tagger_precision_and_recall_on_unseen_examples(spark, tagger):
    test_examples = generate_training_examples(spark, phrases=600, seed=1).toArrow()
    spans = tagger.spans(test_examples["text"].combine_chunks())
    labelled_spans = test_examples["spans"].to_pylist()
    expected = {
        (n, *span.values()) for n, row in enumerate(labelled_spans) for span in row
    }
    detected = {(n, *span[:3]) for n, row in enumerate(spans) for span in row}
    crf_spans = {
        (n, *span[:3]) for n, row in enumerate(spans) for span in row if span[3]
    }
    assert (
        len(expected & detected) / len(expected) > 0.85
        and len(expected & crf_spans) / len(crf_spans) > 0.85
    )


def test_detects_and_redacts_both_pattern_and_crf_spans(spark, tagger):
    text = """😀 Dear Orla Venn, write to o.venn@example.org or call (020) 555-0142.
the server 192.0.2.7 has password=3f9c1e77ab04d2c8 and +1 (202) 555-0100 is its line"""
    [spans] = tagger.spans(pa.array([text]))
    assert [
        (kind, text[start:end], from_crf) for kind, start, end, from_crf in spans
    ] == [
        ("email", "o.venn@example.org", False),
        ("ip", "192.0.2.7", False),
        ("phone", "(020) 555-0142", True),
        ("phone", "+1 (202) 555-0100", False),
        ("name", "Orla Venn", True),
        ("secret", "3f9c1e77ab04d2c8", True),
    ]
    assert redact(make_numbered_documents(spark, [text]), tagger).first().text.split(
        "\n"
    ) == [
        "😀 Dear [NAME], write to [EMAIL] or call [PHONE].",
        "the server [IP] has password=[SECRET] and [PHONE] is its line",
    ]


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    docs = make_edge_case_documents(spark, "Spans")
    tagged_df = find_personal_data(docs, tagger)
    assert [row.spans for row in collect_checking_passthrough(tagged_df)] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert "Exchange" not in get_executed_plan(tagged_df)
    assert collect_checking_passthrough(redact(docs, tagger)) == docs.collect()
    assert find_personal_data(docs.limit(0), tagger).count() == 0


def test_training_tolerates_empty_or_malformed_input_and_enforces_size_limit(spark):
    malformed_rows = [
        (None, None),
        ("a b", [None, {"kind": None, "start": 0, "end": 1}]),
    ]
    for rows in ([], malformed_rows):
        pattern_only_tagger = train_tagger(
            create_local_df(spark, rows, LABELLED_SCHEMA)
        )
        assert pattern_only_tagger.spans(pa.array(["Mr Venn a@b.c", ""])) == [
            [("email", 8, 13, False)],
            [],
        ]
    with pytest.raises(ValueError, match="more than 2 characters"):
        train_tagger(
            create_local_df(spark, malformed_rows, LABELLED_SCHEMA), max_characters=2
        )
