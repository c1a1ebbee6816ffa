"""Test DataFrame-based prediction by partial matching (PPM) against the textbook algorithm."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import explode, expr, lit

from hectagrid.llm import event_scoring
from hectagrid.llm.event_scoring import score_texts
from hectagrid.llm.ppm import train_ppm
from hectagrid.llm.unigram import train_unigrams
from tests.builders import collect_by_key
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_numbered_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.tables import assert_close

NGRAM_ORDER = 3
TRAINING_TEXTS = [generate_text(n, words=40) for n in range(12)] + [None, "a", "a"]
UNSEEN_TEXTS = [generate_text(99), "zzz 漢字 Q!", "", "A\t\n a", "ba"]


def events(text: str | None) -> list[tuple[bytes, int]]:
    encoded = (
        b"".join(word.encode().lower() + b" " for word in split_words(text)) + b"\xff"
    )
    padded = b"\xff" * NGRAM_ORDER + encoded
    return [
        (padded[offset : offset + NGRAM_ORDER], byte)
        for offset, byte in enumerate(encoded)
    ]


def reference_scores(training_texts: list, texts: list) -> dict[int, float]:
    trie = defaultdict(Counter)
    for context, byte in (event for text in training_texts for event in events(text)):
        for start in range(NGRAM_ORDER + 1):
            trie[context[start:]][byte] += 1

    def compute_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for symbol_counts in filter(
            None, (trie[context[start:]] for start in range(NGRAM_ORDER + 1))
        ):
            weights = {
                symbol: 2 * n - 1
                for symbol, n in symbol_counts.items()
                if symbol not in excluded
            }
            total = sum(weights.values()) + len(symbol_counts)
            if byte in weights:
                return escape_prob * weights[byte] / total
            escape_prob *= len(symbol_counts) / total
            excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    return {
        n: sum(math.log10(compute_probability(*event)) for event in events(text))
        for n, text in enumerate(texts)
    }


@pytest.fixture(scope="module")
def model(spark):
    return train_ppm(make_numbered_documents(spark, TRAINING_TEXTS), NGRAM_ORDER)


def test_scores_match_reference_regardless_of_broadcast_limit(spark, model):
    docs = make_numbered_documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS)
    no_broadcast, partial_broadcast = (
        collect_by_key(
            score_texts(docs, max_broadcast=limit, ppm=model), "doc_id", "ppm"
        )
        for limit in (0, 200)
    )
    assert no_broadcast == partial_broadcast
    scores = {n: result.log_p for n, result in partial_broadcast.items()}
    assert_close(
        scores, reference_scores(TRAINING_TEXTS, TRAINING_TEXTS + UNSEEN_TEXTS)
    )


def test_probabilities_sum_to_one_for_each_context(spark, model):
    contexts = [
        int.from_bytes(context) for context in (b"\xff\xff\xff", b" ba", b"zza", b"zzz")
    ]
    all_bytes_df = spark.range(256).select(
        "id", explode(lit(contexts)).alias("context")
    )
    scored_df = model.price(all_bytes_df.selectExpr("context * 256L + id AS event"))
    sums_df = scored_df.groupBy(expr("event div 256 AS context")).agg(
        expr("sum(pow(10, log_p)) p")
    )
    assert_close(collect_by_key(sums_df, "context", "p"), dict.fromkeys(contexts, 1))


def test_counts_are_complete_when_tasks_flush_early(spark, monkeypatch):
    monkeypatch.setattr(event_scoring, "MAX_PENDING_COUNTS", 100)
    unigrams = train_unigrams(
        make_numbered_documents(spark, [LONG_TEXT] * 3).coalesce(1)
    )
    words = LONG_TEXT.encode().lower().split()
    assert (unigrams.tokens, unigrams.distinct_tokens) == (
        3 * len(words) + 3,
        len(set(words)) + 1,
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "parts", "log_p")
    empty_model = train_ppm(docs.limit(0), order=1)
    rows = score_texts(docs, words=train_unigrams(docs), bytes=empty_model).collect()
    assert Counter(
        (row.doc_id, row.words.n_events, row.words.n_known) for row in rows
    ) == Counter(
        (doc_id, len(split_words(text)) + 1, len(split_words(text)) + 1)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    for row in rows:
        assert row.bytes.log_p == pytest.approx(-row.bytes.n_events * math.log10(256))
    assert score_texts(docs.limit(0), words=train_unigrams(docs.limit(0))).count() == 0
