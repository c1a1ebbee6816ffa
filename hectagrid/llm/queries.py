"""Predefined corpus reports, each taking a SparkSession and a data directory.

The directory contains ``documents.parquet`` and, for the quality classifier, ``labels.parquet``.
Every report has one row per document. Long values are returned as digests for comparing runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from hectagrid.llm import tokenization
from hectagrid.llm.boosting import Forest
from hectagrid.llm.event_scoring import score_texts
from hectagrid.llm.fingerprints import with_fingerprints
from hectagrid.llm.frames import held_out
from hectagrid.llm.licences import scan_licences
from hectagrid.llm.line_templates import drop_recurring_lines
from hectagrid.llm.mixing import round_robin_weights, plan_mix
from hectagrid.llm.near_duplicates import find_duplicate_clusters
from hectagrid.llm.personal_data import find_personal_data, train_tagger
from hectagrid.llm.personal_examples import generate_training_examples
from hectagrid.llm.personal_patterns import PATTERNS
from hectagrid.llm.ppm import train_ppm
from hectagrid.llm.quality_classifier import score_quality, train_classifier
from hectagrid.llm.quality_rules import apply_rules
from hectagrid.llm.unigram import train_unigrams

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
VOCABULARY_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def train_classifier_from_labels(docs: DataFrame, data_dir: str) -> Forest:
    """Train a quality classifier on the labels in ``data_dir``, excluding the 20% holdout."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return train_classifier(docs, labels.filter(~held_out(CLASSIFIER_FOLDS)))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> tokenization.Tokenizer:
    """Load a tokenizer from ``VOCABULARY_FILE`` in a directory, by default ``$TOKENIZER_DIR``."""
    return tokenization.Tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all matched licence passages."""
    scanned = scan_licences(read_documents(spark, data_dir))
    return scanned.select("doc_id", "licence", "similarity", "matches")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classifier scores and predictions. Training excludes ``held_out`` documents."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, train_classifier_from_labels(docs, data_dir)).select(
        "doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log10 probabilities from a byte model (``score``) and unigram model (``base_score``).

    Both are trained on all documents that are not ``held_out``. ``n_known`` of a text's
    ``n_tokens`` are in the vocabulary, and ``train_tokens`` is the training token count. High
    ``bits_per_byte`` indicates text unlike the rest of the corpus.
    """
    docs = read_documents(spark, data_dir)
    train_docs = docs.filter(~held_out(LANGUAGE_MODEL_FOLDS))
    unigrams = train_unigrams(train_docs)
    return score_texts(docs, words=unigrams, bytes=train_ppm(train_docs)).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        col("words.n_events").alias("n_tokens"),
        col("words.n_known").alias("n_known"),
        lit(unigrams.tokens).cast("long").alias("train_tokens"),
        col("words.log_p").alias("base_score"),
        col("bytes.log_p").alias("score"),
        expr("-bytes.log_p / log10(2) / bytes.n_events AS bits_per_byte"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics and whether each document passes the fixed and adaptive rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rule_results = apply_rules(read_documents(spark, data_dir))
    return rule_results.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words sampled per document, with round-robin source weights 1-3 and up to 3 epochs."""
    docs = read_documents(spark, data_dir)
    mix_plan = plan_mix(docs, round_robin_weights(docs))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = tokenization.round_trip(
        read_documents(spark, data_dir), load_default_tokenizer()
    )
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether to keep it."""
    return find_duplicate_clusters(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of the regex matches, and all ``spans`` as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        kind_spans = F.filter(pattern_spans, lambda span: span["kind"] == kind)
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: ~span["learned"])
    tagger = train_tagger(generate_training_examples(spark))
    return find_personal_data(read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents; return the text and number dropped."""
    cleaned = drop_recurring_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_dropped_lines")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fingerprint of each text that is independent of paragraph order."""
    return with_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


REPORTS = (
    licence_matches,
    quality_scores,
    language_model_scores,
    quality_verdicts,
    source_mix,
    token_digests,
    near_duplicate_classes,
    personal_data_spans,
    deduplicated_lines,
    document_fingerprints,
)
