"""Training corpus pipeline: filter, clean, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, a documents DataFrame and the data directory. All but the last
preserve the input columns, so a stage can be rerun on its own from the previous stage's output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from hectagrid.execution import new_scratch_dir
from hectagrid.llm import tokenization
from hectagrid.llm.frames import WORD_PATTERN, unique_column_name
from hectagrid.llm.line_templates import drop_recurring_lines
from hectagrid.llm.mixing import round_robin_weights, mix_sources
from hectagrid.llm.near_duplicates import drop_near_duplicates
from hectagrid.llm.quality_classifier import filter_accepted
from hectagrid.llm.queries import (
    load_default_tokenizer,
    train_classifier_from_labels,
    read_documents,
)
from hectagrid.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows accepted by a classifier trained on ``sf_dir``'s labels, or all if there are none.

    Null and empty texts are scored like any other, and duplicate rows get the same prediction.
    """
    return filter_accepted(docs, train_classifier_from_labels(docs, sf_dir))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines with a recurring template, and drop rows left with no words as a result.

    Lines shared by exact or near duplicates are left to the next stage. ``n_chars`` is recomputed
    for shortened texts. Rows with no lines removed, including null texts, pass through unchanged.
    """
    dropped_count_col = unique_column_name(docs, "dropped_lines")
    is_unchanged = col(dropped_count_col) == 0
    return (
        drop_recurring_lines(docs, spare_near_copies=True, count_as=dropped_count_col)
        .filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .drop(dropped_count_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Null and blank texts share a cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to give the sources, including null, round-robin weights of 1, 2 and 3.

    The total word count is preserved, and a row appears up to three times with the same id.
    """
    return mix_sources(docs, round_robin_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, their ``decoded`` text and ``n_tokens``; a null text has no tokens."""
    encoded_df = tokenization.round_trip(docs, load_default_tokenizer())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_recurring_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each output is written as Parquet under ``output_dir`` (by default a new shared scratch
    directory) and read back for the next stage. Existing outputs are never overwritten.
    """
    base_dir = output_dir or new_scratch_dir(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a training corpus.")
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    tokenized = run(build_session(), arguments.data, arguments.output)
    tokenized.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
