"""Count and score text events, such as word or byte n-grams, for language models of any size.

A model is a distributed table, never an object in a single process. A bounded number of its most
frequent events are broadcast and scored map-side. These include all the hot keys that could skew a
join. The remaining events are scored with a join, so the limit affects performance but not results.
"""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    log10,
    log2,
    monotonically_increasing_id,
    rint,
    struct,
    zeroifnull,
)

from hectagrid.execution import materialize
from hectagrid.llm import blocks
from hectagrid.llm.frames import sanitized_text
from hectagrid.operators.joins import lookup_join

# Per-model limit; each event takes 16 bytes.
MAX_BROADCAST_EVENTS = 1_000_000
# A task flushes its partial counts once it has buffered about this many.
MAX_PENDING_COUNTS = 2_000_000

# Maps a block of texts to 64-bit events and per-text offsets. Every text has at least one event.
EventReader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_PARTIAL_SCORE = (
    "struct<n_events long, log_p double, rare array<struct<event long, times long>>>"
)


class LanguageModel(Protocol):
    """A model in which a text's probability is the product of its event probabilities."""

    @property
    def reader(self) -> EventReader:
        """The function that tasks use to extract events from texts."""

    def seen(self) -> DataFrame:
        """Return ``(event, count, log_p)`` for the events seen in training."""

    def price(self, events: DataFrame) -> DataFrame:
        """Return ``(event, log_p, known)`` for the given distinct events, seen or unseen."""


def count_events(docs: DataFrame, reader: EventReader) -> DataFrame:
    """Return ``(event, count)`` over all texts, pre-aggregating in each task before the shuffle."""

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(counts)
        # Each input table is already sorted, which speeds up the stable sort.
        order = np.argsort(table["event"].to_numpy(), kind="stable")
        events = table["event"].to_numpy()[order]
        group_starts = np.flatnonzero(np.append(True, events[1:] != events[:-1]))
        totals = np.add.reduceat(table["count"].to_numpy()[order], group_starts)
        return pa.table([events[group_starts], totals], table.column_names)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for texts in (
            block for batch in batches for block in blocks.split_text_blocks(batch[0])
        ):
            pending.append(
                pa.table(list(np.unique_counts(reader(texts)[0])), ["event", "count"])
            )
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                pending = [merge_counts(pending)]
                if 4 * len(pending[0]) > 3 * MAX_PENDING_COUNTS:
                    yield from pending.pop().to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()

    blocks.limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "event long, count long")
    return partial_counts.groupBy("event").agg(F.sum("count").alias("count"))


def score_texts(
    docs: DataFrame,
    *,
    max_broadcast: int = MAX_BROADCAST_EVENTS,
    **models: LanguageModel,
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``(n_events, n_known, log_p)`` struct per model name.

    ``log_p`` is the text's base-10 log probability, and ``n_known`` counts the events that were
    seen in training. All models share one pass over the texts.
    """
    scorers = {
        name: _FrequentEvents(model, max_broadcast) for name, model in models.items()
    }
    schema = ", ".join(f"{name} {_PARTIAL_SCORE}" for name in models)

    def score_block(texts: pa.Array) -> pa.Array:
        return blocks.make_struct_array(
            **{name: scorer.score(texts) for name, scorer in scorers.items()}
        )

    # doc_id may not be unique, so add a surrogate key and materialize to keep it stable.
    partial_scores = docs.select(
        "doc_id", blocks.apply_text_udf(score_block, schema).alias("parts")
    )
    scored = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )

    joined, totals = scored, []
    for name, model in models.items():
        partial = col("parts")[name]
        rare = scored.select("row", inline(partial["rare"]))
        rare_scores = lookup_join(
            rare, model.price(rare.select("event").distinct()), "event", "inner"
        )
        sums = expr(
            "struct(sum(times * log_p) AS log_p, sum(if(known, 0, times)) AS unknown)"
        )
        joined = joined.join(
            rare_scores.groupBy("row").agg(sums.alias(f"rare_{name}")), "row", "left"
        )
        rare_totals = col(f"rare_{name}")
        total = struct(
            partial["n_events"].alias("n_events"),
            (partial["n_events"] - zeroifnull(rare_totals["unknown"])).alias("n_known"),
            (partial["log_p"] + zeroifnull(rare_totals["log_p"])).alias("log_p"),
        )
        totals.append(total.alias(name))
    return joined.select("doc_id", *totals)


def quantized_log10(probability: Column) -> Column:
    """Return log10 rounded to a multiple of 2**-32, so that sums are order-independent."""
    return rint(log10(probability) * 2.0**32) / 2.0**32


class _FrequentEvents:
    """In-memory log probability lookup for at most ``limit`` of a model's most frequent events."""

    def __init__(self, model: LanguageModel, limit: int) -> None:
        # Bucket counts on a log scale, eight buckets per doubling, to collect at most 512 rows.
        seen = model.seen().withColumn("tier", floor(8 * log2("count")))
        buckets = sorted(seen.groupBy("tier").count().collect(), reverse=True)
        cum_sizes = np.cumsum([size for _, size in buckets])
        top_buckets = [
            bucket for (bucket, _), total in zip(buckets, cum_sizes) if total <= limit
        ]
        table = (
            seen.where(col("tier").isin(top_buckets)).select("event", "log_p").toArrow()
        )
        self.reader = model.reader
        self.events = pd.Index(table["event"].to_numpy())
        # Lookup misses have index -1, which selects the trailing 0.0 sentinel.
        self.log_p = np.append(table["log_p"].to_numpy(), 0.0)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's event count, frequent-event log probability and rare-event counts."""
        events, offsets = self.reader(texts)
        index = self.events.get_indexer(events)
        miss_positions = np.flatnonzero(index < 0)
        text_idx = np.searchsorted(offsets, miss_positions, "right") - 1
        misses = pa.table({"text": text_idx, "event": events[miss_positions]})
        rare = misses.group_by(["text", "event"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        text_idx, event, counts = (
            column.to_numpy() for column in rare.sort_by("text").columns
        )
        rare_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        return blocks.make_struct_array(
            n_events=np.diff(offsets),
            log_p=np.add.reduceat(self.log_p[index], offsets[:-1]),
            rare=blocks.make_list_array(
                rare_offsets, blocks.make_struct_array(event=event, times=counts)
            ),
        )
