"""A smoothed unigram language model, used as a baseline for more complex models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from hectagrid.execution import materialize
from hectagrid.llm.blocks import Block, Words
from hectagrid.llm.event_scoring import EventReader, count_events, quantized_log10

END_OF_TEXT = 0


@dataclass(frozen=True)
class UnigramModel:
    """Token counts with additive ``smoothing`` and one extra class for out-of-vocabulary tokens."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    smoothing: float

    @property
    def reader(self) -> EventReader:
        return _extract_token_events

    def seen(self) -> DataFrame:
        return self.counts.withColumn("log_p", self._log_p(col("count")))

    def price(self, events: DataFrame) -> DataFrame:
        return events.join(self.counts, "event", "left").select(
            "event",
            self._log_p(zeroifnull("count")).alias("log_p"),
            col("count").isNotNull().alias("known"),
        )

    def _log_p(self, count: Column) -> Column:
        smoothed_total = self.tokens + self.smoothing * (self.distinct_tokens + 1)
        return quantized_log10((count + self.smoothing) / smoothed_total)


def train_unigrams(docs: DataFrame, smoothing: float = 0.1) -> UnigramModel:
    """Train a unigram model on ASCII-lowercased words plus one end-of-text token per document.

    Words are identified by 64-bit hashes.
    """
    counts = materialize(count_events(docs, _extract_token_events))
    total_tokens, distinct_tokens = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, total_tokens or 0, distinct_tokens, smoothing)


def _extract_token_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(Block(pc.ascii_lower(texts)))
    events = np.insert(words.hashes().view(np.int64), words.bounds[1:], END_OF_TEXT)
    return events, words.bounds + np.arange(len(words.bounds))
