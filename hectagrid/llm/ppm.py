"""Prediction by partial matching (PPM): a pretrained byte model with its context trie in Spark.

Each byte is predicted from the longest preceding context seen in training. If it never followed
that context, the model emits an escape and backs off by dropping the oldest context byte, down to a
uniform distribution. Escapes are estimated by method D (Howard, 1993): given n observations of d
distinct bytes, a byte seen c times has probability (2c-1)/2n and the escape d/2n. After an escape,
the bytes seen in the longer context are excluded.

An event is a byte and its context, packed into a long with the most recent byte least significant.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from hectagrid.execution import materialize
from hectagrid.llm import blocks
from hectagrid.llm.event_scoring import EventReader, count_events, quantized_log10

ALPHABET_SIZE = 256
MAX_ORDER = 6
# Sentinel that never occurs in UTF-8. It ends each text and pads the context before its start.
BOUNDARY = 0xFF


@dataclass(frozen=True)
class PpmModel:
    """A trie with one row ``(depth, context, followers, log_escape)`` per context.

    ``followers`` maps each byte seen after the context to its ``count`` and ``log_p``.
    ``log_escape`` is the escape log probability, adjusted for exclusion. Any byte that follows a
    context also follows its parent, so the parent's excluded probability mass is constant per node.
    """

    trie: DataFrame
    order: int

    @property
    def reader(self) -> EventReader:
        return partial(_extract_byte_events, order=self.order)

    def seen(self) -> DataFrame:
        leaves = self.trie.filter(col("depth") == self.order)
        successors = leaves.select(
            "context", explode("followers").alias("byte", "follower")
        )
        return successors.select(
            expr("shiftleft(context, 8) + byte AS event"), "follower.*"
        )

    def price(self, events: DataFrame) -> DataFrame:
        """Compute event log probabilities by backing off towards the root, one join per depth."""
        scored = events.selectExpr("event", "0D AS log_p", "int(NULL) AS found_at")
        for depth in range(self.order, -1, -1):
            # Give each resolved event a unique, non-matching join key to avoid skew.
            context = _last_bytes(shiftright("event", 8), lit(depth))
            join_key = when(col("found_at").isNull(), context).otherwise(
                -1 - col("event")
            )
            nodes = self.trie.filter(col("depth") == depth)
            successor = try_element_at("followers", col("event") % ALPHABET_SIZE)
            step_log_p = coalesce(successor["log_p"], "log_escape", lit(0.0))
            scored = scored.join(nodes, join_key == col("context"), "left").select(
                "event",
                (col("log_p") + step_log_p).alias("log_p"),
                coalesce("found_at", when(successor.isNotNull(), depth)).alias(
                    "found_at"
                ),
            )
        uniform_log_p = when(
            col("found_at").isNull(), quantized_log10(lit(1 / ALPHABET_SIZE))
        )
        return scored.select(
            "event",
            (col("log_p") + zeroifnull(uniform_log_p)).alias("log_p"),
            col("found_at").eqNullSafe(self.order).alias("known"),
        )


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Build an unpruned trie of all contexts of up to ``order`` bytes in ``docs``.

    Each text is encoded as its ASCII-lowercased words, each followed by one space, and then an end
    marker; a null or blank text is the marker alone. Rows are not deduplicated. With empty input,
    every byte has probability 1/256. Skew is bounded: no key in any step has more than 256 rows.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    event_counts = count_events(docs, partial(_extract_byte_events, order=order))
    depth = col("depth")
    edges = materialize(
        event_counts.withColumn("depth", explode(sequence(lit(0), lit(order))))
        .groupBy("depth", _last_bytes(col("event"), depth + 1).alias("event"))
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {"context": shiftright("event", 8), "weight": 2 * col("count") - 1}
        )
        .withColumn(
            "mass", 2 * F.sum("count").over(Window.partitionBy("depth", "context"))
        )
    )
    parent_edges = edges.selectExpr(
        "depth + 1 AS depth",
        "event AS shorter",
        "weight AS parent_weight",
        "mass AS parent_mass",
    )
    log_p = quantized_log10(col("weight") / col("mass")).alias("log_p")
    successor = struct(col("event") % ALPHABET_SIZE, struct("count", log_p))
    escape_prob = count("*") / F.max("mass")
    remaining_prob = (F.max("parent_mass") - F.sum("parent_weight")) / F.max(
        "parent_mass"
    )
    trie = (
        edges.withColumn("shorter", _last_bytes(col("event"), depth))
        .join(parent_edges, ["depth", "shorter"], "left")
        .fillna({"parent_weight": 1, "parent_mass": ALPHABET_SIZE})
        .groupBy("depth", "context")
        .agg(
            map_from_entries(collect_list(successor)).alias("followers"),
            quantized_log10(escape_prob / remaining_prob).alias("log_escape"),
        )
    )
    return PpmModel(materialize(trie), order)


def _last_bytes(packed: Column, n_bytes: Column) -> Column:
    return packed % call_function("shiftleft", lit(1).cast("long"), 8 * n_bytes)


def _extract_byte_events(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    block = blocks.Block(pc.ascii_lower(texts))
    is_whitespace = block.among(blocks.WHITESPACE)
    keep_mask = ~(is_whitespace & np.roll(is_whitespace, 1))
    lengths = block.count(keep_mask)
    symbols = np.where(is_whitespace, np.uint8(ord(" ")), block.data)[keep_mask]
    stream = bytes(7) + np.insert(symbols, np.cumsum(lengths), BOUNDARY).tobytes()
    offsets = blocks.lengths_to_offsets(lengths + 1)

    event_mask = ALPHABET_SIZE ** (order + 1) - 1
    events = np.ndarray(offsets[-1], ">i8", stream, strides=(1,)) & event_mask
    for position in range(order):
        events[offsets[:-1][lengths >= position] + position] |= event_mask - (
            ALPHABET_SIZE ** (position + 1) - 1
        )
    return events, offsets
