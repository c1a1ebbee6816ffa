"""Detect and redact personal data (PII): regexes for fixed formats, a CRF tagger for the rest."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from hectagrid.llm import blocks
from hectagrid.llm.crf import Crf, fit_crf
from hectagrid.llm.frames import bounded_sample, sanitized_text
from hectagrid.llm.personal_patterns import (
    PATTERNS,
    PREFILTER_BYTES,
    find_pattern_spans,
)
from hectagrid.llm.word_shapes import FEATURE_COUNT, Tokens

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_CHARACTERS = 2_000_000

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, learned: boolean>>"
_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "learned": "bool"}
)
_KIND_ORDER = {kind: index for index, kind in enumerate(PATTERNS)}

Span = tuple[str, int, int, bool]


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with BIO labels: 0 is outside, 2k+1 begins kind k and 2k+2 is inside it."""

    kinds: tuple[str, ...]
    crf: Crf

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's regex matches, plus the predicted spans not contained in a match."""
        tokens = Tokens(texts)
        predicted_spans = defaultdict(list)
        for text_index, *span in self._tagged(tokens):
            predicted_spans[text_index].append(span)
        candidate_indices = np.flatnonzero(
            tokens.block.count(tokens.block.among(PREFILTER_BYTES))
        )
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_index in {*candidate_indices.tolist(), *predicted_spans}:
            spans_by_text[text_index] = _merge_spans(
                list(find_pattern_spans(texts[text_index].as_py())),
                predicted_spans[text_index],
            )
        return spans_by_text

    def _tagged(self, tokens: Tokens) -> Iterator[tuple[int, str, int, int]]:
        labels = self.crf.decode(tokens.batch)
        kind_ids = (labels - 1) // 2
        is_continuation = (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        is_continuation[tokens.line_bounds[:-1]] = False
        is_first = (labels > 0) & ~is_continuation
        is_last = (labels > 0) & ~np.roll(is_continuation, -1)
        byte_starts = tokens.starts[is_first]
        data = tokens.block.data
        # Include a leading "+", or a "(" that closes within the span: +44 20 or (020) 7946.
        has_closing_paren = (data[tokens.ends[is_first]] == ord(")")) & ~is_last[
            is_first
        ]
        byte_starts = byte_starts - (
            data[byte_starts - 1] == np.where(has_closing_paren, ord("("), ord("+"))
        )
        text_indices, starts = tokens.block.locate(byte_starts)
        _, ends = tokens.block.locate(tokens.ends[is_last])
        kinds = [self.kinds[kind_id] for kind_id in kind_ids[is_first]]
        return zip(text_indices.tolist(), kinds, starts.tolist(), ends.tolist())


def train_tagger(
    labelled_df: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_characters: int = MAX_TRAINING_CHARACTERS,
) -> Tagger:
    """Train a tagger on short texts: ``(text, spans array<struct<kind, start, end>>)``.

    Samples at most ``max_rows`` rows by a hash of the text, and raises ``ValueError`` if the sample
    exceeds ``max_characters``. Offsets are in code points. Null spans and spans with a null field
    are ignored, and the last of any overlapping spans takes precedence. If there are no spans to
    train on, the tagger returns only regex matches.
    """
    sample_df = bounded_sample(
        labelled_df.select(sanitized_text().alias("text"), "spans"), max_rows, ["text"]
    )
    if (sample_df.agg(F.sum(length("text"))).first()[0] or 0) > max_characters:
        raise ValueError(
            f"the labelled sample has more than {max_characters} characters"
        )
    sample = sample_df.toArrow().to_pydict()
    annotations = [
        (text_index, span["kind"], span["start"], span["end"])
        for text_index, spans in enumerate(sample["spans"])
        for span in spans or []
        if span and None not in (span["kind"], span["start"], span["end"])
    ]
    kinds = tuple(sorted({kind for _, kind, _, _ in annotations}))

    tokens = Tokens(pa.array([*sample["text"], ""]))
    token_text_indices, token_starts = tokens.block.locate(tokens.starts)
    position_keys = token_text_indices << 32 | token_starts
    labels = np.zeros(len(position_keys), np.intp)
    for text_index, kind, *offsets in annotations:
        first, stop = np.searchsorted(
            position_keys, text_index << 32 | np.clip(offsets, 0, 2**31)
        )
        labels[first:stop] = (
            2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
        )
    return Tagger(
        kinds, fit_crf(tokens.batch, labels, FEATURE_COUNT, 2 * len(kinds) + 1)
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``: ``(kind, start, end, learned)`` in code points, end exclusive.

    Regex matches are always included. Predicted spans not contained in a match are added with
    ``learned`` set. Spans are sorted by kind, regex kinds first, and then by start offset. A null
    or empty text has no spans. Requires no shuffle.
    """

    def find_in_block(texts: pa.Array) -> pa.Array:
        return pa.array(tagger.spans(texts), pa.list_(_SPAN))

    return docs.withColumn("spans", blocks.apply_text_udf(find_in_block, SPANS_TYPE))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. A null text stays null.
    """

    def redact_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), tagger.spans(texts)), pa.string()
        )

    redacted = blocks.apply_text_udf(redact_block, "string")
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _merge_spans(pattern_spans: list, predicted_spans: list) -> list[Span]:
    pattern_spans.sort(key=lambda span: span[1])
    starts = [start for _, start, _ in pattern_spans]
    running_max_end = list(
        accumulate((end for _, _, end in pattern_spans), max, initial=0)
    )
    spans = [(*span, False) for span in pattern_spans]
    spans += [
        (*s, True)
        for s in predicted_spans
        if s[2] > running_max_end[bisect_right(starts, s[1])]
    ]
    return sorted(
        spans, key=lambda span: (_KIND_ORDER.get(span[0], len(_KIND_ORDER)), span)
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
