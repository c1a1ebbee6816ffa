"""Per-document text statistics used by both the quality rules and the quality classifier."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hectagrid.llm import blocks
from hectagrid.llm.blocks import Block, Words, segment_sums, salt_hashes
from hectagrid.llm.frames import with_struct_fields

REPEAT_WINDOW = 3

CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_upper": blocks.UPPER_CASE,
    "n_digits": blocks.DIGITS,
    "n_punctuation": string.punctuation.encode(),
    "n_stops": b".",
    "n_commas": b",",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_capitalised_words",
    "n_short_words",
    *CHARACTER_COUNTS,
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` of each text as long columns; all are 0 for a null or blank text.

    Words are split on ASCII whitespace and compared exactly. ``word_chars`` counts their code
    points. Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier
    one. ``n_repeat_words`` counts words covered by a trigram that repeats within the text.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    stats = blocks.apply_text_udf(
        lambda texts: blocks.make_struct_array(**compute_statistics(texts)), schema
    )
    return with_struct_fields(docs, stats)


def compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for a block of texts."""
    block = Block(texts)
    words = Words(block)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    text_indices, positions = blocks.expand_run_lengths(n_words)
    line_text_indices, line_numbers, _ = words.lines()

    is_full_window = positions + REPEAT_WINDOW <= n_words[text_indices]
    ngram_hashes = salt_hashes(
        blocks.window_hashes(hashes, REPEAT_WINDOW), text_indices
    )[is_full_window]
    repeat_starts = np.flatnonzero(is_full_window)[
        pd.Index(ngram_hashes).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    word_masks = {
        "n_repeat_words": is_repeated,
        "n_distinct_words": ~pd.Series(salt_hashes(hashes, text_indices))
        .duplicated()
        .to_numpy(),
        "n_capitalised_words": block.among(blocks.UPPER_CASE)[words.starts],
        "n_short_words": words.ends - words.starts <= 3,
    }
    is_dup_line = _is_duplicate_line(texts, line_text_indices, line_numbers)
    return {
        "n_words": n_words,
        "word_chars": block.count(
            ~block.among(blocks.WHITESPACE + blocks.UTF8_CONTINUATION)
        ),
        "n_lines": np.bincount(line_text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            line_text_indices[is_dup_line], minlength=len(texts)
        ),
        **{name: segment_sums(mask, words.bounds) for name, mask in word_masks.items()},
        **{
            name: block.count(block.among(chars))
            for name, chars in CHARACTER_COUNTS.items()
        },
    }


def _is_duplicate_line(
    texts: pa.Array, text_indices: np.ndarray, line_numbers: np.ndarray
) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    codes = lines.flatten().dictionary_encode().indices.to_numpy()
    return pd.Index(
        text_indices << 32
        | codes[lines.offsets.to_numpy()[text_indices] + line_numbers]
    ).duplicated()
