"""Flat byte-array representation of texts for vectorized NumPy processing across documents."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from hectagrid.llm.frames import sanitized_text

# A task's working memory is a small multiple of this, or of its longest text.
BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, which caps the number of rows in a block.
ROW_BYTES = 512
# Executors hold several off-heap copies of each batch, and larger batches bring no benefit.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * BLOCK_BYTES

WHITESPACE = b" \t\n\v\f\r"
DIGITS = b"0123456789"
LOWER_CASE = b"abcdefghijklmnopqrstuvwxyz"
UPPER_CASE = LOWER_CASE.upper()
NON_ASCII = bytes(range(0x80, 0x100))
LETTERS = LOWER_CASE + UPPER_CASE + NON_ASCII
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))

# The increment of the SplitMix64 generator, whose output function is ``mix64``.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_into_blocks(values: pa.Array, sizes: np.ndarray) -> Iterator[pa.Array]:
    """Split an array into blocks of about ``BLOCK_BYTES``. Oversized values are never split."""
    block_ids = np.cumsum(sizes + ROW_BYTES, dtype=np.int64) // BLOCK_BYTES
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(values)]
    ):
        yield values[start:stop]


def split_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a string array by byte length using :func:`split_into_blocks`."""
    return split_into_blocks(
        texts.cast(pa.string()), pc.binary_length(texts).to_numpy()
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to blocks of texts as an Arrow UDF. It must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_text_blocks(batch))
        # Release memory before the worker goes idle, since the co-located JVM may need it.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Marked nondeterministic so the optimizer does not inline the UDF into filters and run it twice.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitized_text()
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Sums of hashes wrap on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Rehash each hash with its integer salt."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_GAMMA)


def sequence_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine the hashes between consecutive offsets into one order-sensitive hash per segment."""
    _, positions = expand_run_lengths(np.diff(offsets))
    return segment_sums(salt_hashes(hashes, positions), offsets)


def replace_non_ascii_punctuation(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII, non-word characters with spaces, preserving code point offsets."""
    return pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7F]", " ")


class Block:
    """A contiguous UTF-8 buffer of texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(texts, "", "\n")
        self.bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.raw = terminated.buffers()[2][: self.bounds[-1]].to_pybytes()
        self.data = np.frombuffer(self.raw, np.uint8)

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        return np.frombuffer(
            self.raw.translate(bytes(b in byte_set for b in range(256))), bool
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each byte position to a text index and a code point offset within that text."""
        text_idx = np.searchsorted(self.bounds, positions, "right") - 1
        start = self.bounds[text_idx]
        continuations = np.flatnonzero(self.among(UTF8_CONTINUATION))
        skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, start
        )
        return text_idx, positions - start - skipped


class Words:
    """Word spans in a block: runs of bytes selected by ``word_mask`` (default: non-whitespace)."""

    def __init__(self, block: Block, word_mask: np.ndarray | None = None) -> None:
        word_mask = ~block.among(WHITESPACE) if word_mask is None else word_mask
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.block = block
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, block.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        raw = self.block.raw
        u64_view = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) // 8
        word, chunk = expand_run_lengths(n_chunks)
        remaining = lengths[word] - 8 * chunk
        content = (
            u64_view[self.starts[word] + 8 * chunk]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return segment_sums(
            salt_hashes(mix64(content), remaining), lengths_to_offsets(n_chunks)
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, per-text line numbers and word offsets for lines containing words."""
        newlines = np.flatnonzero(self.block.data == ord("\n"))
        text_idx, line_idx = expand_run_lengths(
            np.diff(np.searchsorted(newlines, self.block.bounds))
        )
        word_counts = np.diff(np.searchsorted(self.starts, newlines), prepend=0)
        has_words = word_counts > 0
        return (
            text_idx[has_words],
            line_idx[has_words],
            lengths_to_offsets(word_counts[has_words]),
        )


def word_hashes(words: list[str]) -> np.ndarray:
    """Hash a list of words using :meth:`Words.hashes`."""
    return Words(Block(pa.array([" ".join(words)]))).hashes()


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    windows = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        windows = windows * GOLDEN_GAMMA + padded[shift : shift + len(hashes)]
    return windows
