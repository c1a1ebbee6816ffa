"""Tokenization and word shape features for the PII tagger."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hectagrid.llm import blocks
from hectagrid.llm.crf import OUTSIDE, Batch

# Characters that join letters and digits into one token, as in 555-0100 or 01.02.2003.
CONNECTORS = b".-/_@+"

# Character classes within a token. Hex letters get their own class because keys are often hex.
CHARACTER_CLASSES = (
    blocks.LOWER_CASE[:6],
    blocks.LOWER_CASE[6:] + blocks.NON_ASCII,
    blocks.UPPER_CASE,
    blocks.DIGITS,
    b".",
    b"-",
    b"/_+",
    b"@",
)
# Classes of the characters immediately before and after a token.
EDGE_CLASSES = (blocks.WHITESPACE, b".", b",;", b":=", b"\"'", b"()", b"+")
LENGTH_STEPS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15, 18, 20, 24, 32)

# Context words that often appear next to PII, grouped by the type of data they indicate.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora",
    "name": "name named dear contact signed regards patient nom nombre",
    "street": "street road avenue lane drive boulevard",
    "phone": "phone tel telephone mobile fax call telefon teléfono",
    "birth": "born birth birthday dob geboren nacimiento",
    "identity": "ssn passport security",
    "account": "iban account konto",
    "secret": "token secret password passwd key apikey api_key access_token secret_key bearer",
    "impersonal": "order invoice version commit page isbn checksum",
}

# Cardinality of each token attribute, in the order used by Tokens.
_RADICES = (
    2 ** len(CHARACTER_CLASSES),
    (len(CHARACTER_CLASSES) + 1) * (len(LENGTH_STEPS) + 1),
    2 * (len(LENGTH_STEPS) + 1),
    len(EDGE_CLASSES) + 1,
    (len(EDGE_CLASSES) + 1) ** 2,
    len(CUE_WORDS) + 1,
)
_FEATURE_OFFSETS = OUTSIDE + 1 + blocks.lengths_to_offsets(np.array(_RADICES))
FEATURE_COUNT = int(_FEATURE_OFFSETS[-1])


def _build_byte_class_table(classes: tuple[bytes, ...]) -> np.ndarray:
    """Map each byte to its 1-based class id, or to 0 if it has no class."""
    table = np.zeros(256, np.intp)
    for class_id, members in enumerate(classes, 1):
        table[list(members)] = class_id
    return table


_CHARACTER = _build_byte_class_table(CHARACTER_CLASSES)
_EDGE = _build_byte_class_table(EDGE_CLASSES)
_CHARACTER_BITS = bytes(((1 << _CHARACTER) >> 1).tolist())
_LENGTH_BUCKETS = np.searchsorted(
    LENGTH_STEPS, np.arange(LENGTH_STEPS[-1] + 1), "right"
)
_CUE_HASHES = blocks.word_hashes(" ".join(CUE_WORDS.values()).split())
# The trailing 0 is the class for non-cue words, whose lookup returns index -1.
_CUE_CLASS_IDS = np.append(
    1
    + blocks.expand_run_lengths([len(words.split()) for words in CUE_WORDS.values()])[
        0
    ],
    0,
)


class Tokens:
    """The tokens of a block of texts. Each line is one sequence in ``batch``."""

    def __init__(self, texts: pa.Array) -> None:
        normalized = blocks.replace_non_ascii_punctuation(texts)
        block = blocks.Block(normalized)
        is_alnum = block.among(blocks.LETTERS + blocks.DIGITS)
        token_mask = is_alnum | (
            block.among(CONNECTORS) & np.roll(is_alnum, 1) & np.roll(is_alnum, -1)
        )
        words = blocks.Words(blocks.Block(pc.ascii_lower(normalized)), token_mask)
        self.block = block
        self.starts = words.starts
        self.ends = words.ends
        _, _, self.line_bounds = words.lines()

        class_bits = np.frombuffer(block.raw.translate(_CHARACTER_BITS), np.uint8)
        lengths = self.ends - self.starts
        digit_counts = np.add.reduceat(
            block.among(blocks.DIGITS), self.starts, dtype=np.int32
        )
        first_char_class = _CHARACTER[block.data[self.starts]]
        prev_class, next_class, second_next_class = (
            _EDGE[block.data.take(positions, mode="wrap")]
            for positions in (self.starts - 1, self.ends, self._past_edge())
        )
        attributes = (
            np.bitwise_or.reduceat(class_bits * token_mask, self.starts),
            first_char_class * (len(LENGTH_STEPS) + 1)
            + _LENGTH_BUCKETS.take(lengths, mode="clip"),
            2 * _LENGTH_BUCKETS.take(digit_counts, mode="clip")
            + (digit_counts == lengths),
            prev_class,
            next_class * (len(EDGE_CLASSES) + 1) + second_next_class,
            _CUE_CLASS_IDS[pd.Index(_CUE_HASHES).get_indexer(words.hashes())],
        )
        shape_ids, unique_shapes = pd.factorize(
            np.ravel_multi_index(attributes, _RADICES)
        )
        features = (
            np.column_stack(np.unravel_index(unique_shapes, _RADICES))
            + _FEATURE_OFFSETS[:-1]
        )
        self.batch = Batch(features, shape_ids, self.line_bounds)

    def _past_edge(self) -> np.ndarray:
        """Return the offset of the second byte after each token, clamped to its line or text."""
        return self.ends + (self.block.data[self.ends] != ord("\n"))
