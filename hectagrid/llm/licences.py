"""Detect licence notices and full licence texts using the Dice coefficient over word bigrams.

A notice is a small part of its document, so templates are compared with spans of the text. For a
threshold t, a span that matches a template of n bigrams shares at least n*t/(2-t) of them and is no
longer than n*(2-t)/t. These bounds prune nearly every template before scoring.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from hectagrid.llm import blocks
from hectagrid.llm.blocks import Block, Words
from hectagrid.llm.licence_templates import EQUIVALENT_WORDS, TEMPLATES, Template

MATCHES_TYPE = (
    "array<struct<licence: string, similarity: double, start: long, end: long>>"
)
_EPSILON = 1e-9


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Add ``matches``, sorted best first, and the top match's ``licence`` and ``similarity``.

    Each match holds a licence, its Dice coefficient, and the matched span as code point offsets
    (end exclusive). Matching ignores case, punctuation and line breaks, and normalises
    ``EQUIVALENT_WORDS``. Overlaps are resolved by the highest score (coefficient times shared
    bigram count), then the earliest position, then the licence name. Unmatched texts, including
    null and empty ones, get an empty list, a null licence and similarity 0.

    The templates are serialised with the UDF, and no shuffle is needed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    scanner = _LicenceScanner(templates, threshold)
    best_match = get("matches", 0)
    return docs.withColumn(
        "matches", blocks.apply_text_udf(scanner.scan, MATCHES_TYPE)
    ).withColumns(
        {
            "licence": best_match["licence"],
            "similarity": coalesce(best_match["similarity"], lit(0.0)),
        }
    )


class _Match(NamedTuple):
    """An inclusive span of bigrams in a block that matches a template.

    ``weakness`` is the negated score, so the best matches sort first.
    """

    weakness: float
    first: int
    last: int
    licence: str
    similarity: float


class _LicenceScanner:
    """Index templates as bags of bigram ids and match them against batches of texts."""

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        self.threshold = threshold - _EPSILON
        self.variants = pd.Index(blocks.word_hashes(list(EQUIVALENT_WORDS)))
        self.standard = blocks.word_hashes(list(EQUIVALENT_WORDS.values()))
        self.licences = [template.licence for template in templates]

        words, bigrams = self._bigrams(
            pa.array([text for _, text in templates], pa.string())
        )
        if not templates or np.diff(words.bounds).min() < 2:
            raise ValueError("there must be templates, each of at least two words")
        template_bigrams = [part[:-1] for part in np.split(bigrams, words.bounds[1:-1])]
        self.known = pd.Index(np.unique(np.concatenate(template_bigrams)))
        self.bags = [
            np.unique(self.known.get_indexer(part), return_counts=True)
            for part in template_bigrams
        ]

    def _bigrams(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return normalised words and the bigram hash starting at each (0 at a text's last word)."""
        block = Block(pc.utf8_lower(blocks.replace_non_ascii_punctuation(texts)))
        words = Words(block, block.among(blocks.LETTERS + blocks.DIGITS))
        hashes = words.hashes()
        variant_idx = self.variants.get_indexer(hashes)
        bigrams = blocks.window_hashes(
            np.where(variant_idx < 0, hashes, self.standard[variant_idx]), 2
        )
        bigrams[words.bounds[words.bounds > 0] - 1] = 0
        return words, bigrams

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the non-overlapping matches for each text, best first."""
        words, bigrams = self._bigrams(texts)
        bigram_ids = self.known.get_indexer(bigrams)
        positions = np.flatnonzero(bigram_ids >= 0)
        text_ends = words.bounds[np.searchsorted(words.bounds, positions, "right")]

        selected = []
        is_covered = np.zeros(len(bigrams), bool)
        for match in sorted(
            self._candidates(positions, bigram_ids[positions], text_ends)
        ):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)

        text_idx, start = words.block.locate(
            words.starts[[match.first for match in selected]]
        )
        _, end = words.block.locate(words.ends[[match.last + 1 for match in selected]])
        matches = blocks.make_struct_array(
            licence=pa.array([match.licence for match in selected], pa.string()),
            similarity=pa.array([match.similarity for match in selected], pa.float64()),
            start=start,
            end=end,
        )
        offsets = blocks.lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        return blocks.make_list_array(
            offsets, matches.take(np.argsort(text_idx, kind="stable"))
        )

    def _candidates(
        self, positions: np.ndarray, bigram_ids: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the most similar span per template and start position, if it meets the threshold."""
        max_length_ratio = (2 - self.threshold) / self.threshold
        for licence, (template_bigram_ids, counts) in zip(self.licences, self.bags):
            size = counts.sum()
            template_counts = np.bincount(
                template_bigram_ids, counts, len(self.known)
            ).astype(np.intp)[bigram_ids]
            hits = np.flatnonzero(template_counts)
            hit_pos = positions[hits]
            stops = np.searchsorted(
                hit_pos,
                np.minimum(hit_pos + int(size * max_length_ratio), text_ends[hits]),
            )
            starts = np.flatnonzero(
                stops - np.arange(len(hit_pos)) >= size / max_length_ratio
            )
            if not len(starts):
                continue
            nth_previous = _nth_previous_occurrence(
                bigram_ids[hits], template_counts[hits]
            )
            for start, stop in zip(starts, stops[starts]):
                overlap = np.cumsum(nth_previous[start:stop] < start)
                dice = 2 * overlap / (hit_pos[start:stop] - hit_pos[start] + 1 + size)
                best = dice.argmax()
                if dice[best] >= self.threshold:
                    neg_score = -dice[best] * overlap[best]
                    yield _Match(
                        neg_score,
                        hit_pos[start],
                        hit_pos[start + best],
                        licence,
                        dice[best],
                    )


def _nth_previous_occurrence(values: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Return the index of each value's n-th previous occurrence, or -1, with n given by ``lags``.

    A bigram that occurs n times in a template counts towards the overlap only for its first n
    occurrences in a span, that is, while its n-th previous occurrence lies before the span.
    """
    order = np.argsort(values, kind="stable")
    lagged_rank = np.argsort(order) - lags
    previous_idx = order[np.maximum(lagged_rank, 0)]
    return np.where(
        (lagged_rank >= 0) & (values[previous_idx] == values), previous_idx, -1
    )
