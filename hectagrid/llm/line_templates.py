"""Drop lines whose template recurs across documents: menus, footers, bylines, copied passages.

Lines are parsed with a fixed-depth tree, as in the Drain log parser (He et al., 2017). Words with
digits are masked as wildcards, then the word count and leading words determine the leaf. Similar
lines within a leaf are linked. Each connected component is a template, with wildcards at the
positions where its lines differ.

The tree is represented only by grouping keys. Small leaves are grouped and their lines compared
pairwise. Large leaves are processed with aggregations and joins, so no task holds an entire large
leaf. Both paths give the same result as an all-pairs comparison, regardless of partitioning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hectagrid.execution import materialize
from hectagrid.llm import blocks
from hectagrid.llm.frames import (
    WORD_PATTERN,
    left_join_lookup,
    id_sort_key,
    let,
    row_key,
    sanitized_text,
)
from hectagrid.llm.near_duplicates import SimilarityConfig, with_labels
from hectagrid.llm.overlap import filter_similar_pairs
from hectagrid.llm.sieve import sift
from hectagrid.operators.joins import lookup_join

WILDCARD = "<*>"
# Passages have a lower threshold because, unlike short lines, they are not shared by chance.
MIN_DOCUMENTS = 3
MIN_PASSAGE_DOCUMENTS = 2
# A leaf whose distinct lines exceed either limit is flagged as large (the ``crowded`` column).
MAX_GROUPED_LINES = 64
MAX_GROUPED_WORDS = 100_000

_EPSILON = 1e-6
_LINE_TYPE = "struct<number: int, line: long, leaf: long, start: int, stop: int>"
_KEYS_TYPE = "struct<node: long, items: array<long>, buckets: array<long>>"
_SEED_TYPE = "struct<line: long, seed: long>"


@dataclass(frozen=True)
class TemplateTree:
    """A Drain-style line parser and its settings.

    Each word after the leading ones is a field, regardless of line length. ``similarity`` is the
    fraction of all word positions that must match for two lines to be linked. A passage is a line,
    or a run of consecutive lines, with more than ``passage_words`` words.
    """

    leading_words: int = 2
    similarity: float = 0.7
    passage_words: int = 50

    def parse(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and each non-blank line's number, hash, leaf and span."""
        text_idx, line_numbers, offsets, word_hashes = _hash_words_with_position(texts)
        prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
        text_offsets = blocks.lengths_to_offsets(
            np.bincount(text_idx, minlength=len(texts))
        )
        first_word = offsets[text_offsets[text_idx]]
        lines = blocks.make_struct_array(
            number=line_numbers.astype(np.int32),
            line=np.diff(prefix_sums[offsets]).view(np.int64),
            leaf=self._leaves(prefix_sums, offsets).view(np.int64),
            start=(offsets[:-1] - first_word).astype(np.int32),
            stop=(offsets[1:] - first_word).astype(np.int32),
        )
        n_words = np.diff(offsets[text_offsets]).astype(np.int32)
        return blocks.make_struct_array(
            n_words=n_words, lines=blocks.make_list_array(text_offsets, lines)
        )

    def keys(self, texts: pa.Array) -> pa.Array:
        """Return the hash, comparison items and bucket keys of each non-blank line.

        If up to k fields may differ, the fields are split into k + 1 segments, each hashed to a
        bucket. By the pigeonhole principle, two similar lines always share a bucket.
        """
        text_idx, _, offsets, word_hashes = _hash_words_with_position(texts)
        prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
        lengths = np.diff(offsets)
        leaves = self._leaves(prefix_sums, offsets)
        items = blocks.salt_hashes(word_hashes, np.repeat(leaves, lengths))

        field_starts = offsets[:-1] + np.minimum(lengths, self.leading_words)
        n_fields = offsets[1:] - field_starts
        n_segments = (lengths * (1 - self.similarity) + _EPSILON).astype(np.int64) + 1
        line_idx, segment_idx = blocks.expand_run_lengths(n_segments)
        start, stop = (
            field_starts[line_idx]
            + n_fields[line_idx]
            * [segment_idx, segment_idx + 1]
            // n_segments[line_idx]
        )
        buckets = blocks.salt_hashes(
            prefix_sums[stop] - prefix_sums[start], leaves[line_idx]
        )
        lines = blocks.make_struct_array(
            node=np.diff(prefix_sums[offsets]).view(np.int64),
            items=blocks.make_list_array(offsets, items.view(np.int64)),
            buckets=blocks.make_list_array(
                blocks.lengths_to_offsets(n_segments), buckets.view(np.int64)
            ),
        )
        return blocks.make_list_array(
            blocks.lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
            lines,
        )

    def seeds(self, texts: pa.Array) -> pa.Array:
        """Map each non-seed line to its seed, the minimum line hash in its template.

        Each input text holds the lines of one leaf. All pairs are compared, so leaves must be small.
        """
        text_idx, _, offsets, word_hashes = _hash_words_with_position(texts)
        prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
        lengths = np.diff(offsets)
        leaves = self._leaves(prefix_sums, offsets)
        edges = [np.empty((2, 0), np.intp)]
        for gap in range(1, np.bincount(text_idx, minlength=1).max()):
            left_idx = np.flatnonzero(leaves[:-gap] == leaves[gap:])
            pair_idx, position = blocks.expand_run_lengths(lengths[left_idx])
            left, right = (
                word_hashes[offsets[side][pair_idx] + position]
                for side in (left_idx, left_idx + gap)
            )
            match_counts = blocks.segment_sums(
                left == right, blocks.lengths_to_offsets(lengths[left_idx])
            )
            similar_idx = left_idx[
                match_counts >= lengths[left_idx] * self.similarity - _EPSILON
            ]
            edges.append(np.stack([similar_idx, similar_idx + gap]))

        line_hashes = np.diff(prefix_sums[offsets]).view(np.int64)
        seed_hashes = _min_per_component(line_hashes, *np.concatenate(edges, axis=1))
        non_seed = seed_hashes != line_hashes
        text_offsets = blocks.lengths_to_offsets(
            np.bincount(text_idx[non_seed], minlength=len(texts))
        )
        return blocks.make_list_array(
            text_offsets,
            blocks.make_struct_array(
                line=line_hashes[non_seed], seed=seed_hashes[non_seed]
            ),
        )

    def _leaves(self, before: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each line's length and leading words; ``before`` holds word hash prefix sums."""
        lengths = np.diff(offsets)
        field_starts = offsets[:-1] + np.minimum(lengths, self.leading_words)
        return blocks.salt_hashes(before[field_starts] - before[offsets[:-1]], lengths)


def _min_per_component(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each value's connected component minimum, given edges between indices ``a``, ``b``."""
    minima = values.copy()
    while (minima[a] != minima[b]).any():
        np.minimum.at(minima, a, minima[b])
        np.minimum.at(minima, b, minima[a])
    return minima


def _hash_words_with_position(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return :meth:`blocks.Words.lines` plus word or wildcard hashes salted by position in line."""
    block = blocks.Block(texts)
    words = blocks.Words(block)
    text_idx, line_numbers, offsets = words.lines()
    line_idx, position = blocks.expand_run_lengths(np.diff(offsets))

    has_digit, has_letter = (
        np.logical_or.reduceat(block.among(charset), words.starts)
        for charset in (blocks.DIGITS, blocks.LETTERS)
    )
    # Only mask lines with a non-numeric word, or all-numeric rows would collapse into one template.
    is_masked = (
        has_digit
        & (blocks.segment_sums(has_letter & ~has_digit, offsets) > 0)[line_idx]
    )
    word_hashes = blocks.salt_hashes(
        np.where(is_masked, np.uint64(0), words.hashes()), position
    )
    return text_idx, line_numbers, offsets, word_hashes


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = True,
    spare_near_copies: bool = False,
    count_as: str = "n_dropped_lines",
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in ``min_documents`` or more distinct texts.

    Passages, as defined by ``tree``, only need to occur in two distinct texts. Both must contain
    the same line templates in the same order, with only blank lines between them.

    With ``keep_first``, the text with the smallest id (nulls last) keeps its lines for a template,
    so no template is removed from the corpus entirely. Exact duplicate texts, including duplicate
    rows, count once and get the same result. Blank lines and lines repeated only within one text
    are preserved. Null text stays null, and a text with every line removed becomes empty. The
    number of dropped lines is added as the ``count_as`` column.

    With ``spare_near_copies``, near duplicates of the first text (by exact shingle overlap) also
    keep those lines. Enable it ahead of near-duplicate detection, which would miss them once their
    shared lines are removed.
    """
    recurring = _find_recurring_lines(docs, tree, min_documents)
    if keep_first:
        recurring = recurring.filter("identity.text_hash != first.identity.text_hash")
    if keep_first and spare_near_copies:
        recurring = _exclude_near_duplicates(docs, recurring, SimilarityConfig())
    lines_per_doc = recurring.groupBy("identity").agg(
        collect_set("number").alias("numbers")
    )
    joined, lookup_col = left_join_lookup(docs, row_key(), materialize(lines_per_doc))
    dropped_idx = col(lookup_col)["numbers"]

    def join_remaining_lines(lines: Column) -> Column:
        retained_idx = array_except(sequence(lit(0), size(lines) - 1), dropped_idx)
        return array_join(transform(retained_idx, lambda i: lines[i]), "\n")

    text = when(dropped_idx.isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )
    n_dropped = zeroifnull(array_size(dropped_idx)).cast("long")
    return joined.withColumns({"text": text, count_as: n_dropped}).drop(lookup_col)


def find_recurring_templates(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return ``(template, n_documents)`` for reviewing what :func:`drop_recurring_lines` removes.

    Each template is rendered with ``WILDCARD`` at the positions where its lines differ.
    """
    occurrences = collect_set(struct("number", "template", "n_documents")).alias(
        "places"
    )
    lines_per_doc = (
        _find_recurring_lines(docs, tree, min_documents)
        .groupBy("identity")
        .agg(occurrences)
    )
    texts = docs.select(row_key().alias("identity"), split("text", "\n").alias("lines"))

    def with_words(occurrence: Column) -> Column:
        line = col("lines")[occurrence["number"]]
        return occurrence.withField(
            "words", regexp_extract_all(line, lit(WORD_PATTERN), 0)
        )

    word_or_wildcard = when(F.min("col") == F.max("col"), F.min("col")).otherwise(
        WILDCARD
    )
    ordered_words = sort_array(collect_list(struct("pos", "word")))["word"]
    return (
        lookup_join(texts, lines_per_doc, "identity", "inner")
        .select(inline(transform("places", with_words)))
        .select("template", "n_documents", posexplode("words"))
        .groupBy("template", "n_documents", "pos")
        .agg(word_or_wildcard.alias("word"))
        .groupBy("template", "n_documents")
        .agg(array_join(ordered_words, " ").alias("written"))
        .selectExpr("written AS template", "n_documents")
    )


def _exclude_near_duplicates(
    docs: DataFrame, recurring: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(identity, number)`` for recurring lines not in near duplicates of ``first``."""
    # Length filter: near duplicates have a min/max shingle count ratio of at least the threshold.
    shingle_counts = [
        greatest(col(count_col) - similarity.shingle_words + 1, lit(1))
        for count_col in ("n_words", "first.n_words")
    ]
    lines = materialize(
        recurring.select(
            "identity",
            "number",
            col("identity.text_hash").alias("a"),
            col("first.identity.text_hash").alias("b"),
            (
                least(*shingle_counts) + _EPSILON
                >= similarity.threshold * greatest(*shingle_counts)
            ).alias("fit"),
        )
    )
    pairs = lines.filter("fit").select("a", "b").distinct()
    texts = docs.select(
        row_key()["text_hash"].alias("node"), sanitized_text().alias("text")
    )
    candidates = sift(
        texts, col("node"), pairs.select(explode(array("a", "b")))
    ).possible
    items = blocks.apply_text_udf(similarity.occurrences, "array<long>").alias("items")
    shingle_sets = materialize(candidates.distinct().select("node", items))
    similar_pairs = filter_similar_pairs(pairs, shingle_sets, similarity.threshold)
    return lookup_join(lines, similar_pairs, ["a", "b"], "left_anti").select(
        "identity", "number"
    )


def _find_recurring_lines(
    docs: DataFrame, tree: TemplateTree, min_documents: int
) -> DataFrame:
    """Return ``(identity, n_words, number, template, n_documents, first)`` for recurring lines."""
    parsed = blocks.apply_text_udf(
        tree.parse, f"n_words int, lines array<{_LINE_TYPE}>"
    ).alias("parsed")
    parsed_docs = materialize(docs.select(row_key().alias("identity"), parsed))
    lines = parsed_docs.select("identity", "parsed.n_words", inline("parsed.lines"))
    lines_with_seeds = lines.join(
        materialize(_find_template_seeds(docs, lines, tree)), "line", "left"
    )
    template = coalesce("seed", "line").alias("template")
    templated_lines = lines_with_seeds.select(
        "identity", "n_words", "number", "start", "stop", template
    )
    shared_lines = materialize(
        _filter_by_document_frequency(
            templated_lines, "template", min(min_documents, MIN_PASSAGE_DOCUMENTS)
        )
    )
    passages = _filter_by_document_frequency(
        _build_passages(shared_lines, tree.passage_words),
        "passage",
        MIN_PASSAGE_DOCUMENTS,
    )
    frequent_lines = shared_lines.filter(col("n_documents") >= min_documents).drop(
        "start", "stop"
    )
    return frequent_lines.unionByName(
        passages.select("identity", "n_words", "first", inline("lines"))
    )


def _filter_by_document_frequency(
    rows: DataFrame, key: str, min_documents: int
) -> DataFrame:
    """Keep rows whose key occurs in at least ``min_documents`` distinct texts.

    Adds the count as ``n_documents`` and the text with the smallest id as ``first``.
    """
    doc_sort_key = id_sort_key(struct("doc_id", "text_hash")).withField(
        "n_words", col("n_words")
    )
    doc_frequencies = (
        rows.groupBy(key, "identity.text_hash", "n_words")
        .agg(F.min("identity.doc_id").alias("doc_id"))
        .groupBy(key)
        .agg(count("*").alias("n_documents"), F.min(doc_sort_key).alias("first"))
        .filter(col("n_documents") >= min_documents)
    )
    return lookup_join(rows, doc_frequencies, key, "inner")


def _build_passages(lines: DataFrame, passage_words: int) -> DataFrame:
    """Build the shortest passages that start or end at each line.

    These cover every longer passage, so texts that share a longer one also share these parts of it.
    Returns ``(identity, n_words, passage, lines)``, where ``passage`` hashes the ordered templates.
    """
    line = struct("number", "template", "n_documents").alias("line")
    distinct_lines = lines.select(
        "identity", "n_words", "start", "stop", line
    ).distinct()
    doc_window = Window.partitionBy("identity")

    def collect_passage(order_col: str, lower: int, upper: int) -> Column:
        frame = doc_window.orderBy(order_col).rangeBetween(lower, upper)
        n_words = F.sum(col("stop") - col("start")).over(frame)
        is_contiguous = n_words == F.max("stop").over(frame) - F.min("start").over(
            frame
        )
        return when(
            is_contiguous & (n_words > passage_words), collect_list("line").over(frame)
        )

    passages = array(
        collect_passage("start", 0, passage_words),
        collect_passage("stop", -passage_words, 0),
    )
    return materialize(
        distinct_lines.select("identity", "n_words", passages.alias("both"))
        .select("identity", "n_words", explode(array_distinct("both")).alias("lines"))
        .filter(col("lines").isNotNull())
        .withColumn("passage", xxhash64("lines.template"))
    )


def _find_template_seeds(
    docs: DataFrame, lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return ``(line, seed)`` per distinct non-seed line; a seed is a template's minimum hash."""
    variants = materialize(_fetch_line_variants(docs, lines))
    leaf_text = array_join(collect_set("text"), "\n").alias("text")
    small_leaf_seeds = (
        variants.filter("NOT crowded")
        .groupBy("leaf")
        .agg(leaf_text)
        .select(
            blocks.apply_text_udf(tree.seeds, f"array<{_SEED_TYPE}>").alias("seeds")
        )
        .select(inline("seeds"))
    )
    return small_leaf_seeds.union(
        _find_large_leaf_seeds(variants.filter("crowded"), tree)
    )


def _find_large_leaf_seeds(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Find seeds from line ``text`` for leaves of any size; see :func:`_find_template_seeds`.

    Each line is compared with the minimum-hash line in each of its buckets. If a bucket's lines
    still span multiple templates, an exact similarity search finds the remaining edges.
    """
    keys = blocks.apply_text_udf(tree.keys, f"array<{_KEYS_TYPE}>").alias("keys")
    variants = materialize(lines.select(keys).select(inline("keys")).distinct())
    members = variants.select(
        col("node").alias("line"), explode("buckets").alias("bucket")
    )
    pivot_edges = materialize(
        _with_pivot(members, "bucket").withColumnRenamed("line", "node")
    )
    # Two lines that share k of their n items have a Jaccard similarity of k / (2n - k).
    threshold = tree.similarity / (2 - tree.similarity)
    item_sets = variants.select("node", "items")
    labelled = with_labels(variants.select("node"), pivot_edges, item_sets, threshold)
    return labelled.filter("node != label").selectExpr("node AS line", "label AS seed")


def _fetch_line_variants(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``(leaf, crowded, text)`` for distinct lines that share a leaf with another line.

    Most lines are in singleton leaves, so text is fetched only for the rest, in a second pass.
    """
    line_key = xxhash64("identity", "number")
    length = (col("stop") - col("start")).alias("length")
    distinct_lines = lines.groupBy("leaf", "line", length).agg(
        F.min(line_key).alias("place")
    )
    is_large = (count("*") > MAX_GROUPED_LINES) | (F.sum("length") > MAX_GROUPED_WORDS)
    leaves = distinct_lines.groupBy("leaf").agg(
        count("*").alias("size"), is_large.alias("crowded")
    )
    variants = lookup_join(distinct_lines, leaves.filter("size > 1"), "leaf", "inner")
    variant_keys = materialize(variants.select("place", "leaf", "crowded"))
    line_texts = docs.select(row_key().alias("identity"), "text").select(
        "identity", posexplode(split(sanitized_text(), "\n")).alias("number", "text")
    )
    candidates = sift(line_texts, line_key, variant_keys.select("place")).possible
    return (
        candidates.select(line_key.alias("place"), "text")
        .join(variant_keys, "place")
        .drop("place")
    )


def _with_pivot(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key has multiple distinct lines, adding the minimum hash as ``pivot``."""
    hash_ranges = rows.groupBy(key).agg(
        F.min("line").alias("pivot"), F.max("line").alias("last")
    )
    return lookup_join(
        rows, hash_ranges.filter("pivot != last").drop("last"), key, "inner"
    )
