"""Cluster near-duplicate texts by the weighted Jaccard similarity of their word shingles.

1. Compute a BagMinHash signature per text and hash its bands into LSH buckets. Exact duplicates
   collapse into one node.
2. Compare each bucket's members with a pivot, the member with the most bucket collisions, by exact
   multiset overlap. This takes one comparison per member, regardless of bucket size.
3. If a bucket's non-pivot members still span multiple clusters, they may match each other. Use
   exact bounds to generate candidate pairs among them, and compare those too.

Buckets are therefore never capped or expanded into all pairs. Texts are prefiltered before joins,
so most texts without a bucket collision are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from hectagrid.execution import materialize
from hectagrid.llm import blocks
from hectagrid.llm.bagminhash import Bags, compute_signatures
from hectagrid.llm.components import find_component_roots, with_root
from hectagrid.llm.frames import id_sort_key, row_key
from hectagrid.llm.overlap import generate_candidate_pairs, filter_similar_pairs
from hectagrid.llm.sieve import sift
from hectagrid.operators.joins import lookup_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, threshold and LSH banding settings for near-duplicate detection.

    Texts with similarity s share no bucket with probability (1 - s^band_size)^bands. With the
    defaults, this false negative rate is 3 in a million at the threshold and below one in 10^12
    for s >= 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5

    def bags(self, texts: pa.Array) -> Bags:
        """Count each text's shingles. A text shorter than ``shingle_words`` is a single shingle."""
        words = blocks.Words(blocks.Block(pc.utf8_lower(texts)))
        hashes = words.hashes()
        lengths = np.diff(words.bounds)
        is_short = lengths < self.shingle_words
        text_idx, position = blocks.expand_run_lengths(lengths)
        is_full_window = position + self.shingle_words <= lengths[text_idx]
        bag_ids = np.concatenate([text_idx[is_full_window], np.flatnonzero(is_short)])
        shingles = np.concatenate(
            [
                blocks.window_hashes(hashes, self.shingle_words)[is_full_window],
                blocks.sequence_hashes(
                    hashes[is_short[text_idx]],
                    blocks.lengths_to_offsets(lengths[is_short]),
                ),
            ]
        )
        codes, uniques = pd.factorize(blocks.salt_hashes(shingles, bag_ids))
        unique_idx = np.empty(len(uniques), np.intp)
        unique_idx[codes] = np.arange(len(codes))
        return Bags(
            len(texts), bag_ids[unique_idx], shingles[unique_idx], np.bincount(codes)
        )

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket keys, one hash per signature band."""
        size = self.bands * self.band_size
        components = blocks.salt_hashes(
            compute_signatures(self.bags(texts), size), np.arange(size)
        )
        hashes = components.reshape(-1, self.band_size).sum(axis=1)
        return blocks.make_list_array(
            np.arange(len(texts) + 1) * self.bands, hashes.view(np.int64)
        )

    def occurrences(self, texts: pa.Array) -> pa.Array:
        """Encode each text's shingle multiset as a set with one item per shingle occurrence."""
        bags = self.bags(texts)
        order = np.argsort(bags.bag, kind="stable")
        shingle_idx, occurrence_idx = blocks.expand_run_lengths(bags.weight[order])
        items = blocks.salt_hashes(
            bags.element[order][shingle_idx], occurrence_idx
        ).view(np.int64)
        return blocks.make_list_array(
            blocks.lengths_to_offsets(np.bincount(bags.bag[order][shingle_idx])), items
        )


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the cluster assignment ``(doc_id, class_id, class_size, kept)`` for each row.

    A cluster is a connected component of near duplicates; the similarity threshold is inclusive.
    Case and whitespace differences are ignored, and null, empty and blank texts form one cluster.
    ``class_id`` is the cluster's smallest id, or null if all its ids are null. ``kept`` is true for
    exactly one row per cluster, which has that id. Other columns are dropped.
    """
    return _assign_clusters(docs, similarity).select(
        "identity.doc_id",
        col("leader.identity.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("leader.row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row with the smallest id per :func:`find_duplicate_clusters` cluster."""
    keep_flags = materialize(
        _assign_clusters(docs, similarity).selectExpr(
            "identity", "row = leader.row kept"
        )
    )
    representatives, duplicates = (
        keep_flags.where(condition).select("identity")
        for condition in ("kept", "NOT kept")
    )
    possible_duplicates, non_duplicates = sift(docs, row_key(), duplicates)
    return non_duplicates.union(
        _fetch_documents(possible_duplicates, representatives).select("document.*")
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``identity``, ``row`` id, cluster size and representative (``leader``)."""
    # Document ids may not be unique, so generate row ids and materialize to keep them stable.
    hashed_docs = materialize(
        docs.select(
            row_key().alias("identity"),
            monotonically_increasing_id().alias("row"),
            blocks.apply_text_udf(similarity.buckets, "array<long>").alias("buckets"),
        )
    ).withColumn(
        "content", struct("identity.text_hash", xxhash64("buckets").alias("check"))
    )
    first_row = F.min(id_sort_key(col("identity")).withField("row", col("row")))
    nodes = materialize(
        hashed_docs.groupBy("content")
        .agg(first_row.alias("first"), count("*").alias("copies"))
        .withColumn("node", col("first.row"))
    )
    pivot_edges = _assign_bucket_pivots(
        hashed_docs.selectExpr("row AS node", "buckets").join(
            nodes.select("node"), "node"
        )
    )

    candidates = nodes.select("first.identity", "node").join(
        pivot_edges.select("node").distinct(), "node"
    )
    items = blocks.apply_text_udf(similarity.occurrences, "array<long>").alias("items")
    shingle_sets = materialize(
        _fetch_documents(docs, candidates)
        .select("node", "document.text")
        .select("node", items)
    )
    labelled = materialize(
        with_labels(nodes, pivot_edges, shingle_sets, similarity.threshold)
    )
    clusters = labelled.groupBy("label").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    return hashed_docs.join(lookup_join(labelled, clusters, "label"), "content")


def _assign_bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, pivot)`` for each member of a bucket with multiple members."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().where("count > 1")
    collisions = materialize(lookup_join(members, bucket_sizes, "bucket", "inner"))
    collision_counts = collisions.groupBy("node").agg(F.sum("count").alias("company"))
    pivot = F.max(struct("company", "node"))["node"].alias("pivot")
    pivots = collisions.join(collision_counts, "node").groupBy("bucket").agg(pivot)
    return materialize(lookup_join(collisions.drop("count"), pivots, "bucket"))


def with_labels(
    nodes: DataFrame, stars: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Add a ``label`` column identifying each node's cluster.

    ``stars`` holds ``(bucket, node, pivot)`` candidate edges, and ``sets`` holds ``(node, items)``.
    """
    non_pivots = stars.where("node != pivot")
    pivot_pairs = non_pivots.selectExpr(
        "greatest(node, pivot) AS a", "least(node, pivot) AS b"
    )
    roots = find_component_roots(
        filter_similar_pairs(pivot_pairs.distinct(), sets, threshold)
    )

    non_pivots = with_root(non_pivots, "node", roots, "label")
    bucket_flags = non_pivots.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    unresolved = lookup_join(
        non_pivots, bucket_flags.where("mixed"), "bucket", "left_semi"
    )
    unresolved_sets = materialize(
        sets.join(unresolved.select("node", "label").distinct(), "node")
    )
    cross_edges = filter_similar_pairs(
        generate_candidate_pairs(unresolved_sets, threshold), unresolved_sets, threshold
    )
    merged_roots = find_component_roots(
        with_root(with_root(cross_edges, "a", roots, "a"), "b", roots, "b")
    )
    return with_root(
        with_root(nodes, "node", roots, "label"), "label", merged_roots, "label"
    )


def _fetch_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Join each ``identity`` in ``doc_keys`` to one matching row, as the ``document`` struct."""
    candidates = sift(docs, row_key(), doc_keys.select("identity")).possible
    rows = candidates.select(row_key().alias("identity"), struct("*").alias("document"))
    tie_breaker = col("document").dropFields("text").cast("string")
    # Spark applies a window group limit before the shuffle when only the first row is kept.
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(tie_breaker)
    )
    return (
        rows.withColumn("place", row_number)
        .where("place = 1")
        .join(doc_keys, "identity")
    )
