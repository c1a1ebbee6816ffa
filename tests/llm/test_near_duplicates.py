"""Test signatures against weighted Jaccard similarity and clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hectagrid.execution import create_local_df
from hectagrid.llm.bagminhash import Bags, compute_signatures
from hectagrid.llm.blocks import mix64
from hectagrid.llm.components import find_component_roots
from hectagrid.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from hectagrid.llm.overlap import generate_candidate_pairs
from tests.builders import collect_by_key
from tests.llm.corpus import (
    make_numbered_documents,
    make_edge_case_documents,
    collect_checking_passthrough,
    generate_text,
    split_words,
)

SETS_SCHEMA = "node bigint, label bigint, items array<bigint>"


def signed(signature_size: int, *bags: Counter) -> np.ndarray:
    rows = np.array(
        [(n, *entry) for n, bag in enumerate(bags) for entry in bag.items()]
    )
    return compute_signatures(
        Bags(len(bags), rows[:, 0], mix64(rows[:, 1]), rows[:, 2]), signature_size
    )


def jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    tokenized = [split_words(text.lower()) for text in texts]
    bags = [
        Counter(tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1)))
        for w in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if jaccard(bags[a], bags[b]) >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return dict(enumerate(cluster_ids))


@pytest.mark.parametrize(
    "a, b",
    [
        ({1: 1}, {1: 2}),
        ({1: 3, 2: 30}, {1: 7, 2: 20}),
        ({1: 100_000, 2: 1}, {1: 80_000, 3: 5}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1_000), 1)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    signature_a, signature_b = signed(8_192, Counter(a), Counter(b))
    assert (signature_a == signature_b).mean() == pytest.approx(
        jaccard(Counter(a), Counter(b)), abs=0.02
    )
    assert (signed(8_192, Counter(b))[0] == signature_b).all()


def test_clusters_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for seed in range(6):
        variants = [generate_text(seed, 150).split()]
        for _ in range(20):
            words = list(rng.choice(variants))
            for position in rng.sample(range(len(words)), rng.randint(0, 5)):
                words[position] = f"edit{rng.randrange(3)}"
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text(50, 100)} {generate_text(100 + n, n)}" for n in range(8, 45)
    ]
    boundary_words = generate_text(60, 14).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:12]).upper(),
        "a b c d e " * 10,
        "a b c d e " * 30,
    ]
    rng.shuffle(texts)

    expected = brute_force_clusters(texts)
    cluster_sizes = Counter(expected.values())
    assert 30 < len(cluster_sizes) < len(texts) - 30
    actual = collect_by_key(
        find_duplicate_clusters(make_numbered_documents(spark, texts)),
        "doc_id",
        "class_id class_size kept",
    )
    assert actual == {
        n: (label, cluster_sizes[label], n == label) for n, label in expected.items()
    }


def test_candidates_include_all_similar_pairs_with_different_labels(spark):
    rng = random.Random(2)
    sets = [(n, n // 3, rng.sample(range(14), rng.randint(1, 12))) for n in range(150)]
    similar_pairs = {
        (a, b)
        for (b, b_label, b_items), (a, a_label, a_items) in combinations(sets, 2)
        if a_label != b_label and jaccard(Counter(a_items), Counter(b_items)) >= 0.8
    }
    candidate_pairs = set(
        generate_candidate_pairs(
            create_local_df(spark, sets, SETS_SCHEMA), 0.8
        ).collect()
    )
    assert len(similar_pairs) > 50 and similar_pairs <= candidate_pairs


def test_shared_passage_and_large_cluster_yield_no_candidates(spark):
    def unique_items(node: int, count: int) -> range:
        return range(1_000 * node, 1_000 * node + count)

    shared_passage_rows = [
        (n, n, [*range(100), *unique_items(n, 13)]) for n in range(1, 300)
    ]
    same_cluster_rows = [
        (n, 300, [*range(100, 200), *unique_items(n, 2)]) for n in range(300, 600)
    ]
    assert (
        generate_candidate_pairs(
            create_local_df(
                spark, shared_passage_rows + same_cluster_rows, SETS_SCHEMA
            ),
            0.8,
        ).count()
        == 0
    )


def test_sets_just_below_threshold_yield_few_candidates(spark):
    rng = random.Random(4)
    shared_items = [rng.getrandbits(63) for _ in range(200)]
    sets = [
        (n, n, [*rng.sample(shared_items, 185), *range(20 * n, 20 * n + 15)])
        for n in range(400)
    ]
    assert (
        generate_candidate_pairs(create_local_df(spark, sets, SETS_SCHEMA), 0.8).count()
        < 400
    )


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    roots_df = find_component_roots(create_local_df(spark, edges, "a bigint, b bigint"))
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 700), 999], 500
    )
    assert collect_by_key(roots_df, "node", "root") == expected


def test_assigns_each_edge_case_row_to_one_cluster(spark):
    rows = find_duplicate_clusters(
        make_edge_case_documents(spark, "class_id", "kept")
    ).collect()
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (4, 5, 7, 7, None, -(2**63))]
    blanks = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
    duplicates = [(6, 6, 3, True), (6, 6, 3, False), (2**63 - 1, 6, 3, False)]
    assert Counter(rows) == Counter(singletons + blanks + duplicates)


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    docs = make_edge_case_documents(spark, "class_id", "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    id_counts = Counter(
        row.doc_id for row in collect_checking_passthrough(deduplicated_df)
    )
    assert id_counts == Counter([1, 4, 5, 6, 7, 7, None, -(2**63)])
    assert drop_near_duplicates(docs.limit(0)).count() == 0
