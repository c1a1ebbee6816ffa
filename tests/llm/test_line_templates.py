"""Test that only recurring lines are removed, including those with variable fields."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hectagrid.llm import line_templates
from hectagrid.llm.line_templates import drop_recurring_lines, find_recurring_templates
from tests.builders import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_numbered_documents,
    make_edge_case_documents,
    collect_checking_passthrough,
    generate_text,
)

# Fictional author names for the test bylines.
AUTHORS = "ada bo cy di ada ada eve flo".split()
PASSAGE = generate_text(500, words=60, per_line=60)


def make_page(number: int) -> list[str]:
    return [
        f"Page {number} of 1{number}",
        f"Posted by {AUTHORS[number]} in the general forum",
        "",
        generate_text(number, words=30, per_line=30),
        f"{number} 2 3",
        PASSAGE if number < 7 else PASSAGE.replace(PASSAGE.split()[-1], "changed"),
    ]


def split_leaf_and_fields(line: str) -> tuple[tuple, tuple]:
    words = line.split()
    if not all(map(str.isdigit, words)):
        words = ["*" if word.isdigit() else word for word in words]
    return (len(words), *words[:2]), tuple(words[2:])


def reference_cleaned_texts(texts: list[str]) -> list[str]:
    """Remove recurring lines by comparing all pairs, as a brute-force reference."""
    distinct_lines = {
        split_leaf_and_fields(line) for text in texts for line in text.split("\n")
    }
    clusters = {line: frozenset([line]) for line in distinct_lines}
    for left, right in combinations(distinct_lines, 2):
        if left[0] == right[0]:
            n_matching = sum(a == b for a, b in zip(left[1], right[1]))
            if (2 + n_matching) / (2 + len(left[1])) >= 0.7:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))

    def get_cluster(line: str) -> frozenset:
        return clusters[split_leaf_and_fields(line)]

    texts_by_cluster = defaultdict(dict)
    for text in texts:
        for line in text.split("\n"):
            texts_by_cluster[get_cluster(line)][text] = None

    def should_keep(line: str, text: str) -> bool:
        first, *others = texts_by_cluster[get_cluster(line)]
        return len(others) < 2 or text == first

    return [
        "\n".join(line for line in text.split("\n") if should_keep(line, text))
        for text in texts
    ]


def test_matches_reference_on_random_lines(spark):
    rng = random.Random(0)

    def random_line() -> str:
        return " ".join(rng.choices("aaaaaabcde17", k=rng.choice([1, 3, 5, 8, 14])))

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 5))) for _ in range(250)
    ]
    actual = collect_by_key(
        drop_recurring_lines(make_numbered_documents(spark, texts)), "doc_id", "text"
    )
    assert actual == dict(enumerate(reference_cleaned_texts(texts)))
    assert 20 < sum(actual[n] == text for n, text in enumerate(texts)) < 200


def test_finds_all_templates_in_large_leaf(spark):
    rng = random.Random(1)
    vocabulary = [a + b for a in "bdklmnprst" for b in "aeiou"]

    def random_words() -> list[str]:
        return [
            "It",
            "was",
            *rng.choices(vocabulary, [1 / n for n in range(1, 51)], k=8),
        ]

    texts = []
    for _ in range(60):
        words, position = random_words(), rng.randrange(2, 10)
        texts += [
            " ".join([*words[:position], word, *words[position + 1 :]])
            for word in "xyz"
        ]
    texts += [" ".join(random_words()) for _ in range(800)]
    actual = collect_by_key(
        drop_recurring_lines(make_numbered_documents(spark, texts)), "doc_id", "text"
    )
    assert sum(actual[n + 1] == actual[n + 2] == "" for n in range(0, 180, 3)) == 60
    assert actual == dict(enumerate(reference_cleaned_texts(texts)))
    assert sum(map(bool, actual.values())) > 600


def test_only_large_leaves_are_clustered_with_joins(spark, monkeypatch):
    def make_chain(prefix: str) -> list[str]:
        """Build lines that form a chain, each similar only to its neighbours in the chain."""
        return [
            " ".join([prefix, "was", *"x" * n, *"y" * (8 - n)]) for n in (4, 0, 8, 2, 6)
        ]

    large_leaf_lines = [
        f"We saw {generate_text(number, words=6)}" for number in range(70)
    ]
    texts = [*make_chain("It"), *make_chain("That"), *large_leaf_lines]
    node_counts = []
    original_with_labels = line_templates.with_labels

    def spy_with_labels(nodes, *args):
        node_counts.append(nodes.count())
        return original_with_labels(nodes, *args)

    monkeypatch.setattr(line_templates, "with_labels", spy_with_labels)
    actual = collect_by_key(
        drop_recurring_lines(make_numbered_documents(spark, texts)), "doc_id", "text"
    )
    assert actual == dict(enumerate(reference_cleaned_texts(texts)))
    assert [n for n in range(10) if actual[n]] == [0, 5]
    assert node_counts == [len(large_leaf_lines)]


def test_generalises_templates_and_keeps_first_occurrence(spark):
    docs = make_numbered_documents(
        spark, ["\n".join(make_page(number)) for number in range(8)]
    )
    actual = collect_by_key(
        drop_recurring_lines(docs.repartition(5)), "doc_id", "text n_dropped_lines"
    )
    assert actual.pop(0) == ("\n".join(make_page(0)), 0)
    assert actual == {
        number: ("\n".join(make_page(number)[2:5]), 3) for number in range(1, 8)
    }
    assert collect_by_key(
        find_recurring_templates(docs), "template", "n_documents"
    ) == {
        "Page <*> of <*>": 8,
        "Posted by <*> in the general forum": 8,
        " ".join([*PASSAGE.split()[:-1], "<*>"]): 8,
    }


def test_long_lines_are_compared_word_by_word(spark):
    texts = []
    for positions in (range(10, 100, 25), range(2, 92, 3), range(2, 95, 3)):
        words = generate_text(len(positions), words=100, per_line=100).split()
        edited_words = [
            "changed" if position in positions else word
            for position, word in enumerate(words)
        ]
        texts += [" ".join(words), " ".join(edited_words)]
    cleaned_df = drop_recurring_lines(make_numbered_documents(spark, texts))
    # The pairs match on 96, 70 and 69 of their 100 words.
    assert collect_by_key(cleaned_df, "doc_id", "n_dropped_lines") == dict(
        enumerate([0, 1, 0, 1, 0, 0])
    )


def test_line_must_match_in_three_distinct_texts_to_be_dropped(spark):
    same_leaf = [f"It was {generate_text(number, words=6)}" for number in range(200)]
    below_threshold = [
        *["same text"] * 5,
        "again\nagain\nagain",
        "twice\na",
        "twice\nb",
    ]
    recurring = ["menu", "menu\nmenu", "menu \r\nrest"]
    docs = make_numbered_documents(spark, same_leaf + below_threshold + recurring)
    texts = collect_by_key(
        drop_recurring_lines(docs, keep_first=False), "doc_id", "text"
    )
    assert texts == dict(enumerate(same_leaf + below_threshold + ["", "", "rest"]))


def test_deduplicates_passage_shared_by_two_distinct_texts(spark):
    at_limit, over_limit = (
        generate_text(count, words=count, per_line=count) for count in (50, 51)
    )
    first_lines = [at_limit, at_limit, over_limit, over_limit, PASSAGE]
    texts = [
        f"{line}\n{generate_text(number)}" for number, line in enumerate(first_lines)
    ]
    cleaned_df = drop_recurring_lines(
        make_numbered_documents(spark, [*texts, texts[4]])
    )
    expected = [*texts[:3], generate_text(3), texts[4], texts[4]]
    assert collect_by_key(cleaned_df, "doc_id", "text") == dict(enumerate(expected))


def test_deduplicates_multiline_passage_shared_by_two_distinct_texts(spark):
    long, at_limit, over_limit, interrupted, reordered = (
        generate_text(seed, words, per_line=17).split("\n")
        for seed, words in enumerate([83, 50, 51, 68, 68], 600)
    )
    originals = [
        long,
        at_limit,
        over_limit,
        interrupted,
        reordered,
        ["above", PASSAGE, "below"],
    ]
    variants = [
        [*long[:2], "", *long[2:]],
        at_limit,
        over_limit,
        [*interrupted[:2], "between", *interrupted[2:]],
        reordered[::-1],
        originals[-1],
    ]
    rows = [
        (n, "\n".join([*lines, generate_text(n)]))
        for n, lines in enumerate(originals + variants)
    ]
    expected = dict(rows) | {
        6: f"\n{generate_text(6)}",
        8: generate_text(8),
        11: generate_text(11),
    }
    rows += rows[6:8]
    for exempt in (False, True):
        cleaned_df = drop_recurring_lines(
            make_documents(spark, rows), spare_near_copies=exempt
        )
        actual = cleaned_df.select("doc_id", "text").collect()
        assert Counter(actual) == Counter((n, expected[n]) for n, _ in rows)


def test_near_duplicates_of_first_text_can_be_exempted(spark):
    revisions = [
        f"{generate_text(1, words=200)}\n{PASSAGE}\n{generate_text(n, words=3)}"
        for n in range(2, 6)
    ]
    docs = make_numbered_documents(
        spark, [*revisions, f"{generate_text(6, words=200)}\n{PASSAGE}"]
    )
    for exempt, expected in ((False, [0, 11, 11, 11, 1]), (True, [0, 0, 0, 0, 1])):
        cleaned_df = drop_recurring_lines(docs, spare_near_copies=exempt)
        assert collect_by_key(cleaned_df, "doc_id", "n_dropped_lines") == dict(
            enumerate(expected)
        )


def test_exempts_only_texts_at_or_above_near_duplicate_threshold(spark):
    # Each pair shares 80 shingles, out of 100 in total when the second text has a 10-word suffix.
    suffix_lengths = [10, 11, 20, 40] * 10
    texts = []
    for n, suffix_length in enumerate(suffix_lengths):
        shared = generate_text(n, words=84, per_line=84)
        texts += [
            f"{shared}\n{generate_text(100 + n, words=10)}",
            f"{shared}\n{generate_text(200 + n, suffix_length)}",
        ]
    cleaned_df = drop_recurring_lines(
        make_numbered_documents(spark, texts), spare_near_copies=True
    )
    expected = [
        count
        for suffix_length in suffix_lengths
        for count in (0, int(suffix_length > 10))
    ]
    assert collect_by_key(cleaned_df, "doc_id", "n_dropped_lines") == dict(
        enumerate(expected)
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "n_dropped_lines")
    rows = collect_checking_passthrough(drop_recurring_lines(docs))
    assert Counter((row.text, row.n_dropped_lines) for row in rows) == Counter(
        (text, 0) for _, text, *_ in EDGE_CASE_ROWS
    )
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_null_and_duplicate_ids_keep_their_own_texts(spark):
    input_rows = [
        (None, "m\na"),
        (3, "m\nb"),
        (3, "m\nb"),
        (4, "m\nc"),
        (4, "d\nm"),
        (9, "m\nb"),
    ]
    actual = (
        drop_recurring_lines(make_documents(spark, input_rows))
        .select("doc_id", "text")
        .collect()
    )
    expected = [(None, "a"), (3, "m\nb"), (3, "m\nb"), (4, "c"), (4, "d"), (9, "m\nb")]
    assert Counter(actual) == Counter(expected)
