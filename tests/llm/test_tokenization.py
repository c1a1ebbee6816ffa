"""Test the BPE automaton against sequential merges and encoding against the tokenizers package."""

import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from hectagrid.execution import create_local_df
from hectagrid.llm import queries, tokenization
from hectagrid.llm.bpe_automaton import Merge, TokenAutomaton
from hectagrid.llm.tokenization import Tokenizer, decode, encode, round_trip
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    collect_checking_passthrough,
    get_executed_plan,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "'s",
    "'LL",
    "</w>",
    "ΑΣ",
    "́",
    " ",
    "aaaaa",
    "!",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def package():
    path = f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    return tokenizers.Tokenizer.from_file(path)


def apply_merges_sequentially(tokens: list[int], merges: list[Merge]) -> list[int]:
    for left, right, merged in merges:
        position = 0
        while position < len(tokens):
            if tokens[position : position + 2] == [left, right]:
                tokens[position : position + 2] = [merged]
            position += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges_on_all_short_words(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = (min(rng.choices(range(len(vocab)), k=2)) for _ in "lr")
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton({0: "a", 1: "b"}, merges)
    for symbols in (
        word for length in range(10) for word in product((0, 1), repeat=length)
    ):
        word = "".join(vocab[symbol] for symbol in symbols)
        assert automaton.encode(word) == apply_merges_sequentially(
            list(symbols), merges
        )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=8)).map("".join)
)
def test_token_ids_match_reference_tokenizer(tokenizer, package, text):
    expected = package.encode(text, add_special_tokens=False).ids
    assert tokenizer.encode(pa.array([text])).to_pylist() == [expected]


def test_sample_corpus_encoding_matches_reference_with_small_cache(
    spark, data_dir, tokenizer, package, monkeypatch
):
    monkeypatch.setattr(tokenization, "CACHE_BYTES", 1_000_000)
    texts = queries.read_documents(spark, data_dir).toArrow()["text"].combine_chunks()
    expected = package.encode_batch(texts.to_pylist(), add_special_tokens=False)
    batches = [
        tokenizer.encode(texts[start : start + 50])
        for start in range(0, len(texts), 50)
    ]
    assert pa.concat_arrays(batches).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer, package):
    docs = make_edge_case_documents(spark, "token_ids", "DECODED")
    decoded_df = decode(encode(docs, tokenizer), tokenizer)
    rows = collect_checking_passthrough(decoded_df)
    assert len(rows) == len(EDGE_CASE_ROWS) and "Exchange" not in get_executed_plan(
        decoded_df
    )
    for row in rows:
        assert (
            row.token_ids
            == package.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == package.decode(row.token_ids, skip_special_tokens=False)
    columns = ["token_ids", "decoded"]
    assert (
        round_trip(docs, tokenizer).select(columns).collect()
        == decoded_df.select(columns).collect()
    )
    assert decode(encode(docs.limit(0), tokenizer), tokenizer).count() == 0


def test_decode_skips_invalid_token_ids(spark, tokenizer):
    df = create_local_df(
        spark, [(None,), ([320, None, -1, 10**6, 49407],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode(df, tokenizer).collect()] == [
        "",
        "a</w> <|endoftext|>",
    ]


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    with pytest.raises(ValueError, match="word ends"):
        Tokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton({0: "a"}, [Merge(1, 0, 2), Merge(0, 0, 1)])
