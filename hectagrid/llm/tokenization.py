"""Encode documents into BPE token ids using a tokenization automaton, and decode them.

The ``tokenizers`` package is only used for normalisation and pre-tokenization, so that its Unicode
tables apply. All merging is done by :class:`TokenAutomaton`.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hectagrid.llm import blocks
from hectagrid.llm.bpe_automaton import Merge, TokenAutomaton
from hectagrid.llm.frames import with_struct_fields

# Approximate memory limit for each task's cache of text chunks and their token ids.
CACHE_BYTES = 24 << 20
# End-of-word marker. Safe because byte-level words contain only printable characters.
_WORD_END = "\0"


class Tokenizer:
    """A byte-level BPE tokenizer that uses end-of-word suffixes and drops whitespace.

    The JSON definition is read once on the driver. The lookup tables, whose size depends only on
    the vocabulary, are serialized with the tasks. Other tokenizer types are rejected.
    """

    def __init__(self, path: str | Path) -> None:
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        no_merges = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        pipeline = tokenizers.Tokenizer.from_str(json.dumps(definition | no_merges))
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        self._check(definition)

        model = definition["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        symbols = {vocab[symbol]: symbol for symbol in alphabet}
        symbols |= {vocab[symbol + suffix]: symbol + _WORD_END for symbol in alphabet}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            Merge(vocab[left], vocab[right], vocab[left + right])
            for left, right in pairs
        ]
        self._automaton = TokenAutomaton(symbols, merges)
        self._lengths = np.array(self._automaton.length)

        special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._special = sorted(special, key=len, reverse=True)
        id_to_token = {token_id: token for token, token_id in (vocab | special).items()}
        self.labels = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        # Cache of text chunks and their ids. Special tokens come first and are never evicted.
        self._chunks = pa.array(self._special, pa.string())
        self._ids = pa.array(
            [[special[token]] for token in self._special], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return token ids per text, encoding each distinct whitespace-delimited chunk once."""
        if self._special:
            special_pattern = "|".join(map(re.escape, self._special))
            texts = pc.replace_substring_regex(texts, special_pattern, r" \0 ")
        chunks = pc.ascii_split_whitespace(texts)
        cache_full = self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES
        num_cached = len(self._special if cache_full else self._chunks)
        encoded = pa.concat_arrays(
            [self._chunks[:num_cached], chunks.flatten()]
        ).dictionary_encode()
        new_ids = self._encode_chunks(
            encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        self._chunks, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids[:num_cached], new_ids]
        )
        ids_per_chunk = self._ids.take(encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_per_chunk.offsets.take(chunks.offsets), ids_per_chunk.values
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Encode all chunks in one automaton pass, since merges never cross word boundaries."""
        words, word_offsets = self._words(chunks)
        ids = np.array(self._automaton.encode(_WORD_END.join([*words, ""])), np.int32)
        symbol_offsets = (
            blocks.lengths_to_offsets(list(map(len, words)))[word_offsets]
            + word_offsets
        )
        token_offsets = np.searchsorted(
            blocks.lengths_to_offsets(self._lengths[ids]), symbol_offsets
        )
        return blocks.make_list_array(token_offsets, ids)

    def _words(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """Return the chunks' byte-level words and each chunk's offsets into that word list."""
        normalized = (
            list(map(self._normalizer.normalize_str, chunks))
            if self._normalizer
            else chunks
        )
        pre_tokens = self._splitter.pre_tokenize_str(" ".join(normalized))
        chunk_starts = blocks.lengths_to_offsets(
            [len(chunk) + 1 for chunk in normalized]
        )
        offsets = np.searchsorted([start for _, (start, _) in pre_tokens], chunk_starts)
        return [word for word, _ in pre_tokens], offsets

    def _check(self, definition: dict) -> None:
        model = definition["model"]
        model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        token_options = ("single_word", "normalized")
        if (
            model["type"] != "BPE"
            or not model.get("end_of_word_suffix")
            or any(model.get(option) for option in model_options)
            or any(
                token[name]
                for token in definition["added_tokens"]
                for name in token_options
            )
            or any(
                re.search(r"\s", token["content"])
                for token in definition["added_tokens"]
            )
            or self._splitter is None
            or [len(word) for word in self._words(["a \n ß"])[0]] != [1, 2]
        ):
            raise ValueError(
                "not a plain byte-level BPE with word ends that drops white space"
            )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` for the full text. Null or blank text yields an empty list.

    Special tokens are not inserted, but any that appear literally in the text map to their ids.
    """
    return docs.withColumn(
        "token_ids", blocks.apply_text_udf(tokenizer.encode, "array<int>")
    )


def decode(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``: the space-separated tokens for ``token_ids``, with end-of-word suffixes.

    Null and out-of-vocabulary ids are skipped, and a null list is treated as empty.
    """
    labels = tokenizer.labels

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for token_ids in blocks.split_into_blocks(batch, 4 * _lengths(batch)):
                yield _emit_labels(token_ids, labels)

    return rows.withColumn("decoded", arrow_udf(decode_batches, "string")("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using half as many Python workers."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        return blocks.make_struct_array(
            token_ids=token_ids, decoded=_emit_labels(token_ids, tokenizer.labels)
        )

    schema = "token_ids array<int>, decoded string"
    return with_struct_fields(docs, blocks.apply_text_udf(encode_and_decode, schema))


def _lengths(token_ids: pa.Array) -> np.ndarray:
    return token_ids.value_lengths().fill_null(0).to_numpy()


def _emit_labels(token_ids: pa.Array, labels: pa.Array) -> pa.Array:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = labels.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(labels)))
    )
    valid_offsets = blocks.lengths_to_offsets(
        tokens.is_valid().to_numpy(zero_copy_only=False)
    )
    row_offsets = valid_offsets[blocks.lengths_to_offsets(_lengths(token_ids))]
    return pc.binary_join(blocks.make_list_array(row_offsets, tokens.drop_null()), " ")
