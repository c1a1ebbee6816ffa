"""A DFA that accepts exactly the token sequences produced by byte-pair encoding (BPE).

The construction follows Berglund, Martens and van der Merwe (2024). It starts with a single state
that accepts any symbol sequence. Each merge of u and v then updates the DFA: wherever a transition
on u is followed by one on v, a new transition on uv covers both steps, and the transitions on u are
redirected to a copy of their target state with no transition on v.

All transitions with the same label share a target, so a state is identified by its disallowed
labels. Labels are numbered so that each merge removes one contiguous range: v and the tokens that
later extend it to the right. Each row of the transition table is then a short sorted list of range
bounds, and a label is disallowed if an odd number of bounds are less than or equal to it.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

NO_TOKEN = -1
_CODE_POINT_BITS = 21


class Merge(NamedTuple):
    """A BPE merge rule: the ids of a token pair and of the token that replaces it."""

    left: int
    right: int
    merged: int


class TokenAutomaton:
    """BPE tokenizer compiled from the base vocabulary (id to string) and merges in rank order."""

    def __init__(self, symbols: Mapping[int, str], merges: Sequence[Merge]) -> None:
        vocab_size = 1 + max([*symbols, *(merge.merged for merge in merges)])
        vocab = dict(symbols)
        for left, right, merged in merges:
            if merged in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    "each merge must make a new token from two earlier ones"
                )
            vocab[merged] = vocab[left] + vocab[right]

        self.label, removed_widths = _assign_labels(symbols, merges, vocab_size)
        # The extra last entry, indexed by NO_TOKEN, always holds the start state.
        self.target = [array("I")] * (vocab_size + 1)
        reachable = set(symbols)
        for (left, right, merged), width in zip(merges, removed_widths):
            left_state = self.target[left]
            label = self.label[right]
            if (
                left in reachable
                and right in reachable
                and not bisect_right(left_state, label) & 1
            ):
                reachable.add(merged)
                self.target[merged] = self.target[right]
                self.target[left] = _remove_label_range(
                    left_state, label, label + width
                )

        self.length = [len(vocab.get(token, "")) for token in range(vocab_size)]
        prefix_table = _build_prefix_table({vocab[token]: token for token in reachable})
        self.next_shorter = [
            prefix_table.get(vocab.get(token, "")[:-1], NO_TOKEN)
            for token in range(vocab_size)
        ]
        # Trie of token strings, where edge n leads to node n and the root is -1.
        node = {prefix: index for index, prefix in enumerate(prefix_table)}
        self.edges = pd.Index(
            [node.get(p[:-1], -1) << _CODE_POINT_BITS | ord(p[-1]) for p in node]
        )
        self.longest_at_node = np.array(list(prefix_table.values()))

    def encode(self, symbols: str) -> list[int]:
        """Encode a string of symbols as token ids.

        Tries the longest match first and backtracks on failure. Each prefix has only one valid
        tokenization, so no position is reached twice and the running time is linear.
        """
        target = self.target
        label = self.label
        length = self.length
        shorter = self.next_shorter
        longest = self._longest_tokens(symbols)
        end = len(symbols)
        path = [NO_TOKEN]
        position = 0
        state = target[NO_TOKEN]
        token = longest[0]
        while position < end:
            if token == NO_TOKEN:
                if (last := path.pop()) == NO_TOKEN:
                    raise ValueError("the vocabulary cannot spell the text")
                position -= length[last]
                state, token = target[path[-1]], shorter[last]
            elif bisect_right(state, label[token]) & 1:
                token = shorter[token]
            else:
                path.append(token)
                position += length[token]
                state, token = target[token], longest[position]
        return path[1:]

    def _longest_tokens(self, symbols: str) -> memoryview:
        """Find the longest token starting at each position with a vectorized trie traversal."""
        codes = np.frombuffer(symbols.encode("utf-32-le"), "<i4")
        longest = np.full(len(codes) + 1, NO_TOKEN)
        start = np.arange(len(codes))
        node = np.full(len(codes), -1)
        depth = 0
        while len(start):
            node = self.edges.get_indexer(
                node << _CODE_POINT_BITS | codes[start + depth]
            )
            start = start[node >= 0]
            node = node[node >= 0]
            depth = depth + 1
            longest[start] = self.longest_at_node[node]
            n_in_bounds = np.searchsorted(start, len(codes) - depth)
            start = start[:n_in_bounds]
            node = node[:n_in_bounds]
        return longest.data


def _assign_labels(
    symbols: Mapping[int, str], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's label and the width of the label range that each merge removes.

    A range starts at the label of the merge's right token. In label order, each token is followed
    by the tokens that extend it to the right, latest merge first.
    """
    subtree_size = [1] * vocab_size
    offsets = []
    widths = []
    for left, right, merged in reversed(merges):
        offsets.append(subtree_size[left])
        subtree_size[left] += subtree_size[merged]
        widths.append(subtree_size[right])
    label, next_label = [0] * vocab_size, 0
    for symbol in symbols:
        label[symbol], next_label = next_label, next_label + subtree_size[symbol]
    for merge, offset in zip(merges, reversed(offsets)):
        label[merge.merged] = label[merge.left] + offset
    return label, widths[::-1]


def _remove_label_range(state: array, low: int, high: int) -> array:
    """Return a copy of ``state`` that also disallows the labels in ``[low, high)``."""
    start = bisect_left(state, low)
    stop = bisect_right(state, high)
    bounds = [bound for bound, index in ((low, start), (high, stop)) if index % 2 == 0]
    return state[:start] + array("I", bounds) + state[stop:]


def _build_prefix_table(token_ids: Mapping[str, int]) -> dict[str, int]:
    """Map every token prefix to the id of the longest token that the prefix starts with."""
    table = {}
    for token in token_ids:
        longest = NO_TOKEN
        for end in range(1, len(token) + 1):
            longest = table[token[:end]] = token_ids.get(token[:end], longest)
    return table
