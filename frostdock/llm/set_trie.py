"""Similarity join that indexes one block of ordered sets in a trie and probes it with another."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import cached_property

import numpy as np

from frostdock.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)

# Longer edges are split so that pruning bounds are checked regularly during traversal.
_MAX_EDGE_TOKENS = 128
# Probes are batched to limit the token membership matrix to this many cells.
_MAX_TABLE_CELLS = 1 << 25


@dataclass(frozen=True)
class OrderedSets:
    """Sets of weighted tokens whose ids follow a single global ordering.

    Attributes:
        tokens: Flattened token ids. Set ``s`` is ``tokens[offsets[s] : offsets[s + 1]]``, ascending.
        weights: Number of elements each token represents.
        sizes: Number of elements in each set, including those omitted because they are unique to it.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.offsets[number] : self.offsets[number + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def weight_after(self, set_ids: np.ndarray, token: int) -> np.ndarray:
        """Return the total weight of the tokens after ``token`` in each of the given sets."""
        suffix_starts = np.searchsorted(
            self._keys, set_ids * len(self.weights) + token, "right"
        )
        return (
            self._running_weight[self.offsets[set_ids + 1]]
            - self._running_weight[suffix_starts]
        )

    @cached_property
    def _keys(self) -> np.ndarray:
        return segment_ids(self.lengths) * len(self.weights) + self.tokens

    @cached_property
    def _running_weight(self) -> np.ndarray:
        return lengths_to_offsets(self.weights[self.tokens])


@dataclass
class _TrieNode:
    """Trie node for the sets that share their first ``depth + 1`` tokens.

    ``below`` lists their ids, with the sets in lexicographic order. Subtrees are built lazily when
    first probed.
    """

    sets: OrderedSets = field(repr=False)
    below: np.ndarray
    depth: int

    @cached_property
    def edge(self) -> np.ndarray:
        """The common token prefix of all sets in this subtree, starting at ``depth``."""
        first, last = (self.sets[self.below[end]][self.depth :] for end in (0, -1))
        length = min(len(first), len(last), _MAX_EDGE_TOKENS)
        mismatches = np.flatnonzero(first[:length] != last[:length])
        return first[: mismatches[0] if len(mismatches) else length]

    @cached_property
    def ending(self) -> np.ndarray:
        return self.below[self.sets.lengths[self.below] == self.depth + len(self.edge)]

    @cached_property
    def children(self) -> list[_TrieNode]:
        return _build_child_nodes(
            self.sets, self.below[len(self.ending) :], self.depth + len(self.edge)
        )


def find_similar_pairs(
    sets: OrderedSets,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    owned_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (indexed set, probe) pairs with a Jaccard similarity of at least ``threshold``.

    The probe must have the higher id. A pair is reported only if its first common token is set in
    ``owned_mask``, which deduplicates pairs that are compared in more than one partition.
    """
    sorted_ids = sorted(
        indexed_ids, key=lambda number: sets[number].astype(">u4").tobytes()
    )
    roots = _build_child_nodes(sets, np.array(sorted_ids, np.int64), 0)
    batch_size = max(1, _MAX_TABLE_CELLS // len(sets.weights))
    matches = [
        pair
        for start in range(0, len(probe_ids), batch_size)
        for pair in _probe_trie(
            sets, roots, probe_ids[start : start + batch_size], owned_mask, threshold
        )
    ]
    left = np.repeat(
        [set_id for set_id, _ in matches], [len(match_ids) for _, match_ids in matches]
    )
    right = np.concatenate([probe_ids[:0], *(match_ids for _, match_ids in matches)])
    return left.astype(np.int64), right


def _build_child_nodes(
    sets: OrderedSets, set_ids: np.ndarray, depth: int
) -> list[_TrieNode]:
    starts = run_starts(sets.tokens[sets.offsets[set_ids] + depth])
    return [
        _TrieNode(sets, subtree_ids, depth)
        for subtree_ids in np.split(set_ids, starts)[1:]
    ]


def _probe_trie(
    sets: OrderedSets,
    roots: list[_TrieNode],
    probe_ids: np.ndarray,
    owned_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse the trie with a batch of probes, reusing each edge's overlap across its subtree."""
    membership = np.zeros((len(sets.weights), len(probe_ids)), bool)
    lengths = sets.lengths[probe_ids]
    membership[
        sets.tokens[concat_ranges(sets.offsets[probe_ids], lengths)],
        segment_ids(lengths),
    ] = True
    probe_sizes = sets.sizes[probe_ids]
    numerator = threshold.numerator
    denominator = threshold.denominator

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return denominator * overlap >= numerator * (size_sum - overlap)

    probe_indices = np.arange(len(probe_ids))
    stack = [
        (root, probe_indices, np.zeros(len(probe_ids), np.int64)) for root in roots
    ]
    while stack:
        node, active, prefix_overlap = stack.pop()
        first_eligible = np.searchsorted(probe_ids[active], node.below.min(), "right")
        active, prefix_overlap = (
            active[first_eligible:],
            prefix_overlap[first_eligible:],
        )
        if not len(active):
            continue
        edge_hits = membership[node.edge].take(active, axis=1)
        overlap = prefix_overlap + (
            sets.weights[node.edge].astype(float) @ edge_hits
        ).astype(np.int64)
        is_owned = np.ones(len(active), bool)
        newly_matched = np.flatnonzero((prefix_overlap == 0) & (overlap > 0))
        is_owned[newly_matched] = owned_mask[
            node.edge[edge_hits[:, newly_matched].argmax(axis=0)]
        ]

        max_suffix_weight = sets.weight_after(node.below, node.edge[-1]).max()
        suffix_bound = np.minimum(
            sets.weight_after(probe_ids[active], node.edge[-1]), max_suffix_weight
        )
        can_match = meets_threshold(
            overlap + suffix_bound, probe_sizes[active] + sets.sizes[node.below].min()
        )
        active, overlap = active[is_owned & can_match], overlap[is_owned & can_match]
        if len(active):
            for set_id in node.ending:
                is_similar = meets_threshold(
                    overlap, probe_sizes[active] + sets.sizes[set_id]
                )
                match_ids = probe_ids[active[is_similar]]
                yield set_id, match_ids[match_ids > set_id]
            stack.extend((child, active, overlap) for child in node.children)
