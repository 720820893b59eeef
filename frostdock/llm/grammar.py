"""Re-Pair compression of a sequence of token ids, with random access.

See Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000). The original algorithm
replaces one pair at a time. This implementation replaces all frequent pairs in each pass, preferring
the more frequent pair when two overlap. It stops when no pair is frequent enough to offset the
storage cost of a rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from frostdock.llm.arrays import mix64, lengths_to_offsets, run_starts
from frostdock.llm.tokens import TOKEN_ID

_MAGIC = b"RPG1"
_HEADER = np.dtype(
    [
        ("magic", "S4"),
        ("first_rule", "<u4"),
        ("rules", "<u4"),
        ("symbols", "<u4"),
        ("width", "<u4"),
    ]
)

# A rule costs 12 bytes, and each use saves one symbol of 2 or 3 bytes.
_MIN_PAIR_COUNT = 6
# Bucket similar counts and break ties by hash. With strict ordering by count, a span of steadily
# decreasing counts would need one pass per token id.
_RANKS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence. Symbols below ``first_rule`` are token ids; the rest are nonterminals.

    Nonterminal ``first_rule + r`` expands to the two symbols ``rules[r]``, and its full expansion
    has ``lengths[r]`` token ids.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @staticmethod
    def compress(token_ids: np.ndarray) -> Grammar:
        sequence = token_ids.astype(TOKEN_ID)
        first_rule = int(sequence.max(initial=0)) + 1
        rules = np.empty((0, 2), TOKEN_ID)
        lengths = np.ones(first_rule, TOKEN_ID)
        rewriter = _PairRewriter(sequence)
        while len(pairs := rewriter.replace_frequent_pairs(len(lengths))):
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate(
                [lengths, lengths[pairs].sum(axis=1, dtype=TOKEN_ID)]
            )
        return Grammar(first_rule, rules, lengths[first_rule:], rewriter.sequence())

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only symbols that overlap the range."""
        if not 0 <= start <= stop <= self._positions[-1]:
            raise IndexError(
                f"{start} to {stop} is not within {self._positions[-1]} ids"
            )
        first = np.searchsorted(self._positions, start, "right") - 1
        last = np.searchsorted(self._positions, stop)
        symbols = self.sequence[first:last]
        positions = self._positions[first:last] - start
        token_ids = np.empty(stop - start, TOKEN_ID)
        while len(symbols):
            in_range = (positions < len(token_ids)) & (
                positions + self._symbol_lengths[symbols] > 0
            )
            is_terminal = symbols < self.first_rule
            resolved = np.flatnonzero(in_range & is_terminal)
            pending = np.flatnonzero(in_range & ~is_terminal)
            token_ids[positions[resolved]] = symbols[resolved]
            left, right = self.rules.take(symbols[pending] - self.first_rule, axis=0).T
            symbols = np.concatenate([left, right])
            positions = positions[pending]
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths[left]]
            )
        return token_ids

    def to_bytes(self) -> bytes:
        """Serialize as a header, 32-bit rules and lengths, then symbols at the minimum byte width.

        All integers are little-endian and unsigned.
        """
        width = -(-(self.first_rule + len(self.rules)).bit_length() // 8)
        header = (_MAGIC, self.first_rule, len(self.rules), len(self.sequence), width)
        packed_symbols = self.sequence.view(np.uint8).reshape(-1, TOKEN_ID.itemsize)[
            :, :width
        ]
        parts = np.array(header, _HEADER), self.rules, self.lengths, packed_symbols
        return b"".join(part.tobytes() for part in parts)

    @staticmethod
    def from_bytes(data: bytes) -> Grammar:
        magic, first_rule, num_rules, num_symbols, width = np.frombuffer(
            data, _HEADER, 1
        )[0].item()
        if magic != _MAGIC:
            raise ValueError("not a grammar of token ids")
        tables = np.frombuffer(data, TOKEN_ID, 3 * num_rules, _HEADER.itemsize)
        packed_symbols = np.frombuffer(
            data, np.uint8, num_symbols * width, _HEADER.itemsize + tables.nbytes
        )
        sequence = np.zeros(num_symbols, TOKEN_ID)
        for byte in range(width):
            sequence.view(np.uint8)[byte :: TOKEN_ID.itemsize] = packed_symbols[
                byte::width
            ]
        return Grammar(
            first_rule,
            tables[: 2 * num_rules].reshape(-1, 2),
            tables[2 * num_rules :],
            sequence,
        )

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])

    @cached_property
    def _positions(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths[self.sequence])


class _PairRewriter:
    """Rewrites symbols in place and tracks the positions of the remaining candidate pairs.

    Merging symbols cannot make an infrequent pair frequent, so later passes skip such pairs.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._symbols = symbols
        self._stays = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols), dtype=np.min_scalar_type(len(symbols)))
        self._left = positions[:-1]
        self._right = positions[1:]

    def sequence(self) -> np.ndarray:
        return self._symbols[self._stays]

    def replace_frequent_pairs(self, next_symbol: int) -> np.ndarray:
        """Replace frequent pairs with nonterminals numbered from ``next_symbol``.

        Returns the replaced pairs. At least one pair is replaced if any qualifies.
        """
        bigrams = np.column_stack(
            [self._symbols[self._left], self._symbols[self._right]]
        )
        bigrams = bigrams.view("<u8").ravel()
        pairs, counts = _find_frequent_values(bigrams)
        pair_idx = pc.index_in(bigrams, pa.array(pairs)).fill_null(-1).to_numpy()
        frequent = np.flatnonzero(pair_idx >= 0)
        left = self._left[frequent]
        right = self._right[frequent]
        pair_idx = pair_idx[frequent]
        overlaps_next = right[:-1] == left[1:]
        selected = _drop_overlaps(pairs, counts, pair_idx, overlaps_next)

        meets_min_count = (
            np.bincount(pair_idx[selected], minlength=len(pairs)) >= _MIN_PAIR_COUNT
        )
        selected = selected[meets_min_count[pair_idx[selected]]]
        pair_to_symbol = (next_symbol + np.cumsum(meets_min_count) - 1).astype(TOKEN_ID)
        self._symbols[left[selected]] = pair_to_symbol[pair_idx[selected]]
        self._stays[right[selected]] = False
        overlapping = selected[np.append(overlaps_next, False)[selected]]
        left[overlapping + 1] = left[overlapping]
        self._left, self._right = np.delete(left, selected), np.delete(right, selected)
        return pairs[meets_min_count].view(TOKEN_ID).reshape(-1, 2)


def _find_frequent_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values that occur at least ``_MIN_PAIR_COUNT`` times, and their counts.

    Most values are rare, so a hash table of all values would not fit in the CPU cache and would be
    several times slower than sorting.
    """
    sorted_values = np.sort(values)
    repeated = sorted_values[_MIN_PAIR_COUNT - 1 :]
    repeated = repeated[repeated == sorted_values[: len(repeated)]]
    starts = run_starts(repeated)
    return repeated[starts], np.diff(starts, append=len(repeated)) + _MIN_PAIR_COUNT - 1


def _drop_overlaps(
    pairs: np.ndarray,
    counts: np.ndarray,
    pair_idx: np.ndarray,
    overlaps_next: np.ndarray,
) -> np.ndarray:
    """Return the indices of the pair occurrences that outrank every occurrence they overlap.

    In a run of one repeated symbol, every second occurrence is skipped. Ranks are unique per pair,
    so the top-ranked pair keeps as many occurrences as possible.
    """
    self_overlaps = np.flatnonzero(overlaps_next & (pair_idx[1:] == pair_idx[:-1])) + 1
    starts = run_starts(self_overlaps - np.arange(len(self_overlaps)))
    offset_in_run = self_overlaps - np.repeat(
        self_overlaps[starts], np.diff(starts, append=len(self_overlaps))
    )
    skipped = self_overlaps[offset_in_run % 2 == 0]
    usable_counts = counts - np.bincount(pair_idx[skipped], minlength=len(pairs))

    order = np.lexsort(
        [mix64(pairs), np.floor(_RANKS_PER_DOUBLING * np.log2(usable_counts))]
    )
    rank = (
        np.where(usable_counts >= _MIN_PAIR_COUNT, np.argsort(order) + 1, 0)
        .astype(np.int32)
        .take(pair_idx)
    )
    rank[skipped] = 0
    is_local_max = rank > 0
    is_local_max[1:] &= ~overlaps_next | (rank[1:] > rank[:-1])
    is_local_max[:-1] &= ~overlaps_next | (rank[:-1] > rank[1:])
    return np.flatnonzero(is_local_max)
