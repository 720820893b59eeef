"""Vectorised helpers for the ragged arrays and 64-bit hashes that tasks work on."""

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive pieces starts, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of the consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece of 64-bit integers, wrapping on overflow. Pieces may be empty."""
    running = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=running[1:])
    return np.diff(running[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions whose values differ from those just before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finalizer of SplitMix64."""
    mixed = values.view(np.uint64) + _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, which is read eight bytes at a time."""
    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_limbs(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        limbs = eight_bytes_at[positions] & _BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(limbs + bytes_left.astype(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_limbs(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    skipped = 8 * concat_ranges(np.ones_like(long), further)
    tails = hash_limbs(starts[span] + skipped, lengths[span] - skipped)
    hashes[long] += segment_sums(tails, lengths_to_offsets(further))
    return hashes


def hash_ngrams(
    hashes: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """A hash of the ``length`` hashes from each of ``starts``, by default from every position."""
    count = max(len(hashes) - length + 1, 0) if starts is None else len(starts)
    combined = np.full(count, length, np.uint64)
    for step in range(length):
        combined *= _GOLDEN_RATIO
        combined += (
            hashes[step : step + count] if starts is None else hashes[starts + step]
        )
    return mix64(combined)
