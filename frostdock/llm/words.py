"""Vectorized word splitting and hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from frostdock.llm.arrays import hash_spans, lengths_to_offsets, concat_ranges
from frostdock.llm.tasks import pack_binary, utf8_bytes

# Separator sets. All other bytes, including those of non-ASCII characters, are part of a word.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively.

    Attributes:
        data: Concatenated text bytes. Word ``i`` spans ``lengths[i]`` bytes from ``starts[i]``.
        offsets: Text ``t`` contains the words with indices in ``[offsets[t], offsets[t + 1])``.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as UTF-8 bytes."""
        lengths = self.lengths[indices]
        content = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        return pack_binary(content, lengths_to_offsets(lengths))


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split on ``separators``, which must include the space character.

    A null text yields no words.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    data, text_offsets = utf8_bytes(padded)
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    data = data.translate(
        bytes.maketrans(upper + separators, lower + b" " * len(separators))
    )
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    hashes = hash_spans(data, starts, lengths)
    return Words(data, starts, lengths, hashes, np.searchsorted(starts, text_offsets))
