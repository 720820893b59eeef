"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from frostdock.llm.arrays import lengths_to_offsets
from frostdock.llm.tasks import pack_binary, utf8_bytes

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")
ENCODING_CHUNK_BYTES = 6 << 20

_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_list(pa.uint32())})
_TEXTS_PER_CALL = 16
_WORDS_PER_LINE = 50
_PROBE_TEXT = "It's  a Probe,\tof 12 wörds'\n's \x0b\x0c\r(one) \u0301by one. "
_PROBE_TEXT += " ".join(f"a{mark} B{mark}{mark}c" for mark in string.punctuation)


class TextEncoder:
    """Encodes texts exactly as the tokenizer does without special tokens, then appends ``end_id``.

    The vocabulary is read at construction time, so executors do not need access to the file. A
    tokenizer that uses an end-of-word suffix and discards whitespace encodes each word
    independently. In that case only uncached words are tokenized, and up to ``cache_bytes`` of
    results are cached. Any other tokenizer is called on full texts.
    """

    def __init__(
        self, tokenizer_path: str, end_id: int, cache_bytes: int = 64 << 20
    ) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._cache_bytes = cache_bytes
        self._cache = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        ids, offsets = (
            self._by_word(texts) if self._encodes_words_alone else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encodes_words_alone(self) -> bool:
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return False
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(
            self._whole(probe)[0], self._whole(self._split(probe).flatten())[0]
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask of end-of-word tokens, indexed by token id."""
        vocab = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        mask = np.zeros(max(vocab.values()) + 1, bool)
        mask[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
        return mask

    @cached_property
    def _byte_classes(self) -> bytes:
        """Lookup table: 1 for ASCII letters, 2 for punctuation not in any special token, else 0."""
        special_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        punctuation = set(string.punctuation) - set(special_chars)
        return bytes(
            (char in string.ascii_letters) + 2 * (char in punctuation)
            for char in map(chr, range(256))
        )

    def _split(self, texts: pa.Array) -> pa.Array:
        """Split on whitespace, and before punctuation that would otherwise cause a cache miss."""
        data, offsets = utf8_bytes(texts)
        classes = np.frombuffer(data.translate(self._byte_classes), np.uint8)
        splits = np.flatnonzero((classes[:-1] == 1) & (classes[1:] == 2)) + 1
        spaced = np.insert(np.frombuffer(data, np.uint8), splits, ord(" "))
        spaced = pack_binary(spaced, offsets + np.searchsorted(splits, offsets)).view(
            pa.large_string()
        )
        return pc.ascii_split_whitespace(spaced.cast(pa.string()))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, TOKEN_ID)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encodings), TOKEN_ID)
            )
            lengths.extend(map(len, encodings))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = self._split(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, encoding any cache misses."""
        indices = pc.index_in(self._cache["word"], words)
        hits = self._cache.filter(indices.is_valid())
        hit_idx = indices.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        is_alpha = pc.utf8_is_alpha(words.take(miss_idx)).to_numpy(zero_copy_only=False)
        alpha_idx = miss_idx[is_alpha]
        non_alpha_idx = miss_idx[~is_alpha]
        new_entries = pa.concat_tables(
            [
                self._in_lines(words.take(alpha_idx)),
                self._singly(words.take(non_alpha_idx)),
            ]
        )
        entries = pa.concat_tables([hits, new_entries])
        fits_in_cache = self._cache.nbytes + new_entries.nbytes <= self._cache_bytes
        self._cache = (
            pa.concat_tables([self._cache, new_entries]) if fits_in_cache else entries
        )

        word_to_entry = np.empty(len(words), np.int64)
        word_to_entry[np.concatenate([hit_idx, alpha_idx, non_alpha_idx])] = np.arange(
            len(words)
        )
        return entries["ids"].combine_chunks().take(word_to_entry)

    def _in_lines(self, words: pa.Array) -> pa.Table:
        """Encode alphabetic words in space-joined batches, then split at end-of-word tokens."""
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        ids, _ = self._whole(
            pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._singly(words)
        return _build_cache_entries(words, ids, np.append(0, word_ends))

    def _singly(self, words: pa.Array) -> pa.Table:
        return _build_cache_entries(words, *self._whole(words))


def _build_cache_entries(
    words: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return pa.table(
        [words, pa.LargeListArray.from_arrays(offsets, ids)], schema=_CACHE_SCHEMA
    )
