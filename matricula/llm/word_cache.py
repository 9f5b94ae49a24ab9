"""Word-level token cache that avoids re-tokenizing frequently seen words.

Valid only for an uncased tokenizer that discards whitespace, splits letters from trailing
punctuation, and uses no context across those boundaries. Token ids are stored in a fixed-size,
direct-mapped hash table, where a new word evicts the previous entry in its slot. Keys hold the
word's raw bytes, so a hash collision never causes a false hit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain
from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa

from matricula.llm.tasks import lengths_to_offsets, expand_ranges, find_word_boundaries

# A slot holds a word of up to 23 bytes with up to 8 token ids. Larger words are never cached.
_KEY_BYTES, _SLOT_IDS = 23, 8

# Bit masks, indexed by word length, that select the word's bytes from a key of three uint64s.
_MASKS = (np.tri(_KEY_BYTES + 2, _KEY_BYTES + 1, -1, np.uint8) * 255).view("<u8")
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=3, dtype=np.uint64) | 1
)

# Delimiter for words batched into one tokenizer input, chosen because it is rare in real text.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 100

_IS_LETTER, _IS_CAPITAL, _IS_STOP = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (ascii_letters, ascii_uppercase, ".,;:!?")
)

EncodeFn = Callable[[Sequence[str]], list[list[int]]]


class WordCache:
    """Caching wrapper around ``encode``. With 16-bit token ids, the default table uses 170 MB."""

    def __init__(self, encode: EncodeFn, id_dtype: np.dtype, slot_bits: int = 22):
        self._encode, self._slot_bits = encode, slot_bits
        self._keys = np.zeros((1 << slot_bits, 3), np.uint64)
        self._counts = np.zeros(1 << slot_bits, np.uint8)
        self._ids = np.zeros((1 << slot_bits, _SLOT_IDS), id_dtype)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and the token count of each text."""
        data = np.frombuffer(
            bytearray(b" ").join([*texts, b" " * _KEY_BYTES]), np.uint8
        )
        starts, lengths = _tokenize(data)
        keys = _keys(data, starts, lengths)
        slots = ((keys @ _HASH_MULTIPLIERS) >> (64 - self._slot_bits)).view(np.int64)
        mismatch = self._keys.take(slots, axis=0) != keys
        misses = np.flatnonzero(mismatch[:, 0] | mismatch[:, 1] | mismatch[:, 2])

        miss_bytes = data[expand_ranges(starts[misses], lengths[misses])]
        buffers = pa.py_buffer(lengths_to_offsets(lengths[misses])), pa.py_buffer(
            miss_bytes
        )
        words = pa.LargeStringArray.from_buffers(
            len(misses), *buffers
        ).dictionary_encode()
        new_ids, new_counts = self._encode_each(words.dictionary.to_pylist())
        new_starts = lengths_to_offsets(new_counts)[:-1]
        word_idx = words.indices.to_numpy()

        counts = self._counts.take(slots).astype(np.int64)
        counts[misses] = new_counts[word_idx]
        offsets = lengths_to_offsets(counts)
        ids = self._ids.take(expand_ranges(slots * _SLOT_IDS, counts), mode="clip")
        miss_ids = new_ids[expand_ranges(new_starts[word_idx], counts[misses])]
        ids[expand_ranges(offsets[misses], counts[misses])] = miss_ids

        cacheable = (lengths[misses] <= _KEY_BYTES) & (counts[misses] <= _SLOT_IDS)
        write_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        insert_idx = word_idx[cacheable][first_idx]
        padded_ids = np.pad(new_ids, (0, _SLOT_IDS))
        self._keys[write_slots], self._counts[write_slots] = (
            keys[misses[cacheable][first_idx]],
            new_counts[insert_idx],
        )
        self._ids[write_slots] = padded_ids[
            new_starts[insert_idx, None] + np.arange(_SLOT_IDS)
        ]

        text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        return ids, np.diff(offsets[np.searchsorted(starts, text_starts)])

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        batch_texts = (f" {_SEPARATOR} ".join([*batch, ""]) for batch in batches)
        separator_ids, *encoded = self._encode([_SEPARATOR, *batch_texts])
        ids, _ = flatten_token_ids(encoded, self._ids.dtype)
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return flatten_token_ids(self._encode(words), self._ids.dtype)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def flatten_token_ids(
    encoded: list[list[int]], id_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into one array and return it with the length of each list."""
    lengths = np.fromiter(map(len, encoded), np.int64)
    return np.fromiter(chain.from_iterable(encoded), id_dtype), lengths


def _tokenize(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and length, lowercasing initial capitals in place.

    Trailing punctuation is split off, so "Word," becomes the two words "word" and ",".
    """
    word_starts, ends = find_word_boundaries(data)
    last_offsets = ends - 1
    # Skip capitals before an accent: Unicode composes some accents only with lowercase letters.
    capitals = word_starts[_IS_CAPITAL.take(data.take(word_starts))]
    data[capitals[data[capitals + 1] < 128]] += ord("a") - ord("A")
    split_idx = np.flatnonzero(_IS_STOP.take(data.take(last_offsets)))
    split_idx = split_idx[_IS_LETTER[data[last_offsets[split_idx] - 1]]]
    starts = np.insert(word_starts, split_idx + 1, last_offsets[split_idx])
    return starts, np.insert(ends, split_idx, last_offsets[split_idx]) - starts


def _keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build cache keys from each word's bytes plus a length byte. Oversized words never match."""
    byte_windows = np.ndarray(
        len(data) - _KEY_BYTES, f"V{_KEY_BYTES + 1}", data, strides=1
    )
    capped_lengths = np.minimum(lengths, _KEY_BYTES + 1)
    keys = byte_windows[starts].view("<u8").reshape(-1, 3)
    keys &= _MASKS.take(capped_lengths, axis=0)
    keys.view(np.uint8)[:, -1] = capped_lengths
    return keys
