"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from matricula.llm.tasks import lengths_to_offsets
from matricula.llm.word_cache import WordCache, flatten_token_ids

_PROBE_TEXT = (
    "It's 42 o'clock,\tSaid  ΟΔΟΣ \u0301e\r\n\n(and) 'll go\x0b\x0cOn. A; b: c! D? "
)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    Set ``by_word`` for tokenizers that meet the requirements in ``word_cache``. Per-word caching
    then produces the same ids many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    id_bytes: int
    by_word: bool

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> Encoding:
        """Load a tokenizer. It is serialized with the tasks, so executors do not need the file."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        encoding = cls(
            tokenizer.to_str(), end_id, 2 if max_id < 1 << 16 else 4, by_word
        )
        if by_word:
            probe_cache = WordCache(
                partial(_encode_without_special_tokens, tokenizer),
                encoding.id_type,
                slot_bits=4,
            )
            if (
                probe_cache.encode([_PROBE_TEXT.encode()])[0].tolist()
                != _encode_without_special_tokens(tokenizer, [_PROBE_TEXT])[0]
            ):
                raise ValueError(f"{path} does not encode a text word by word")
        return encoding

    @property
    def id_type(self) -> np.dtype:
        """The unsigned dtype wide enough for every token id."""
        return np.dtype(f"<u{self.id_bytes}")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text lengths, including each text's ``end_id``."""
        if self.by_word:
            token_ids, lengths = _get_word_cache(self).encode(
                texts.cast(pa.large_binary()).to_pylist()
            )
        else:
            token_ids, lengths = flatten_token_ids(
                self.plain_ids(texts.to_pylist()), self.id_type
            )
        return (
            np.insert(token_ids, lengths_to_offsets(lengths)[1:], self.end_id),
            lengths + 1,
        )

    def plain_ids(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each text, without adding special tokens."""
        return _encode_without_special_tokens(_load_tokenizer(self.definition), texts)


def _encode_without_special_tokens(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=1)
def _get_word_cache(encoding: Encoding) -> WordCache:
    """Return this worker's word cache, which is reused across tasks."""
    return WordCache(encoding.plain_ids, encoding.id_type)
