"""Word shape extraction for text batches. For example, "Anna.7@ex.org" has shape "Aa.9@a.a"."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa

from matricula.llm.crf import SequenceBatch
from matricula.llm.tasks import lengths_to_offsets

_SPACE, _LINE_FEED = ord(" "), ord("\n")

# Higher code points are rare ideographs or unassigned, so class lookups clip them to this limit.
_CODE_POINT_LIMIT = 0x20000


class Words:
    """Whitespace-delimited words of a text batch. Each line is one sequence in ``chains``.

    Positions are code point offsets into the concatenated texts, each terminated by a line feed.
    ``shapes`` lists the distinct shapes, and ``shape_of`` maps each word to an index in that list.
    """

    def __init__(self, texts: Sequence[str]):
        self.text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self._classes = _build_character_class_table().take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(self._classes != _SPACE, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]

        line_ends = np.searchsorted(
            self.starts, np.flatnonzero(code_points == _LINE_FEED)
        )
        line_lengths = np.diff(line_ends, prepend=0)
        self.lines = np.repeat(np.arange(len(line_lengths)), line_lengths)
        self.chains = SequenceBatch(line_lengths)
        self.shapes, self.shape_of = _get_distinct_shapes(self._classes)

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the shape id of each word's neighbour at ``offset``, in time-step order.

        Neighbours outside the line get the sentinel ``len(shapes)``.
        """
        idx = np.arange(len(self.lines)) + offset
        is_same_line = (
            (idx >= 0)
            & (idx < len(idx))
            & (self.lines.take(idx, mode="clip") == self.lines)
        )
        shape_ids = np.where(
            is_same_line, self.shape_of.take(idx, mode="clip"), len(self.shapes)
        )
        return shape_ids[self.chains.order]

    def trimmed(self, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the start and end offsets of a word span, excluding surrounding punctuation.

        Keeps a leading plus sign, or an opening parenthesis that is closed within the span.
        """
        start = int(self.starts[first_word])
        classes = (
            self._classes[start : self.ends[last_word]]
            .tobytes()
            .decode()
            .rstrip(punctuation)
        )
        prefix_len = len(classes) - len(classes.lstrip(punctuation))
        if classes[:prefix_len].endswith(
            ("+", "(") if ")" in classes[prefix_len:] else "+"
        ):
            prefix_len -= 1
        return start + prefix_len, start + len(classes)


def shape_features(shape: str) -> set[str]:
    """Extract the features of a word shape, from exact digit patterns to character class counts."""
    core = shape.strip(punctuation)
    prefix = shape[: shape.find(core)]
    suffix = shape[len(shape.rstrip(punctuation)) :]
    caseless = re.sub("a+", "a", core.lower())
    short_shape = re.sub("9+", "9", caseless)
    n_digits = min(core.count("9"), 24)
    return {
        "word",
        f"core {caseless}",
        f"outline {short_shape}",
        f"separators {re.sub('[a9]+', 'w', caseless)}",
        f"before {prefix[-1:]} {short_shape[:1]}",
        f"after {short_shape[-1:]} {suffix[:1]}",
        f"opens {core[:3]}",
        f"closes {short_shape[-2:]}",
        f"digits {n_digits} {'a' in short_shape}",
        f"longest {min(max(map(len, re.findall('9+', core)), default=0), 24)}",
        f"changes {min(len(short_shape), 12)}",
        *(
            f"has {character} {min(core.count(character), 4)}"
            for character in set(core)
        ),
    }


@cache
def _build_character_class_table() -> np.ndarray:
    def classify(character: str) -> str:
        category = unicodedata.category(character)
        if character.isspace():
            return " "
        if category[0] in "LM":
            return "A" if character.isupper() else "a"
        if category == "Nd":
            return "9"
        return (
            character if character in punctuation else "-" if category == "Pd" else "~"
        )

    classes = "".join(
        classify(chr(code_point)) for code_point in range(_CODE_POINT_LIMIT + 1)
    )
    return np.frombuffer(classes.encode(), np.uint8)


def _get_distinct_shapes(classes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Collapse runs of each non-digit class, split on spaces, and dictionary-encode the shapes."""
    collapsed = classes[
        (np.diff(classes, prepend=np.uint8(_SPACE)) != 0) | (classes == ord("9"))
    ]
    offsets = np.concatenate([[0], np.flatnonzero(collapsed == _SPACE) + 1])
    buffers = pa.py_buffer(offsets), pa.py_buffer(collapsed)
    encoded = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *buffers
    ).dictionary_encode()
    return [
        shape[:-1] for shape in encoded.dictionary.to_pylist()
    ], encoded.indices.to_numpy()
