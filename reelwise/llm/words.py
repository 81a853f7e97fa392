"""Vectorized word tokenization and character-level feature extraction for a batch of texts.

A word is a lowercased run of letters and combining marks that contains at least one letter.
Features are 64-bit hashes, computed once per distinct word.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from reelwise.llm.arrays import expand_runs, lengths_to_offsets

_OTHER, _SENTENCE_END, _MARK, _LETTER = range(4)
_SENTENCE_ENDS = ".!?\n。！？"

# An odd multiplier for polynomial hashes modulo 2**64, and its modular inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WHOLE, _PREFIX, _SUFFIX, _GRAM = range(4)

# Parallel arrays of vocabulary ids and feature hashes.
Features = tuple[np.ndarray, np.ndarray]


class Vocabulary:
    """Distinct words, built from their concatenated code points and offsets."""

    def __init__(self, code_points: np.ndarray, offsets: np.ndarray) -> None:
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        powers, self._inverses = (
            np.full(len(code_points), base, np.uint64).cumprod()
            for base in (_BASE, _INVERSE)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (code_points * powers).cumsum()]
        )

    def __len__(self) -> int:
        return len(self._starts)

    def whole(self) -> Features:
        return np.arange(len(self)), self._keys(self._starts, self._lengths, _WHOLE)

    def prefixes(self, length: int) -> Features:
        vocab_ids = np.flatnonzero(self._lengths >= length)
        return vocab_ids, self._keys(self._starts[vocab_ids], length, _PREFIX)

    def suffixes(self, length: int) -> Features:
        vocab_ids = np.flatnonzero(self._lengths >= length)
        return vocab_ids, self._keys(
            self._starts[vocab_ids] + self._lengths[vocab_ids] - length, length, _SUFFIX
        )

    def grams(self, length: int) -> Features:
        vocab_ids, offsets = expand_runs(np.maximum(self._lengths - length + 1, 0))
        return vocab_ids, self._keys(self._starts[vocab_ids] + offsets, length, _GRAM)

    def _keys(
        self, starts: np.ndarray, length: np.ndarray | int, feature_type: int
    ) -> np.ndarray:
        substring_hashes = (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverses[starts]
        return substring_hashes * np.uint64(_BASE) + np.uint64(feature_type)


@dataclass(frozen=True)
class Words:
    """Parallel arrays of each word's text index, code point span, sentence id and vocabulary id, in input order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    entry: np.ndarray
    vocabulary: Vocabulary

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        code_points, starts, ends, sentence_ids, has_letter = _find_letter_runs(
            "\n".join([*texts, ""])
        )
        vocab_ids, vocabulary = _build_vocabulary(code_points, ends - starts)
        if not has_letter.all():
            starts, ends, sentence_ids, vocab_ids = (
                values[has_letter] for values in (starts, ends, sentence_ids, vocab_ids)
            )
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], int)
        )
        text_indices = np.searchsorted(text_starts[1:], starts, "right")
        starts -= text_starts[text_indices]
        ends -= text_starts[text_indices]
        return cls(text_indices, starts, ends, sentence_ids, vocab_ids, vocabulary)


def concat_features(feature_sets: Iterable[Features]) -> Features:
    vocab_ids, hashes = zip(*feature_sets, strict=True)
    return np.concatenate(vocab_ids), np.concatenate(hashes)


def _find_letter_runs(text: str) -> tuple[np.ndarray, ...]:
    """Return the lowercased letter and mark code points, plus each run's span, sentence id and has-letter flag."""
    class_table, lowercase_table = _character_tables()
    code_points = lowercase_table[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    char_classes = class_table[code_points]
    code_points = code_points[char_classes >= _MARK]
    starts, ends = (
        np.flatnonzero(np.diff(char_classes >= _MARK, prepend=False)).reshape(-1, 2).T
    )
    sentence_ids = np.searchsorted(
        np.flatnonzero(char_classes == _SENTENCE_END), starts
    )
    return (
        code_points,
        starts,
        ends,
        sentence_ids,
        np.maximum.reduceat(char_classes, starts) == _LETTER,
    )


def _build_vocabulary(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, Vocabulary]:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), buffers
    ).dictionary_encode()
    _, offsets, data = encoded.dictionary.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1)
        // code_points.itemsize
    )
    return encoded.indices.to_numpy().astype(np.intp), Vocabulary(
        np.frombuffer(data, np.uint32, offsets[-1]), offsets
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables indexed by code point."""
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    class_table = np.fromiter(
        (class_by_category.get(category[0], _OTHER) for category in categories),
        np.uint8,
    )
    class_table[list(map(ord, _SENTENCE_ENDS))] = _SENTENCE_END
    lowercase_table = np.arange(len(class_table), dtype=np.uint32)
    letters = np.flatnonzero(class_table == _LETTER)
    lowercase_table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return class_table, lowercase_table
