"""Text tokenization with a cache, so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelwise.llm.arrays import lengths_to_offsets
from reelwise.operators.blocks import slices

_BLANKS, _STOPS = b" \n", b",."
_MAX_CACHE_ENTRIES = 1 << 20
_MAX_CACHED_IDS = 1 << 23
_CHUNK_BATCH_SIZE = 4_096


class Encoder:
    """Caching encoder matching `Tokenizer.encode(text, add_special_tokens=False)` without truncation or padding.

    A byte-level tokenizer never merges a visible character with a following space or newline, or a
    letter with a following comma or period. Texts are split at these boundaries, and each chunk's
    token ids are stored in a bounded cache. Other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_like_byte_level(json.loads(definition))
        self._chunks = pa.array([], pa.large_string())
        self._ends = np.zeros(1, np.int64)
        self._ids = np.zeros(0, "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offset. Texts must not be null."""
        chunks, first_chunks = self._cut(texts.cast(pa.large_string()))
        cache_idx = self._look_up(chunks)
        starts = self._ends[cache_idx]
        lengths = self._ends[cache_idx + 1] - starts
        offsets = lengths_to_offsets(lengths)
        return (
            self._ids[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets[first_chunks],
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self._cuts_words:
            return texts, np.arange(len(texts) + 1)
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        start_flags, end_flags = _build_split_tables()
        positions = np.flatnonzero(start_flags[data[2:]])
        can_split = (
            start_flags[data[positions + 2]]
            & end_flags[data[positions].astype(np.uint16) << 8 | data[positions + 1]]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[positions + 2] = can_split
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        chunks = pa.Array.from_buffers(
            pa.large_string(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        return chunks, np.searchsorted(splits, offsets)

    def _look_up(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, tokenizing and caching any misses."""
        # Frequent chunks tend to be cached early, so evict the newest entries.
        if len(self._chunks) > _MAX_CACHE_ENTRIES or len(self._ids) > _MAX_CACHED_IDS:
            num_retained = min(
                _MAX_CACHE_ENTRIES // 2,
                np.searchsorted(self._ends, _MAX_CACHED_IDS // 2) - 1,
            )
            self._chunks, self._ends = (
                self._chunks[:num_retained],
                self._ends[: num_retained + 1],
            )
            self._ids = self._ids[: self._ends[-1]]
        # A hash table needs over ten times the memory of its chunks, so keep the cache on the probe side.
        dict_encoded = chunks.dictionary_encode()
        dict_idx = pc.index_in(self._chunks, dict_encoded.dictionary)
        cache_idx = np.full(len(dict_encoded.dictionary), -1, np.intp)
        cache_idx[dict_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_idx.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._chunks) + np.arange(len(misses))
        self._remember(dict_encoded.dictionary.take(misses))
        return cache_idx[dict_encoded.indices.to_numpy()]

    def _remember(self, new_chunks: pa.Array) -> None:
        ends, ids = [self._ends], [self._ids]
        for batch in (
            new_chunks[batch_slice].to_pylist()
            for batch_slice in slices(len(new_chunks), _CHUNK_BATCH_SIZE)
        ):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ends.append(
                ends[-1][-1]
                + np.cumsum(
                    np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
                )
            )
            ids.append(np.array(encoded.ids, "<u4"))
        chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._chunks, self._ends, self._ids = (
            chunks,
            np.concatenate(ends),
            np.concatenate(ids),
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that its tasks share the token cache."""
    return Encoder(definition)


def _splits_like_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    token_crosses_split = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & set(_BLANKS + _STOPS)
        for token in definition.get("added_tokens", [])
    )
    return (
        is_plain_byte_level
        and not definition.get("normalizer")
        and not token_crosses_split
    )


@cache
def _build_split_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build flag lookup tables for a byte and for the two bytes before it. A shared flag allows a split."""
    before_whitespace, before_punctuation = 1, 2
    start_flags = np.zeros(256, np.uint8)
    end_flags = np.zeros((256, 256), np.uint8)
    start_flags[list(_BLANKS)], start_flags[list(_STOPS)] = (
        before_whitespace,
        before_punctuation,
    )
    for char in map(chr, range(0x21, 0x800)):
        *lead_bytes, last_byte = char.encode()
        if char.isalpha() or char.isascii():
            end_flags[lead_bytes or slice(None), last_byte] = (
                before_whitespace | before_punctuation * char.isalpha()
            )
    return start_flags, end_flags.ravel()
