"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bidloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    combine_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

SPACE = ord(" ")
ASCII_WHITE_SPACE = b" \t\n\v\f\r"

_WORDS_PER_STEP = 8192
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that maps `separators` to spaces and lowercases A-Z."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Translation tables that define word characters. All three keep non-ASCII characters in words.
NON_SPACE = _build_translation_table(ASCII_WHITE_SPACE)
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
ALPHABETIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)


def to_utf8_bytes(
    texts: pa.Array, translation_table: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, optionally translated text bytes and offsets. Nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = memoryview(data_buffer or b"")[offsets[0] : offsets[-1]]
    if translation_table:
        data = bytes(data).translate(translation_table)
    return np.frombuffer(data, np.uint8), offsets - offsets[0]


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text `i` spans word indices `offsets[i]:offsets[i+1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        """Split `data` into words at spaces and text boundaries."""
        is_word_byte = data != SPACE
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        lengths = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts
        return cls(data, starts, lengths, np.searchsorted(starts, text_offsets))

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = NON_SPACE) -> "Words":
        """Split `texts` into words, lowercasing A-Z."""
        return cls.between_spaces(*to_utf8_bytes(texts, translation_table))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return cut(self.data[self.data != SPACE], lengths_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + chunk_offsets,
            self.lengths[word_idx] - chunk_offsets,
        )
        hashes[long_word_idx] += segment_sums(
            tail_hashes, lengths_to_offsets(n_tail_chunks)
        )
        return hashes


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's `size`-word shingles and return the hashes with per-text offsets.

    A text with fewer words yields one shingle of all its words; a text with no words yields none.
    """
    n_words = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], size - 1), 0)
    n_windows = max(len(padded) - size + 1, 0)
    window_hashes = padded[:n_windows]
    for shift in range(1, size):
        window_hashes = combine_hashes(window_hashes, padded[shift : shift + n_windows])
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    starts = offsets[:-1] + (size - 1) * np.arange(len(n_words))
    return window_hashes[concat_ranges(starts, n_shingles)], lengths_to_offsets(
        n_shingles
    )


def encode_by_word(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return each text's token ids, assuming no token crosses a boundary in `is_word_start`.

    Most words in a large batch are duplicates, so each distinct word is passed to `encode` only
    once, in chunks of `_WORDS_PER_STEP` words.
    """
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = cut(data, word_offsets).dictionary_encode()
    chunk_starts = range(0, max(len(words.dictionary), 1), _WORDS_PER_STEP)
    encoded = [
        encode(words.dictionary[start : start + _WORDS_PER_STEP])
        for start in chunk_starts
    ]
    ids = pa.concat_arrays(encoded).take(words.indices)
    return to_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
    )
