"""Language-agnostic features for text quality classification."""

import string

import numpy as np
import pyarrow as pa

from bidloom.llm.arrays import get_parent_indices, sorted_unique_per_list, segment_sums
from bidloom.llm.words import Words, hash_shingles, to_utf8_bytes

# Each character class yields one feature: the fraction of a text's bytes in that class.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,",
    "symbols": "".join(sorted(set(string.punctuation) - set(".,"))),
    "line_breaks": "\n",
}

FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "stutter",
    "repeated_words",
    "repeated_phrases",
)


def _duplicate_fraction(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_total = np.diff(offsets)
    n_distinct = np.diff(sorted_unique_per_list(values, offsets)[1])
    return (n_total - n_distinct) / np.maximum(n_total, 1)


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order. Empty or null texts get all zeros."""
    data, offsets = to_utf8_bytes(texts)
    histogram = np.bincount(
        get_parent_indices(offsets) * 256 + data, minlength=256 * len(texts)
    )
    byte_fractions = (
        histogram.reshape(-1, 256) / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = Words.of(texts)
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    same_as_previous = np.zeros(len(hashes) + 1, bool)
    same_as_previous[1:-1] = hashes[1:] == hashes[:-1]
    same_as_previous[words.offsets] = False
    return np.column_stack(
        [
            *(
                byte_fractions[:, list(chars.encode())].sum(axis=1)
                for chars in _CHARACTER_CLASSES.values()
            ),
            np.log1p(n_words),
            np.log1p(
                segment_sums(words.lengths, words.offsets) / np.maximum(n_words, 1)
            ),
            segment_sums(same_as_previous[:-1], words.offsets) / np.maximum(n_words, 1),
            _duplicate_fraction(hashes, words.offsets),
            _duplicate_fraction(*hash_shingles(hashes, words.offsets, 3)),
        ]
    )
