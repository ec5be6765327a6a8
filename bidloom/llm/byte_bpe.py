"""Batch-encode texts using a byte-level BPE tokenizer file from the `tokenizers` library."""

import json
import os
import re
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from bidloom.llm.arrays import to_list_array, lengths_to_offsets
from bidloom.llm.words import SPACE, cut, encode_by_word, to_utf8_bytes

_DELIMITERS = ".,:;!?\n"
_WORDS_PER_CALL = 256
# A space followed by Latin letters, which the ByteLevel pre-tokenizer regex never splits.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_STOP = _build_byte_mask(_DELIMITERS.encode())
# Every UTF-8 whitespace character starts with one of these bytes.
_MAY_BE_SPACE = _build_byte_mask(bytes([*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the ByteLevel regex splits regardless of context.

    These are spaces before a visible character and delimiters after a letter.
    """
    is_word_start = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    delimiters = np.flatnonzero(_IS_STOP[data[1:]])
    is_word_start[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    is_word_start[delimiters + 1] = _IS_LETTER[data[delimiters]]
    return is_word_start


def _splits_at_word_starts(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            definition[step] for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(_DELIMITERS + " ")
            for token in definition["added_tokens"]
        )
    )


def _respects_word_boundaries(model: dict) -> bool:
    """Check that BPE merges alone stop at a word's leading space, since no token spans one."""
    decode = decoders.ByteLevel().decode
    cross_word_matches = (
        re.search(r"\S ", decode([token])) for token in model["vocab"]
    )
    return not model.get("ignore_merges") and not any(cross_word_matches)


class ByteBpeTokenizer:
    """Produces the same IDs as `tokenizers`, adding no special tokens, but encodes each word once.

    The file is read at construction, and its contents are serialized to executors with the object.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        if not _splits_at_word_starts(definition):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._words_stay_apart = _respects_word_boundaries(definition["model"])
        byte_lengths = {
            token_id: len(token)
            for token, token_id in definition["model"]["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in definition["added_tokens"]
        }
        self.n_ids = max(byte_lengths) + 1
        self._n_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(self.n_ids)]
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @property
    def tokenizer(self) -> Tokenizer:
        """The lazily built `Tokenizer`. Its parallelism defaults to off, as Spark provides it."""
        if "_tokenizer" not in vars(self):
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
        return self._tokenizer

    def _ask_library(self, words: pa.Array, use_regex: bool) -> pa.ListArray:
        """Encode words in concatenated chunks, then split the IDs per word by byte offset."""
        pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=use_regex
        )
        self.tokenizer.pre_tokenizer = pre_tokenizer
        data, offsets = to_utf8_bytes(words)
        is_chunk_boundary = np.append(~_find_word_starts(data)[offsets[:-1]], True)
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        encode = self.tokenizer.encode_batch_fast
        chunks = cut(data, offsets[is_chunk_boundary]).to_pylist()
        encoded = (encode([chunk], add_special_tokens=False)[0].ids for chunk in chunks)
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._n_bytes[token_ids]), offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, skipping the regex for plain ones as it takes half of the encoding time."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        needs_regex = ~(is_plain & self._words_stay_apart)
        parts = [
            self._ask_library(words.filter(needs_regex == use_regex), use_regex)
            for use_regex in (False, True)
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(needs_regex, kind="stable"))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Null texts produce no tokens."""
        data, offsets = to_utf8_bytes(texts)
        return encode_by_word(
            data, offsets, _find_word_starts(data), self._encode_words
        )
