"""SentencePiece BPE encoding and decoding in NumPy. The library is only used to load the model."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from bidloom.llm.arrays import (
    to_list_array,
    find_sorted,
    flat,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from bidloom.llm.frames import (
    Columns,
    select_valid_utf8_texts,
    map_partitions,
    map_slices,
)
from bidloom.llm.merges import MergeTable
from bidloom.llm.words import SPACE, cut, encode_by_word, to_utf8_bytes

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
# Each byte that is not valid UTF-8 is decoded as one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")

# Larger batches contain a higher proportion of duplicate words.
_ENCODE_BYTES = 4 * 1024**2
_DECODE_IDS = 1024**2
_ORDINARY_WORD = 32


def _check_supported(model: SentencePieceProcessor) -> None:
    probe = " a  ﬁ\tB "
    if model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
        raise ValueError(
            "The model must leave texts as they are, but for a leading space."
        )
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("The model must fall back on bytes.")


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    raw = texts.cast(pa.large_binary())
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in raw.to_pylist())
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped]
        )


class SentencePieceModel:
    """A BPE tokenizer with byte fallback and no normalization, as used by language models.

    The model file is read at construction; its lookup tables are serialized to the executors.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        _check_supported(model)
        vocab_ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in vocab_ids
            if not any(check(token_id) for check in special_checks)
        }
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("The model's pieces must not reach across words.")

        self.end_id = model.eos_id()
        self._unknown_id = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        ranks = np.unique(
            [-model.get_score(token_id) for token_id in vocab_ids], return_inverse=True
        )[1]
        self._merges = MergeTable(
            {
                (pieces[piece[:split]], pieces[piece[split:]]): (
                    ranks[token_id],
                    token_id,
                )
                for piece, token_id in pieces.items()
                for split in range(1, len(piece))
                if piece[:split] in pieces and piece[split:] in pieces
            }
        )
        char_to_id = {
            ord(piece): token_id
            for piece, token_id in pieces.items()
            if len(piece) == 1
        }
        self._character_ids = np.full(max(char_to_id) + 2, self._unknown_id, np.int32)
        self._character_ids[list(char_to_id)] = list(char_to_id.values())
        char_bigrams = [
            ord(a) << 32 | ord(b) for piece in pieces for a, b in pairwise(piece)
        ]
        self._neighbours = np.unique(char_bigrams)

        surfaces = {token_id: piece.encode() for piece, token_id in pieces.items()}
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self._byte_ids)
        }
        surfaces[self._unknown_id] = model.decode([self._unknown_id]).encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in vocab_ids], pa.large_binary()
        )
        self._opens_word = np.isin(
            vocab_ids, [i for piece, i in pieces.items() if piece[0] == " "]
        )

        probe = " ".join(list(pieces)[::50]) + "".join(list(pieces)[::70])
        if self.encode(pa.array([probe]))[0].as_py() != model.encode(probe):
            raise ValueError(
                "The model must be of the BPE type, without user-defined symbols."
            )

    def _split_further(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Split long words at character bigrams that occur in no piece and so can never merge.

        This also breaks text in scripts without spaces into short words.
        """
        lengths = np.diff(offsets)
        is_long = lengths > _ORDINARY_WORD
        positions = concat_ranges(offsets[:-1][is_long] + 1, lengths[is_long] - 1)
        bigrams = (
            code_points[positions - 1].astype(np.int64) << 32 | code_points[positions]
        )
        return np.sort(
            np.append(offsets, positions[find_sorted(self._neighbours, bigrams) < 0])
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        symbols = self._character_ids.take(code_points, mode="clip")
        word_offsets = self._split_further(
            code_points, np.searchsorted(char_offsets, offsets)
        )
        merged = self._merges.apply(symbols, word_offsets)

        # Store each ID at its token's first byte; unknown characters fall back to one ID per byte.
        ids = np.full(len(data), -1, np.int32)
        ids[char_offsets[:-1]] = merged
        unknown = np.flatnonzero(merged == self._unknown_id)
        fallback_positions = concat_ranges(
            char_offsets[unknown], char_offsets[unknown + 1] - char_offsets[unknown]
        )
        ids[fallback_positions] = self._byte_ids[data[fallback_positions]]
        token_starts = np.flatnonzero(ids >= 0)
        return to_list_array(ids[token_starts], np.searchsorted(token_starts, offsets))

    def encode(self, texts: pa.Array, add_end: bool = False) -> pa.ListArray:
        """Encode texts as token IDs. Empty or null texts have no IDs except the optional EOS."""
        data, offsets = to_utf8_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], SPACE)
        offsets += lengths_to_offsets(has_text)
        is_word_start = data == SPACE
        is_word_start[1:] &= data[:-1] != SPACE
        ids, offsets = flat(
            encode_by_word(data, offsets, is_word_start, self._encode_words)
        )
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets += np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode ID lists to text. Control IDs are skipped; null or out-of-range IDs become ` ⁇ `."""
        ids, offsets = flat(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        ids = np.where(in_vocab, ids, self._unknown_id).astype(np.int32, copy=False)
        data, piece_offsets = to_utf8_bytes(self._surfaces.take(ids))

        # The dummy prefix space added during encoding is part of a text's first non-empty piece.
        offsets = piece_offsets[offsets]
        control_offsets = piece_offsets[:-1][np.diff(piece_offsets) == 0]
        starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_offsets = starts[
            self._opens_word[
                ids[np.searchsorted(piece_offsets, starts, side="right") - 1]
            ]
        ]

        # A multi-byte character cannot span a control token.
        run_offsets = np.union1d(offsets, control_offsets)
        data, sanitized_offsets = to_utf8_bytes(
            _sanitize_utf8(
                cut(
                    np.delete(data, prefix_offsets),
                    run_offsets - np.searchsorted(prefix_offsets, run_offsets),
                )
            )
        )
        return cut(data, sanitized_offsets[np.searchsorted(run_offsets, offsets)]).cast(
            pa.string()
        )


def encode_documents(
    docs: DataFrame,
    model: SentencePieceModel,
    add_end: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into `doc_id` and `ids` without a shuffle, keeping duplicates and null IDs.

    If `decoded` is set, add a `decoded` column containing the round-tripped text.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = model.encode(batch["text"], add_end)
        columns = {"doc_id": batch["doc_id"], "ids": ids}
        return columns | {"decoded": model.decode(ids)} if decoded else columns

    ddl = "doc_id bigint, ids array<int>" + (", decoded string" if decoded else "")
    return map_slices(select_valid_utf8_texts(docs), encode_batch, ddl, _ENCODE_BYTES)


def decode_documents(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`. Null `ids` become empty text."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            row_offsets = batch["ids"].offsets.to_numpy()[:-1]
            for start, end in pairwise(find_run_offsets(row_offsets // _DECODE_IDS)):
                chunk = batch[start:end]
                yield {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    return map_partitions(ids_df, decode_partition, "doc_id bigint, text string")
