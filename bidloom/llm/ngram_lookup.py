"""Distributed n-gram lookup against sharded tables too large for a single machine.

Following Brants et al. (EMNLP 2007), each block of texts batches its distinct n-grams into one
request per shard, and the responses are regrouped by block. The task handling a shard's requests
reads that shard's files directly, which avoids duplicating the tables in a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from bidloom.llm.arrays import (
    to_binary_array,
    compress,
    decompress,
    find_hashes,
    from_binary_array,
    lengths_to_offsets,
    sort_hashes,
)
from bidloom.llm.frames import (
    Columns,
    ddl_to_arrow_schema,
    to_record_batch,
    map_partitions,
    map_slices,
    slices,
)
from bidloom.llm.ngrams import (
    BLOCK_BYTES,
    split_by_shard,
    iter_ngram_keys,
    tokenize_with_markers,
    read_shard,
    to_unigram_keys,
)
from bidloom.runtime import eager_shuffle_cleanup
from bidloom.sources.files import scratch_folder, write_table

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths binary, vocabulary binary, tokens binary"
)
_REQUEST_SCHEMA = "shard int, n int, block bigint, keys binary"

# Responses encode each value in one byte: small integers as themselves, common fractions as
# codebook indices, and anything else as an escape code, with the value sent separately as a double.
_WHOLE, _RARE = 192, 255

# Maps each table directory to the columns to fetch from it, for one n-gram order.
Sources = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class NgramLevel:
    """A block's distinct n-grams of one order and their `values` (0 if not in the table).

    `rows` maps each token position to the index in the sorted `keys` of the n-gram ending there.
    """

    keys: np.ndarray
    rows: np.ndarray
    values: dict[str, np.ndarray]

    def by_place(self, name: str) -> np.ndarray:
        """Return column `name` for the n-gram ending at each position, or 0 if there is none."""
        return self.values[name].take(self.rows)


@dataclass(frozen=True)
class TextBlock:
    """A block of texts, with token counts (including markers) and one level per n, from 1 up."""

    doc_ids: pa.Array
    lengths: np.ndarray
    levels: list[NgramLevel]


def _dictionary_encode_block(batch: pa.RecordBatch) -> Columns:
    tokenized = (tokenize_with_markers(chunk["text"]) for chunk in slices([batch]))
    tokens, lengths = map(np.concatenate, zip(*tokenized))
    encoded = pa.array(tokens).dictionary_encode()
    return {
        "doc_ids": [batch["doc_id"].to_pylist()],
        "lengths": [lengths.tobytes()],
        "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
        "tokens": [compress(encoded.indices.to_numpy())],
    }


def _block_keys(block: pa.Table | pa.RecordBatch, order: int) -> Iterator[tuple]:
    """For each n from 1 up, yield n-gram keys and an indexer that aligns them to end positions."""
    vocabulary = to_unigram_keys(from_binary_array(block["vocabulary"], np.uint64))
    tokens = decompress(block["tokens"][0].as_py()).astype(int)
    _, *higher_orders = iter_ngram_keys(
        vocabulary.take(tokens), from_binary_array(block["lengths"], np.int64), order
    )
    yield vocabulary, tokens
    yield from ((keys, slice(None)) for keys in higher_orders)


def _build_requests(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[Columns]:
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        for n, (keys, _) in enumerate(_block_keys(block, order), start=1):
            keys.sort()
            keys = keys.compress(np.append(True, keys[1:] != keys[:-1]))
            request = split_by_shard(n, keys, n_shards, keys=keys)
            yield request | {
                "block": pa.repeat(block["block"][0], len(request["shard"]))
            }


def _encode_values(values: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    if values.dtype.kind == "f":
        return (
            pc.index_in(values, pa.array(codebook))
            .fill_null(_RARE)
            .to_numpy()
            .astype(np.uint8)
        )
    return values.astype(np.uint8) | (values >= _WHOLE) * np.uint8(_RARE)


def _lookup_shard(
    requests: pa.Table,
    sources: Sequence[Sources],
    names: Sequence[str],
    codebook: np.ndarray,
) -> pa.Table:
    """Look up the requested keys in one shard and return one encoded response per request."""
    n = requests["n"][0].as_py()
    shard = requests["shard"][0].as_py()
    table = {}
    for folder in sources[n - 1]:
        table |= read_shard(folder, n, shard)
    rows = find_hashes(table["keys"], from_binary_array(requests["keys"], np.uint64))
    offsets = lengths_to_offsets(
        pc.binary_length(requests["keys"]).to_numpy() // table["keys"].itemsize
    )
    responses = requests.drop_columns("keys")
    for name in names:
        encoded = rare_values = pa.nulls(len(responses), pa.binary())
        if name in table:
            values = np.append(table[name], np.uint8(0)).take(rows)
            codes = _encode_values(values, codebook)
            encoded = to_binary_array(codes, offsets)
            rare_indices = np.flatnonzero(codes == _RARE)
            rare_values = to_binary_array(
                values[rare_indices].astype(float),
                np.searchsorted(rare_indices, offsets),
            )
        responses = responses.append_column(name, encoded).append_column(
            f"rare_{name}", rare_values
        )
    return responses


def _decode_values(responses: pa.Table, name: str, codebook: np.ndarray) -> np.ndarray:
    codes = from_binary_array(responses[name], np.uint8)
    values = codebook.take(codes, mode="clip")
    values[np.flatnonzero(codes == _RARE)] = from_binary_array(
        responses[f"rare_{name}"], float
    )
    return values


def _build_levels(
    block: pa.Table,
    responses: pa.Table,
    sources: Sequence[Sources],
    codebook: np.ndarray,
) -> Iterator[NgramLevel]:
    for n, (keys, indexer) in enumerate(_block_keys(block, len(sources)), start=1):
        level_responses = responses.filter(pc.equal(responses["n"], n)).sort_by("shard")
        keys, sort_indices = sort_hashes(keys)
        is_first = np.append(True, keys[1:] != keys[:-1])
        rows = np.empty(len(keys), np.int32)
        rows[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
        names = (name for columns in sources[n - 1].values() for name in columns)
        values = {
            name: _decode_values(level_responses, name, codebook) for name in names
        }
        yield NgramLevel(keys.compress(is_first), rows[indexer].astype(int), values)


@contextmanager
def map_blocks(
    texts: DataFrame,
    sources: Sequence[Sources],
    n_shards: int,
    work: Callable[[TextBlock], Iterable[Columns]],
    ddl: str,
    fractions: Sequence[float] = (),
) -> Iterator[DataFrame]:
    """Look up the n-grams of each block of `texts`, apply `work` and yield the result DataFrame.

    `sources` has one entry per n, from 1 up. Values listed in `fractions` are encoded in one byte,
    like small counts. Materialize the result before exiting the context, which deletes the
    temporary and shuffle files it depends on.
    """
    spark = texts.sparkSession
    schema = ddl_to_arrow_schema(ddl)
    names = sorted(
        {name for level in sources for columns in level.values() for name in columns}
    )
    values_ddl = ", ".join(f"{name} binary, rare_{name} binary" for name in names)
    codebook = np.array([*range(_WHOLE), *fractions][:_RARE], float)

    def handle_requests(requests: pa.Table) -> pa.Table:
        return _lookup_shard(requests, sources, names, codebook)

    def process_block(encoded: pa.Table, responses: pa.Table) -> pa.Table:
        levels = list(_build_levels(encoded, responses, sources, codebook))
        block = TextBlock(
            encoded["doc_ids"][0].values,
            from_binary_array(encoded["lengths"], np.int64),
            levels,
        )
        return pa.Table.from_batches(
            [to_record_batch(columns, schema) for columns in work(block)], schema
        )

    with scratch_folder(spark) as scratch_dir, eager_shuffle_cleanup(spark):
        # Write the blocks out so their IDs stay stable across later task retries.
        encoded_df = map_slices(
            texts, _dictionary_encode_block, _BLOCK_SCHEMA, BLOCK_BYTES
        )
        indexed_df = encoded_df.withColumn("block", monotonically_increasing_id())
        blocks_df = write_table(indexed_df, f"{scratch_dir}/blocks")
        build_requests = partial(_build_requests, order=len(sources), n_shards=n_shards)
        responses_df = (
            map_partitions(blocks_df.drop("doc_ids"), build_requests, _REQUEST_SCHEMA)
            .groupBy("shard", "n")
            .applyInArrow(
                handle_requests, f"shard int, n int, block bigint, {values_ddl}"
            )
        )
        grouped_blocks = blocks_df.withColumnRenamed("block", "asking_block").groupBy(
            "asking_block"
        )
        yield grouped_blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
            process_block, ddl
        )
