"""Count the word n-grams of a corpus in shards of their hashes.

A text is a start mark, its words and an end mark. An n-gram's key is the hash of two shorter ones:
its `context`, which lacks the last token, and its `suffix`, which lacks the first. Each task sums
its own n-grams first and sends a shard all its share in one row, so no n-gram is ever a hot key.

A table of n-grams is a Parquet folder with one row under each `n=<n>/shard=<shard>`. Its binary
columns are compressed arrays in the order of the keys, which are kept as the gaps between them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from bidloom.llm.arrays import (
    to_binary_array,
    combine_hashes,
    compress,
    decompress,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sort_hashes,
)
from bidloom.llm.frames import Columns, ddl_to_arrow_schema, map_partitions, slices
from bidloom.llm.words import Words
from bidloom.sources.drop_folders import resolve_filesystem

BLOCK_BYTES = 4 * 1024**2

_START, _END = 1, 2
# The arrays made from this many hashes fit a processor's cache.
_STEP = 16_384
_PARTIAL_COUNT_SCHEMA = "shard int, n int, keys binary, counts binary"
_COUNT_SCHEMA = "shard int, n int, keys binary, count binary, n_grams array<bigint>, occurrences bigint"

# The key of the start mark, which is a context but never a token.
START_KEY = combine_hashes(np.zeros(1, np.uint64), np.array([_START]))[0]
# The key that stands where an n-gram would begin before its text. No table lists it.
NO_KEY = 0


def tokenize_with_markers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and marks of `texts`, and how many each text has."""
    words = Words.of(texts)
    lengths = np.diff(words.offsets) + 2
    starts = lengths_to_offsets(lengths)
    tokens = np.full(starts[-1], _END, np.uint64)
    tokens[starts[:-1]] = _START
    tokens[concat_ranges(starts[:-1] + 1, lengths - 2)] = words.hashes()
    return tokens, lengths


def to_unigram_keys(tokens: np.ndarray) -> np.ndarray:
    """The keys of single words or marks, from their hashes."""
    return combine_hashes(np.zeros(1, np.uint64), tokens)


def iter_ngram_keys(
    keys: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """From the `word_keys` of marked texts, the n-gram that ends at each place, for n from 1 up."""
    yield keys
    starts = lengths_to_offsets(lengths)[:-1]
    for n in range(2, order + 1):
        contexts, suffixes, keys = keys[:-1], keys[1:], np.empty_like(keys)
        for step in (
            slice(first, first + _STEP) for first in range(0, len(suffixes), _STEP)
        ):
            keys[1:][step] = combine_hashes(contexts[step], suffixes[step])
        keys[concat_ranges(starts, np.minimum(lengths, n - 1))] = NO_KEY
        yield keys


def get_shard_lower_bounds(shards: np.ndarray, n_shards: int) -> np.ndarray:
    """Shards are equal ranges of the keys, so sorted keys are in the order of their shards."""
    return shards.astype(np.uint64) * np.uint64((2**64 - 1) // n_shards)


def split_by_shard(
    n: int, ordered_keys: np.ndarray, n_shards: int, **fields: np.ndarray
) -> dict:
    """One row for each shard among ascending keys of `n`-grams, with its part of every field."""
    starts = np.searchsorted(
        ordered_keys, get_shard_lower_bounds(np.arange(n_shards), n_shards)
    )
    shards = np.flatnonzero(np.diff(starts, append=len(ordered_keys)))
    borders = np.append(starts[shards], len(ordered_keys))
    packed = {name: to_binary_array(values, borders) for name, values in fields.items()}
    return {"shard": shards, "n": np.full(len(shards), n), **packed}


def reduce_shards(
    rows: DataFrame, order: int, shards: range, work: Callable[..., dict], ddl: str
) -> DataFrame:
    """The row that `work(n, shard, rows)` gives for each n up to `order` and each of `shards`.

    A shard to which nothing was sent has its row too, so a missing file never passes for empty.
    """
    schema = ddl_to_arrow_schema(ddl)
    empty = rows.sparkSession.range(shards.start, shards.stop, numPartitions=1).select(
        col("id").cast("int").alias("shard"),
        explode(sequence(lit(1), lit(order))).alias("n"),
        *(lit(b"").alias(name) for name, kind in rows.dtypes if kind == "binary"),
    )

    def task(group: pa.Table) -> pa.Table:
        n = group["n"][0].as_py()
        shard = group["shard"][0].as_py()
        return pa.Table.from_pylist(
            [{"n": n, "shard": shard, **work(n, shard, group)}], schema
        )

    return rows.unionByName(empty).groupBy("shard", "n").applyInArrow(task, ddl)


def write_shards(table: DataFrame, folder: str, append: bool = False) -> None:
    """Store the rows of `reduce_shards` as a new table, or `append` further shards to one."""
    mode = "append" if append else "errorifexists"
    table.write.parquet(folder, mode, ["n", "shard"], compression="none")


def read_shard(folder: str, n: int, shard: int) -> dict[str, np.ndarray]:
    """The arrays of one shard of the table at an absolute path, for use inside a task."""
    system, path = resolve_filesystem(f"{folder}/n={n}/shard={shard}")
    (file,) = (
        f
        for f in system.get_file_info(fs.FileSelector(path))
        if f.extension == "parquet"
    )
    with system.open_input_file(file.path) as stream:
        (row,) = pq.ParquetFile(stream).read(use_threads=False).to_pylist()
    arrays = {
        name: decompress(data) for name, data in row.items() if isinstance(data, bytes)
    }
    if "keys" in arrays:
        arrays["keys"] = np.cumsum(arrays["keys"], dtype=np.uint64)
    return arrays


def _count_block(
    block: pa.RecordBatch, order: int, n_shards: int, shards: range
) -> Iterator[Columns]:
    """The distinct n-grams of a block that fall into `shards`, with their counts in it."""
    found: list[list[np.ndarray]] = [[] for _ in range(order)]
    low, end = get_shard_lower_bounds(
        np.array([shards.start, shards.stop]), n_shards
    ).tolist()
    low = max(low, NO_KEY + 1)
    high = (end if shards.stop < n_shards else 2**64) - 1
    for batch in slices([block]):
        tokens, lengths = tokenize_with_markers(batch["text"])
        for parts, keys in zip(
            found, iter_ngram_keys(to_unigram_keys(tokens), lengths, order)
        ):
            parts.append(keys.compress((keys >= low) & (keys <= high)))
    for n, parts in enumerate(found, start=1):
        keys = np.sort(np.concatenate(parts))
        borders = find_run_offsets(keys)
        keys = keys[borders[:-1]]
        counts = np.diff(borders).astype(np.int32)
        yield split_by_shard(n, keys, n_shards, keys=keys, counts=counts)


def count_ngrams(
    texts: DataFrame,
    order: int,
    min_count: int,
    n_shards: int,
    shards: range,
    top_class: int,
) -> DataFrame:
    """For each of `shards` and each `n`, the `keys` of its n-grams and the `count` of each.

    Those of two or more tokens that occur fewer than `min_count` times are not listed. But
    `occurrences` sums all counts, and `n_grams` says how many n-grams have each count from 0 to
    `top_class`, which also takes the greater ones. The start mark is in neither.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in slices(batches, BLOCK_BYTES):
            yield from _count_block(block, order, n_shards, shards)

    def add_up(n: int, _: int, rows: pa.Table) -> dict:
        keys, origins = sort_hashes(from_binary_array(rows["keys"], np.uint64))
        starts = find_run_offsets(keys)[:-1]
        counts = from_binary_array(rows["counts"], np.int32)
        keys = keys[starts]
        totals = np.add.reduceat(counts[origins], starts, dtype=int)
        listed = totals >= (min_count if n > 1 else 1)
        of_tokens = totals[keys != START_KEY]
        return {
            "keys": compress(np.diff(keys[listed], prepend=np.uint64(0))),
            "count": compress(totals[listed]),
            "n_grams": np.bincount(np.minimum(of_tokens, top_class)).tolist(),
            "occurrences": int(of_tokens.sum()),
        }

    partial = map_partitions(texts.select("text"), count, _PARTIAL_COUNT_SCHEMA)
    return reduce_shards(partial, order, shards, add_up, _COUNT_SCHEMA)
