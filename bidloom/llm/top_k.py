"""Exact top-k inner product search over quantised vectors, using a bit-sliced index."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    expr,
    floor,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from bidloom.llm import bit_slices
from bidloom.llm.arrays import flat, get_parent_indices, concat_ranges
from bidloom.llm.frames import Columns, ddl_to_arrow_schema, map_partitions
from bidloom.operators.ordering import top_n_per_key
from bidloom.runtime import checkpoint

_BLOCK_SCHEMA = (
    "row_block bigint, vec_ids array<bigint>, lowest array<bigint>, slices binary"
)
# 64-bit words per bit slice across all queries in a pass, sized to fit in the CPU cache.
_WORDS_PER_PASS = 16 * 1024


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each component of `embedding` to floor(scale * x), returning `vec_id` and `vector`.

    Drops rows with a null id or embedding, a null or non-finite component, or a scaled L2 norm of
    2^31 or more, which could overflow a score. Duplicate ids keep the lexicographically smallest
    vector.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(transform(scaled, lambda x: floor(x))).alias("vector"))
    )


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack the vectors into a matrix, zero-padding or truncating each row to `width`."""
    values, offsets = flat(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[get_parent_indices(offsets), concat_ranges(0, lengths)] = values
    return matrix[:, :width]


def _partition_into_blocks(
    vectors: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    """Assign blocks of about `block_size` rows by id hash, so identical vectors spread evenly."""
    n_blocks = max(-(-vectors.count() // block_size), 1)
    return (
        vectors.withColumn(block_col, pmod(xxhash64("vec_id"), lit(n_blocks))),
        n_blocks,
    )


def _search_tile(tile: pa.StructScalar, k: int, skip_own_id: bool) -> Iterator[Columns]:
    """Yield the top `k` rows of the tile's index block for each query in its query block."""
    vec_ids = tile["vec_ids"].values.to_numpy()
    min_values = tile["lowest"].values.to_numpy()
    n_words = -(-len(vec_ids) // 64)
    slices = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(
        -1, len(min_values), n_words
    )
    queries = tile["queries"].values
    queries_per_pass = max(_WORDS_PER_PASS // n_words, 1)
    for start in range(0, len(queries), queries_per_pass):
        query_ids, query_vectors = queries[start : start + queries_per_pass].flatten()
        query_ids = query_ids.to_numpy()
        weights = _to_padded_matrix(query_vectors, len(min_values))
        candidate_mask = bit_slices.pack_bits(
            (vec_ids != query_ids[:, None]) | (not skip_own_id)
        )
        query_idx, row_idx = bit_slices.select_top_k_rows(
            bit_slices.weighted_sums(slices, weights), candidate_mask, k
        )
        bits = slices[:, :, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
        top_vectors = (
            np.einsum("b,bar->ra", 1 << np.arange(len(slices)), bits) + min_values
        )
        scores = (top_vectors * weights[query_idx]).sum(axis=1)
        yield {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[row_idx],
            "score": scores,
        }


def _search_batches(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[Columns]:
    for batch in batches:
        for tile in batch.to_struct_array():
            yield from _search_tile(tile, k, skip_own_id)


@dataclass(frozen=True)
class BitSlicedIndex:
    """Index of vector blocks, each sorted by id, with one bitmap per bit of each component.

    Components are stored as offsets from their per-block minimum (`lowest`), so none is negative.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(cls, vectors: DataFrame, rows_per_block: int = 8000) -> "BitSlicedIndex":
        """Build an index over `vectors`, as returned by `quantise`."""
        schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)

        def build_block(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            matrix = _to_padded_matrix(table["vector"])
            min_values = matrix.min(axis=0)
            block = {
                "row_block": table["row_block"][0].as_py(),
                "vec_ids": table["vec_id"].to_numpy(),
                "lowest": min_values,
                "slices": bit_slices.to_bit_slices((matrix - min_values).T).tobytes(),
            }
            return pa.Table.from_pylist([block], schema)

        rows, n_blocks = _partition_into_blocks(
            vectors.select("vec_id", "vector"), "row_block", rows_per_block
        )
        return cls(
            checkpoint(
                rows.groupBy("row_block").applyInArrow(build_block, _BLOCK_SCHEMA)
            ),
            n_blocks,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        queries_per_block: int = 4096,
    ) -> DataFrame:
        """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

        `queries` must be quantised the same way as the index. Ties are broken by smallest `vec_id`,
        missing components are treated as 0, and all rows are returned if there are fewer than `k`.
        Query blocks are cross joined with index blocks into tiles of bounded size, each of which
        emits at most `k` rows per query.
        """
        partitioned_queries, n_query_blocks = _partition_into_blocks(
            queries, "query_block", queries_per_block
        )
        query_blocks = (
            partitioned_queries.groupBy("query_block")
            .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
            .withColumn(
                "row_block", expr(f"explode(sequence(0L, {self.n_blocks - 1}))")
            )
        )
        row_blocks = self.blocks.withColumn(
            "query_block", expr(f"explode(sequence(0L, {n_query_blocks - 1}))")
        )
        # Tiles are small but compute-heavy, so set an explicit partition count to stop AQE from
        # coalescing partitions by size.
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        join_keys = ["row_block", "query_block"]
        tiles = row_blocks.repartition(n_partitions, *join_keys).join(
            query_blocks.hint("merge"), join_keys
        )
        candidates = map_partitions(
            tiles,
            partial(_search_batches, k=k, skip_own_id=skip_own_id),
            "query_id bigint, vec_id bigint, score bigint",
        )
        ranked = top_n_per_key(
            candidates, ["query_id"], [desc("score"), "vec_id"], k, position="rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")
