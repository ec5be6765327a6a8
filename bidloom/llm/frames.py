"""Apply vectorized Python functions to DataFrame texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidloom.llm.arrays import lengths_to_offsets, find_run_offsets
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.ordering import first_per_key

# Arrays derived from this much text fit in the CPU cache. A single longer text is never split.
SLICE_BYTES = 512 * 1024
_ROW_BYTES = 64

Columns = Mapping[str, np.ndarray | pa.Array | list]


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types the operators expect."""
    return docs_df.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def select_valid_utf8_texts(docs_df: DataFrame) -> DataFrame:
    """Like `select_texts`, but replace invalid UTF-8 with U+FFFD for operators that decode text."""
    return select_texts(docs_df).withColumn("text", make_valid_utf8("text"))


def _get_slice_boundaries(texts: pa.Array, max_bytes: int) -> list[int]:
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    return find_run_offsets(lengths_to_offsets(row_sizes)[:-1] // max_bytes).tolist()


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices of at most `max_bytes` of `text`, plus up to one extra row."""
    for batch in batches:
        for start, end in pairwise(_get_slice_boundaries(batch["text"], max_bytes)):
            yield batch.slice(start, end - start)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in `schema`, using its order and types."""
    return pa.RecordBatch.from_pydict(columns, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Like `mapInArrow`, for a function that yields mappings of column names to values."""
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (to_record_batch(columns, schema) for columns in func(batches))
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, ddl)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each size-bounded slice of `df`, which must have a `text` column."""
    return map_partitions(
        df, lambda batches: map(func, slices(batches, max_bytes)), ddl
    )


def make_text_udf(
    func: Callable[[pa.Array], Columns], ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct per text, so other columns stay in the JVM."""
    schema = ddl_to_arrow_schema(ddl)

    def process_texts(texts: pa.Array) -> pa.Array:
        texts = pa.chunked_array(texts).combine_chunks()
        results = [
            func(texts[start:end])
            for start, end in pairwise(_get_slice_boundaries(texts, SLICE_BYTES))
        ]
        structs = [
            to_record_batch(result, schema).to_struct_array() for result in results
        ]
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    # Mark as nondeterministic, or Spark re-evaluates the UDF in each filter and projection using it.
    return arrow_udf(process_texts, ddl).asNondeterministic()


def anti_join(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return rows whose keys are not in `excluded_df`, broadcast if small to avoid shuffling text."""
    return lookup(
        df,
        broadcast_if_small(excluded_df.select(*keys)),
        keys,
        "anti",
        nulls_match=True,
    )


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by `doc_id`, keeping the row whose `text` sorts first."""
    docs_df = docs_df.where("doc_id IS NOT NULL")
    duplicate_ids_df = (
        docs_df.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .drop("count")
    )
    if duplicate_ids_df.isEmpty():
        return docs_df
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df)
    duplicates_df = docs_df.join(duplicate_ids_df, "doc_id", "semi").select(
        struct("*").alias("row")
    )
    order_by = [col("row.text").asc_nulls_last(), col("row").cast("string")]
    deduplicated_df = first_per_key(duplicates_df, ["row.doc_id"], order_by).select(
        "row.*"
    )
    return docs_df.join(duplicate_ids_df, "doc_id", "anti").unionByName(deduplicated_df)
