"""Token ids stored in raw binary shards, with a minimal perfect hash index keyed by `doc_id`.

    manifest.json          id dtype, bucket count and shard start offsets; written last
    shards/<number>.bin    raw little-endian token ids, globally ordered by ascending `doc_id`
    index/<bucket>.mph     key count, pilot values, then one slot per key

A slot holds the key's fingerprint, shard, offset and length. The fingerprint is a bijective hash
of the key, so looking up a missing document never returns a false positive.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from bidloom.llm import perfect_hash
from bidloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flat,
    mix64,
    lengths_to_offsets,
    find_run_offsets,
)
from bidloom.llm.byte_bpe import ByteBpeTokenizer
from bidloom.llm.frames import (
    Columns,
    select_valid_utf8_texts,
    map_partitions,
    deduplicate_by_id,
    slices,
)
from bidloom.runtime import eager_shuffle_cleanup
from bidloom.sources.drop_folders import resolve_filesystem
from bidloom.sources.files import (
    qualify_path,
    list_names,
    read_text_file,
    scratch_folder,
    write_note,
    write_table,
)

_COUNT_DTYPE = np.dtype("<i8")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens int"

# Larger batches have a higher share of duplicate words, which are encoded only once per batch.
_ENCODE_BYTES = 24 * 1024**2
_TOKENS_PER_READ = 1024**2


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. An existing file is kept, since task retries write identical bytes."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            yield file
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            filesystem.move(temp_path, path)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


def _open_input(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, base_offset: int, start: int, count: int
) -> np.ndarray:
    """Read `count` values from index `start` of the array stored at byte `base_offset`."""
    itemsize = dtype.itemsize
    return np.frombuffer(
        file.read_at(int(count) * itemsize, base_offset + int(start) * itemsize),
        dtype,
        count,
    )


def _gather(
    file: pa.NativeFile, dtype: np.dtype, base_offset: int, indices: np.ndarray
) -> np.ndarray:
    """Return a stored array's values at `indices`, in one read of the smallest covering range."""
    start = indices.min()
    return _read_array(file, dtype, base_offset, start, indices.max() + 1 - start)[
        indices - start
    ]


def _get_buckets(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(fingerprints) % np.uint64(n_buckets)).view(np.int64)


def _with_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    def assign_buckets(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_get_buckets(mix64(doc_ids.to_numpy()), n_buckets))

    return df.withColumn("bucket", arrow_udf(assign_buckets, "bigint")("doc_id"))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: ByteBpeTokenizer,
    end_id: int,
    id_type: str,
) -> Iterator[Columns]:
    chunks = slices(batches, _ENCODE_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _open_atomic_output(f"{folder}/shards/{shard:08d}.bin") as file:
        for batch in chain([first_chunk], chunks):
            ids, offsets = flat(encoder.encode(batch["text"]))
            file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
            offsets += tokens_written + np.arange(len(offsets))
            tokens_written = offsets[-1]
            yield {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard),
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
            }


def _write_index(locations: DataFrame, folder: str, n_buckets: int) -> None:
    def write_bucket(table: pa.Table) -> pa.Table:
        fingerprints = mix64(table["doc_id"].to_numpy())
        n_keys = len(table)
        pilots = perfect_hash.build_pilots(fingerprints)
        key_pilots = pilots[perfect_hash.get_pilot_indices(fingerprints, n_keys)]
        slot_indices = perfect_hash.get_slots(fingerprints, key_pilots, n_keys)
        slots = np.zeros(n_keys, _SLOT_DTYPE)
        slots["fingerprint"][slot_indices] = fingerprints
        for name in _SLOT_DTYPE.names[1:]:
            slots[name][slot_indices] = table[name].to_numpy()
        with _open_atomic_output(
            f"{folder}/index/{table['bucket'][0].as_py():08d}.mph"
        ) as file:
            for section in (np.array([n_keys], _COUNT_DTYPE), pilots, slots):
                file.write(section.tobytes())
        return table.select(["bucket"])[:1]

    written_buckets = (
        _with_bucket(locations, n_buckets)
        .groupBy("bucket")
        .applyInArrow(write_bucket, "bucket bigint")
    )
    written_buckets.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. `shard_starts` holds the global token offset of each shard."""

    folder: str
    id_type: str
    n_buckets: int
    shard_starts: list[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: ByteBpeTokenizer,
        folder: str,
        end_id: int,
        keys_per_bucket: int = 100_000,
    ) -> "TokenStore":
        """Tokenize each text, append `end_id`, and write the store to `folder`, which must be empty.

        An empty or null text is stored as just `end_id`. Rows with a null `doc_id` are dropped, and
        duplicate ids keep the lexicographically smallest text. Each task writes either one shard or
        a set of index buckets.
        """
        spark = docs.sparkSession
        folder = qualify_path(spark, folder)
        if list_names(spark, folder):
            raise FileExistsError(f"{folder} is not empty.")
        id_type = "<u2" if max(encoder.n_ids - 1, end_id) < 2**16 else "<u4"
        partitioned_docs = deduplicate_by_id(
            select_valid_utf8_texts(docs)
        ).repartitionByRange("doc_id")
        write_shard = partial(
            _write_shard, folder=folder, encoder=encoder, end_id=end_id, id_type=id_type
        )
        locations = map_partitions(
            partitioned_docs.sortWithinPartitions("doc_id"),
            write_shard,
            _LOCATION_SCHEMA,
        )

        with scratch_folder(spark) as scratch_dir, eager_shuffle_cleanup(spark):
            locations = write_table(locations, f"{scratch_dir}/places")
            shard_stats = (
                locations.groupBy("shard")
                .agg(F.count("*"), F.sum("n_tokens"))
                .collect()
            )
            n_buckets = -(
                -sum(n_docs for _, n_docs, _ in shard_stats) // keys_per_bucket
            )
            _write_index(locations, folder, n_buckets)

        sizes = {shard: n_tokens for shard, _, n_tokens in shard_stats}
        shard_starts = lengths_to_offsets(
            [sizes.get(shard, 0) for shard in range(max(sizes, default=0) + 1)]
        )
        manifest = {
            "id_type": id_type,
            "n_buckets": n_buckets,
            "shard_starts": shard_starts.tolist(),
        }
        write_note(spark, f"{folder}/manifest.json", json.dumps(manifest))
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the store in `folder`. Raises if an incomplete write left it without a manifest."""
        manifest = json.loads(read_text_file(spark, f"{folder}/manifest.json"))
        return cls(qualify_path(spark, folder), **manifest)

    def _slots(self, bucket: int, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `doc_ids` in an index bucket and return the matching ids and their slots."""
        fingerprints = mix64(doc_ids)
        with _open_input(f"{self.folder}/index/{bucket:08d}.mph") as file:
            n_keys, base_offset = (
                int(_read_array(file, _COUNT_DTYPE, 0, 0, 1)[0]),
                _COUNT_DTYPE.itemsize,
            )
            pilot_indices = perfect_hash.get_pilot_indices(fingerprints, n_keys)
            pilots = _gather(file, perfect_hash.PILOT_DTYPE, base_offset, pilot_indices)
            base_offset += (
                perfect_hash.pilot_count(n_keys) * perfect_hash.PILOT_DTYPE.itemsize
            )
            slots = _gather(
                file,
                _SLOT_DTYPE,
                base_offset,
                perfect_hash.get_slots(fingerprints, pilots, n_keys),
            )
        is_match = slots["fingerprint"] == fingerprints
        return doc_ids[is_match], slots[is_match]

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        with _open_input(f"{self.folder}/shards/{shard:08d}.bin") as file:
            return _read_array(file, np.dtype(self.id_type), 0, offset, count)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store.

        Takes at most four small reads regardless of store size, and does not require Spark.
        """
        if not self.n_buckets:
            return None
        doc_ids = np.array([doc_id], np.int64)
        _, slots = self._slots(_get_buckets(mix64(doc_ids), self.n_buckets)[0], doc_ids)
        return (
            self._ids(*slots[["shard", "offset", "n_tokens"]][0])
            if len(slots)
            else None
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            buckets = batch["bucket"].to_numpy()
            for start, end in pairwise(find_run_offsets(buckets)):
                matched_ids, slots = self._slots(buckets[start], doc_ids[start:end])
                yield {"doc_id": matched_ids} | {
                    name: slots[name].copy() for name in _SLOT_DTYPE.names[1:]
                }

    def _payloads(
        self, batches: Iterator[pa.RecordBatch], as_bytes: bool
    ) -> Iterator[Columns]:
        """Read the token ids at each location, coalescing reads of adjacent documents in a shard."""
        for batch in batches:
            doc_ids, shards, offsets, lengths = (
                column.to_numpy() for column in batch.columns
            )
            batch_offsets = lengths_to_offsets(lengths)[:-1]
            runs = (
                find_run_offsets(v)
                for v in (
                    shards,
                    offsets - batch_offsets,
                    batch_offsets // _TOKENS_PER_READ,
                )
            )
            for start, end in pairwise(np.unique(np.concatenate(list(runs)))):
                doc_offsets = lengths_to_offsets(lengths[start:end])
                ids = self._ids(shards[start], offsets[start], doc_offsets[-1]).astype(
                    "<i4"
                )
                yield {
                    "doc_id": doc_ids[start:end],
                    "start": self.shard_starts[shards[start]] + offsets[start:end],
                    "n_tokens": lengths[start:end],
                    "ids": (
                        to_binary_array(ids, doc_offsets)
                        if as_bytes
                        else to_list_array(ids, doc_offsets)
                    ),
                }

    def fetch(self, keys: DataFrame, as_bytes: bool = False) -> DataFrame:
        """Fetch the tokens of each distinct `doc_id` in `keys` via the index, skipping missing ids.

        Returns `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`, which
        is an array or, with `as_bytes`, a binary value of little-endian 32-bit integers.
        """
        lookup_keys = keys.select(col("doc_id").cast("bigint")).dropna().distinct()
        lookup_keys = _with_bucket(
            lookup_keys.filter(lit(self.n_buckets > 0)), self.n_buckets
        )
        keys_by_bucket = lookup_keys.repartition("bucket").sortWithinPartitions(
            "bucket"
        )
        # Location rows are tiny relative to the tokens they point to, so set an explicit partition
        # count to stop AQE from coalescing partitions by size.
        locations = (
            map_partitions(keys_by_bucket, self._locate, _LOCATION_SCHEMA)
            .repartition(len(self.shard_starts), "shard")
            .sortWithinPartitions("shard", "offset")
        )
        ids_sql_type = "binary" if as_bytes else "array<int>"
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_sql_type}"
        return map_partitions(
            locations, partial(self._payloads, as_bytes=as_bytes), schema
        )
