"""Global ordering of word shingles, rarest first, split into fragments of equal total frequency."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidloom.llm.arrays import (
    to_list_array,
    flat,
    lengths_to_offsets,
    sorted_unique_per_list,
)
from bidloom.llm.frames import Columns, map_partitions, slices
from bidloom.llm.words import Words, hash_shingles

_NUM_STRIPES = 256
_STRIPE_SCHEMA = "stripe int, counts array<bigint>"


def _shingle_texts(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return hash_shingles(words.hashes(), words.offsets, size)


def _count_bucket_frequencies(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """Sum shingle document frequencies per bucket, keyed by the top `bits` bits of the hash."""
    stripe_width = (1 << bits) // _NUM_STRIPES

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in slices(batches):
            hashes, _ = sorted_unique_per_list(*_shingle_texts(batch["text"], size))
            np.add.at(counts, (hashes >> np.uint64(64 - bits)).view(np.int64), 1)
        if counts.any():
            stripes = np.arange(_NUM_STRIPES + 1)
            yield {
                "stripe": stripes[:-1],
                "counts": to_list_array(counts, stripes * stripe_width),
            }

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = flat(batch["counts"])[0].reshape(-1, stripe_width)
            for stripe, counts in zip(batch["stripe"].to_pylist(), rows):
                totals[stripe] = totals.get(stripe, 0) + counts
        yield {"stripe": list(totals), "counts": list(totals.values())}

    partial_counts = map_partitions(
        docs.select("text"), count_partition, _STRIPE_SCHEMA
    )
    total_counts = map_partitions(
        partial_counts.repartition("stripe"), merge_counts, _STRIPE_SCHEMA
    ).toArrow()
    counts = np.zeros((_NUM_STRIPES, stripe_width), np.int64)
    counts[total_counts["stripe"].to_numpy()] = flat(total_counts["counts"])[0].reshape(
        -1, stripe_width
    )
    return counts.ravel()


@dataclass(frozen=True)
class ShingleOrder:
    """Maps each shingle to a 64-bit sort key.

    Shingles are counted in buckets keyed by the top `bits` bits of their hash, so the rank table
    has a fixed size. Replacing those bits with the bucket's rank maps hashes one-to-one to sort
    keys. Bucket collisions overestimate frequencies, which affects performance but not results.
    """

    size: int
    bits: int
    ranks: np.ndarray
    pivots: np.ndarray

    @classmethod
    def count(
        cls, docs: DataFrame, size: int, fragments: int, bits: int
    ) -> "ShingleOrder":
        """Order the `size`-word shingles by their document frequency in `docs`."""
        counts = _count_bucket_frequencies(docs, size, bits)
        sorted_buckets = np.argsort(counts, kind="stable")
        ranks = np.empty(len(sorted_buckets), np.uint32)
        ranks[sorted_buckets] = np.arange(len(sorted_buckets))
        cum_counts = lengths_to_offsets(counts[sorted_buckets])
        pivot_ranks = np.searchsorted(
            cum_counts[1:], cum_counts[-1] * np.arange(1, fragments) / fragments
        )
        return cls(
            size, bits, ranks, pivot_ranks.astype(np.uint64) << np.uint64(64 - bits)
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle sort keys in ascending order, with list offsets."""
        hashes, offsets = _shingle_texts(texts, self.size)
        shift = np.uint64(64 - self.bits)
        buckets = hashes >> shift
        return sorted_unique_per_list(
            hashes ^ ((buckets ^ self.ranks[buckets.view(np.int64)]) << shift), offsets
        )

    def fragments(self, sort_keys: np.ndarray) -> np.ndarray:
        """Return the fragment index of each sort key."""
        return np.searchsorted(self.pivots, sort_keys, side="right")
