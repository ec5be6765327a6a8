"""NumPy helpers for ragged arrays: many short lists stored as flat values plus offsets."""

import struct

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Compressed array header: dtype and uncompressed size in bytes.
_HEADER_FORMAT = "<3sQ"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer to 64-bit integers. Distinct inputs never collide."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each pair of hashes into a single order-dependent hash."""
    return mix64(left.view(np.uint64) * GOLDEN_GAMMA + right.view(np.uint64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0; uint64 wraps on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sorted_unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:-1])
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unsigned hashes in ascending order, along with their original indices.

    Sorting with the indices packed into the low bits takes half as long as an argsort. A second
    pass reorders the rare hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    sort_indices = packed.view(np.int64)
    sorted_hashes = hashes[sort_indices]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        corrected_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[corrected_order], sort_indices[corrected_order]
    return sorted_hashes, sort_indices


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def find_hashes(sorted_hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Like `find_sorted`, but bucket by leading bits. Expects distinct, uniform hashes."""
    if not len(sorted_hashes):
        return np.full(len(targets), -1)
    low, high = sorted_hashes[0], sorted_hashes[-1]
    shift = np.uint64(
        max(int(high - low).bit_length() - len(sorted_hashes).bit_length(), 0)
    )
    buckets = sorted_hashes - low
    buckets >>= shift
    bucket_offsets = lengths_to_offsets(np.bincount(buckets.view(np.int64)))
    clipped = np.clip(targets, low, high)
    indices = bucket_offsets[((clipped - low) >> shift).view(np.int64)]
    pending = np.flatnonzero(sorted_hashes[indices] < clipped)
    while len(pending):
        indices[pending] = next_indices = indices[pending] + 1
        pending = pending.compress(sorted_hashes[next_indices] < clipped[pending])
    indices[sorted_hashes[indices] != targets] = -1
    return indices


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array. Spark has no unsigned types, so uint64 is viewed as int64."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and offsets, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list to an Arrow binary value, which Spark transfers as opaque bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize all rows of a `to_binary_array` column into one flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def compress(values: np.ndarray) -> bytes:
    """Losslessly compress a large array of doubles or non-negative integers.

    Integers are downcast to the narrowest dtype and byte-shuffled (grouped by byte position),
    since the high bytes tend to be similar even when the low bytes are random.
    """
    data = values
    if values.dtype.kind != "f":
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
        data = values.view(np.uint8).reshape(-1, values.itemsize).T
    header = struct.pack(_HEADER_FORMAT, values.dtype.str.encode(), values.nbytes)
    return header + pa.compress(data.tobytes(), "zstd", asbytes=True)


def decompress(data: bytes) -> np.ndarray:
    """Restore the values encoded by `compress`."""
    dtype_str, size = struct.unpack_from(_HEADER_FORMAT, data)
    dtype = np.dtype(dtype_str.decode())
    payload = memoryview(data)[struct.calcsize(_HEADER_FORMAT) :]
    raw_bytes = np.frombuffer(
        pa.decompress(payload, size, "zstd", asbytes=True), np.uint8
    )
    if dtype.kind != "f":
        raw_bytes = np.stack(
            list(raw_bytes.reshape(dtype.itemsize, -1)), axis=1
        ).ravel()
    return raw_bytes.view(dtype)
