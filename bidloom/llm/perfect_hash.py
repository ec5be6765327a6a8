"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into small buckets, each with a pilot. A non-negative pilot seeds a hash that maps
the bucket's keys to collision-free slots. A negative pilot directly encodes the slot of a singleton
bucket. `n` keys therefore occupy exactly slots 0 to `n` - 1, using about 16 bits per key.
"""

import numpy as np

from bidloom.llm.arrays import combine_hashes, lengths_to_offsets

PILOT_DTYPE = np.dtype("<i4")


def pilot_count(n_keys: int) -> int:
    """Return the number of pilots (one per bucket) for `n_keys` keys."""
    return n_keys // 2 + 1


def get_pilot_indices(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the index of each key's pilot."""
    return (hashes % np.uint64(pilot_count(n_keys))).view(np.int64)


def get_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. An unknown key maps to another key's slot."""
    pilots = pilots.astype(np.int64)
    hashed_slots = (combine_hashes(hashes, pilots) % np.uint64(n_keys)).view(np.int64)
    return np.where(pilots < 0, ~pilots, hashed_slots)


def build_pilots(hashes: np.ndarray) -> np.ndarray:
    """Build the pilot table for distinct, uniformly distributed 64-bit keys.

    The largest buckets are placed first, while most slots are free. All buckets of the same size
    try a seed together, and keep it unless they collide with an occupied slot or with each other.
    """
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("The keys of a perfect hash must be distinct.")
    buckets = get_pilot_indices(hashes, n_keys)
    sizes = np.bincount(buckets, minlength=pilot_count(n_keys))
    hashes_by_bucket = hashes[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pending_hashes = hashes_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = get_slots(pending_hashes, pilots[pending, None], n_keys)
            _, inverse, counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            placed = (
                ~occupied[slots] & (counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            occupied[slots[placed]] = True
            pending = pending[~placed]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
