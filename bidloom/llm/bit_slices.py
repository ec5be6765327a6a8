"""Arithmetic on bit-sliced indexes (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

A column of non-negative integers is stored as an array of bit slices, least significant first.
The last axis of a slice is a bitmap of 64-bit words with one bit per row. Any intermediate axes
are batch dimensions, such as attributes or queries, and operations are vectorized over them.
"""

import numpy as np

# Attributes per precomputed subset-sum lookup table. All queries share each table.
_ATTRIBUTES_PER_TABLE = 8


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis from one boolean per row into a bitmap."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the last axis from a bitmap into one boolean per row."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert `values`, whose last axis indexes rows, to bit slices."""
    bit_width = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack(
        [pack_bits((values >> bit & 1).astype(bool)) for bit in range(bit_width)]
    )


def add_in_place(total: np.ndarray, addend: np.ndarray) -> None:
    """Add `addend` to `total` by ripple carry. `addend` must not have more slices than `total`."""
    carry = np.zeros_like(total[0])
    for bit, bit_slice in enumerate(total):
        carry_out = bit_slice & carry
        bit_slice ^= carry
        if bit < len(addend):
            carry_out |= bit_slice & addend[bit]
            bit_slice ^= addend[bit]
        carry = carry_out


def _subset_sums(attributes: np.ndarray) -> np.ndarray:
    """Build a lookup table of all subset sums, where bit `i` of the index selects attribute `i`."""
    bit_width, n_attributes, n_words = attributes.shape
    table = np.zeros(
        (bit_width + (n_attributes - 1).bit_length(), 1 << n_attributes, n_words),
        np.uint64,
    )
    for attribute in range(n_attributes):
        n_subsets = 1 << attribute
        table[:, n_subsets : 2 * n_subsets] = table[:, :n_subsets]
        add_in_place(
            table[:, n_subsets : 2 * n_subsets], attributes[:, attribute, None]
        )
    return table


def weighted_sums(attributes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's weighted sum of the attributes, plus an offset shared by all rows.

    `weights` has one row of integers per query. For each two's complement bit plane, the selected
    attributes are summed and accumulated at that bit position. The sign bit has negative weight,
    so its sum is inverted, which is equivalent to subtracting it from a constant.
    """
    bit_width, n_attributes, n_words = attributes.shape
    n_planes = int(np.maximum(weights, ~weights).max(initial=0)).bit_length() + 1
    bit_width += (n_attributes - 1).bit_length()
    plane_sums = np.zeros((n_planes, bit_width, len(weights), n_words), np.uint64)
    for start in range(0, n_attributes, _ATTRIBUTES_PER_TABLE):
        group = slice(start, start + _ATTRIBUTES_PER_TABLE)
        table = _subset_sums(attributes[:, group])
        for plane in range(n_planes):
            subset_masks = np.packbits(
                weights[:, group] >> plane & 1, axis=1, bitorder="little"
            )
            add_in_place(plane_sums[plane], table.take(subset_masks[:, 0], axis=1))
    np.invert(plane_sums[-1], out=plane_sums[-1])
    total = np.zeros((bit_width + n_planes, len(weights), n_words), np.uint64)
    for plane in range(n_planes):
        add_in_place(total[plane : plane + bit_width + 1], plane_sums[plane])
    return total


def select_top_k_rows(
    scores: np.ndarray, row_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's `k` highest-scoring rows in `row_mask`, as (query indices, row indices).

    Slices are scanned from the most significant down. Candidates with the bit set are all selected
    if they fit in the remaining slots; otherwise, those without it are pruned. Candidates left at
    the end are tied at the cutoff and fill the remaining slots in row order.
    """
    selected = np.zeros_like(row_mask)
    candidates = row_mask
    remaining_slots = np.full(len(row_mask), k)
    for bit_slice in scores[::-1]:
        has_bit = candidates & bit_slice
        count = np.bitwise_count(has_bit).sum(axis=1, dtype=np.int64)
        fits = count <= remaining_slots
        selected[fits] |= has_bit[fits]
        remaining_slots[fits] -= count[fits]
        candidates = np.where(fits[:, None], candidates ^ has_bit, has_bit)
    tied = unpack_bits(candidates)
    selected_ties = tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots[:, None]
    )
    return np.nonzero(unpack_bits(selected) | selected_ties)
