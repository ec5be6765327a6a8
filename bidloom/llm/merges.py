"""Vectorized byte-pair encoding (BPE) merges over a flat symbol array holding many words."""

import heapq
from collections.abc import Mapping

import numpy as np

from bidloom.llm.arrays import find_sorted, lengths_to_offsets, concat_ranges

_NO_RANK = 2**30
# The vectorized path needs one round per merge, so its cost is quadratic in word length.
_LONG_WORD = 256


class MergeTable:
    """BPE rules mapping each symbol pair to its rank (lowest merges first) and merged symbol."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        pairs = sorted(rules)
        self._pairs = np.array([left << 32 | right for left, right in pairs], np.int64)
        # The last entry is a sentinel for pairs that have no merge rule.
        self._ranks, self._results = np.array(
            [*map(rules.get, pairs), (_NO_RANK, -1)]
        ).T.copy()

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return find_sorted(self._pairs, left << 32 | right)

    def _in_rounds(
        self, merged: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge each word's leftmost lowest-rank pair per round, dropping finished words."""
        source_indices = concat_ranges(starts, lengths)
        symbols = merged[source_indices]
        offsets = lengths_to_offsets(lengths)
        merged[source_indices] = -1
        # Cache the rule for each adjacent pair; only pairs next to a merge are looked up again.
        rules = self._rules(symbols, np.roll(symbols, -1))
        while len(lengths):
            rules[offsets[1:] - 1] = -1
            priorities = self._ranks[rules] << 32 | np.arange(len(rules))
            best = np.minimum.reduceat(priorities, offsets[:-1])
            has_merge = best >> 32 < _NO_RANK
            keep_mask = np.repeat(has_merge, lengths)
            merged[source_indices[~keep_mask]] = symbols[~keep_mask]

            positions = best[has_merge] & 0xFFFFFFFF
            symbols[positions] = self._results[rules[positions]]
            keep_mask[positions + 1] = False
            active = np.flatnonzero(keep_mask)
            symbols = symbols[active]
            rules = rules[active]
            source_indices = source_indices[active]
            local_pos = positions - offsets[:-1][has_merge]
            lengths = lengths[has_merge] - 1
            offsets = lengths_to_offsets(lengths)

            positions = offsets[:-1] + local_pos
            left = np.concatenate(
                [positions[local_pos > 0] - 1, positions[local_pos < lengths - 1]]
            )
            rules[left] = self._rules(symbols[left], symbols[left + 1])

    def _with_heap(
        self, symbols: list[int], rules: Mapping[int, tuple[int, int]]
    ) -> list[int]:
        """Apply the merge rules to a single long word in O(n log n) time using a heap."""
        end = len(symbols)
        next_index = list(range(1, end + 1))
        prev_index = list(range(-1, end))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_index[left] < end:
                pair = symbols[left] << 32 | symbols[next_index[left]]
                if pair in rules:
                    heapq.heappush(heap, (rules[pair][0], left, pair))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_index[left]
            if right < end and symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = rules[pair][1], -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge pairs within each word until no rule applies. Words must be non-empty.

        A merged symbol is stored at its first component's position; the others are set to -1.
        """
        merged = symbols.astype(np.int64)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        is_long = lengths > _LONG_WORD
        self._in_rounds(merged, starts[~is_long], lengths[~is_long])
        if is_long.any():
            rule_values = zip(self._ranks.tolist(), self._results.tolist())
            rules = dict(zip(self._pairs.tolist(), rule_values))
            for start, end in zip(starts[is_long], offsets[1:][is_long]):
                merged[start:end] = self._with_heap(merged[start:end].tolist(), rules)
        return merged
