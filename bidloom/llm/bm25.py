"""A BM25 inverted index that evaluates batches of queries with block-max WAND.

WAND is due to Broder et al. (CIKM 2003) and block maxima to Ding and Suel (SIGIR 2011). Blocks are
entry ID ranges shared by all terms, so a query can prune whole blocks before advancing any
cursor (Dimopoulos, Nepomnyachiy and Suel, SIGIR 2013).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from bidloom.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

_CURSORS_PER_PASS = 256 * 1024
# Upper bounds and scores are summed in different orders; rounding error must not drop a hit.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CollectionStats:
    """Statistics across all shards. `having` holds document frequencies for the sorted `terms`."""

    n_entries: int
    mean_length: float
    terms: np.ndarray
    having: np.ndarray


class Bm25Index:
    """An inverted index built from a flat array of word hashes and per-entry offsets.

    A query is a set of terms. Its BM25 score for an entry is normalized by the entry's score
    against itself, so one threshold works for both short and long entries. If the index is a shard
    of a larger `collection`, scores match those of a single index over the whole collection.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 8,
        collection: CollectionStats | None = None,
    ):
        lengths = np.diff(offsets)
        self.n_entries = len(lengths)
        self._n_blocks = -(-len(lengths) // block_size)
        self.terms, term_ids = np.unique(hashes, return_inverse=True)
        posting_keys = term_ids * len(lengths) + get_parent_indices(offsets)
        self._postings, term_freqs = np.unique(posting_keys, return_counts=True)
        term_ids, self._entries = np.divmod(self._postings, len(lengths))

        if collection is None:
            collection = CollectionStats(
                len(lengths), lengths.mean(), self.terms, np.bincount(term_ids)
            )
        doc_freqs = collection.having[find_sorted(collection.terms, self.terms)][
            term_ids
        ]
        idf = np.log(1 + (collection.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = k1 * (1 - b + b * lengths[self._entries] / collection.mean_length)
        weights = idf * term_freqs * (k1 + 1) / (term_freqs + length_norm)
        self._weights = weights / np.bincount(self._entries, weights)[self._entries]

        # A run is the segment of a term's posting list that falls within one block.
        block_ids = self._entries // block_size
        self._runs = find_run_offsets(term_ids * self._n_blocks + block_ids)
        self._run_blocks = block_ids[self._runs[:-1]]
        self._run_maxima = np.maximum.reduceat(self._weights, self._runs[:-1])
        self._n_runs = np.bincount(term_ids[self._runs[:-1]])
        self._first_run = lengths_to_offsets(self._n_runs)

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or -1 if it is out of vocabulary."""
        return find_sorted(self.terms, hashes)

    def scores(self, term_ids: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        """Score one query of distinct terms against each of `entry_ids`, with no threshold."""
        positions = find_sorted(
            self._postings, term_ids[:, None] * self.n_entries + entry_ids
        )
        return np.where(positions >= 0, self._weights[positions], 0).sum(axis=0)

    def search(
        self, term_ids: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield (queries, entries, scores) at or above `threshold` for queries of distinct terms."""
        threshold -= _ROUNDING_TOLERANCE
        cumulative_cost = lengths_to_offsets(
            segment_sums(self._n_runs[term_ids], offsets) + self._n_blocks
        )
        for start, end in pairwise(
            find_run_offsets(cumulative_cost[:-1] // _CURSORS_PER_PASS)
        ):
            query_terms = term_ids[offsets[start] : offsets[end]]
            n_runs = self._n_runs[query_terms]
            runs = concat_ranges(self._first_run[query_terms], n_runs)
            # Search a (query, block) pair only if the sum of its block maxima meets the threshold.
            query_blocks = np.repeat(
                get_parent_indices(offsets[start : end + 1]) * self._n_blocks, n_runs
            )
            query_blocks += self._run_blocks[runs]
            active = np.flatnonzero(
                (np.bincount(query_blocks, self._run_maxima[runs]) >= threshold)[
                    query_blocks
                ]
            )
            for hit_query_blocks, entry_ids, scores in self._wand(
                query_blocks[active], runs[active], threshold
            ):
                yield start + hit_query_blocks // self._n_blocks, entry_ids, scores

    def _wand(
        self, query_blocks: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND over all (query, block) pairs in lockstep, with one cursor per run.

        The pivot is the first entry at which the cumulative upper bound meets the threshold. If all
        preceding cursors point to it, it is scored and they advance; otherwise they skip to it.
        """
        cursors = self._runs[runs]
        while len(query_blocks):
            order = np.argsort(query_blocks * self.n_entries + self._entries[cursors])
            query_blocks = query_blocks[order]
            runs = runs[order]
            cursors = cursors[order]
            entry_ids = self._entries[cursors]
            group_offsets = find_run_offsets(query_blocks)
            group_starts = group_offsets[:-1]
            group_ids = get_parent_indices(group_offsets)

            upper_bounds = np.append(0, np.cumsum(self._run_maxima[runs]))
            meets_threshold = (
                upper_bounds[1:] - upper_bounds[group_starts][group_ids]
                >= threshold - _ROUNDING_TOLERANCE
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entry_ids, self.n_entries), group_starts
            )
            is_aligned = entry_ids[group_starts] == pivots
            at_pivot = np.flatnonzero(
                is_aligned[group_ids] & (entry_ids == pivots[group_ids])
            )
            scores = np.bincount(
                group_ids[at_pivot], self._weights[cursors[at_pivot]], len(group_starts)
            )
            is_hit = is_aligned & (scores >= threshold)
            yield query_blocks[group_starts[is_hit]], pivots[is_hit], scores[is_hit]

            skip_distances = (pivots + is_aligned)[group_ids] - entry_ids
            to_advance = np.flatnonzero(skip_distances > 0)
            targets = self._postings[cursors[to_advance]] + skip_distances[to_advance]
            cursors[to_advance] = np.searchsorted(self._postings, targets)
            is_active = cursors < self._runs[runs + 1]
            query_blocks = query_blocks[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]
