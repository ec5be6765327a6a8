"""Detect license names and modified license notices with one word-level suffix automaton."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_sort,
    array_union,
    coalesce,
    lit,
    size,
    when,
)

from bidloom.llm.arrays import find_sorted
from bidloom.llm.frames import Columns, map_slices, select_texts
from bidloom.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from bidloom.llm.suffix_automaton import ROOT, SuffixAutomaton
from bidloom.llm.words import ALPHANUMERIC, Words

Templates = Sequence[tuple[str, str]]

_FINDINGS_SCHEMA = """doc_id bigint, n_words bigint, mentions array<struct<label: string, start: bigint>>,
    spans array<struct<label: string, start: bigint, end: bigint, template_start: int,
        template_end: int, coverage: double>>"""


@dataclass
class _Chain:
    """A sequence of matches that occur in the same order in a text and in one template."""

    template: int
    start: int
    end: int
    template_start: int
    template_end: int
    covered: int

    def gain(self, match: "_Chain", max_gap: int) -> int:
        """Return how many more words `match` would cover, or 0 if it cannot extend the chain."""
        if (
            max(match.start - self.end, match.template_start - self.template_end)
            > max_gap
        ):
            return 0
        extension = min(match.end - self.end, match.template_end - self.template_end)
        return max(0, min(match.covered, extension))


def _chain_matches(matches: list[_Chain], max_gap: int) -> list[_Chain]:
    """Return the highest-coverage chain ending at each match. `matches` must be sorted by end."""
    chains: list[_Chain] = []
    for match in matches:
        best = match
        for chain in reversed(chains):
            if chain.end < match.start - max_gap:
                break
            gain = chain.gain(match, max_gap) if chain.template == match.template else 0
            if gain and chain.covered + gain > best.covered:
                start = chain.start
                template_start = chain.template_start
                bounds = match.end, template_start, match.template_end
                best = _Chain(match.template, start, *bounds, chain.covered + gain)
        chains.append(best)
    return chains


class LicenseScanner:
    """Detects license `names` by full match and `notices` by approximate match.

    Runs of at least `min_match` words of a notice are chained across gaps of up to `max_gap` words.
    A chain is reported if it covers at least `min_coverage` of its notice and better chains overlap
    less than half of it.
    """

    def __init__(
        self,
        names: Templates = LICENSE_NAMES,
        notices: Templates = LICENSE_NOTICES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.3,
    ):
        self.n_names = len(names)
        self.labels = [label for label, _ in (*names, *notices)]
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        texts = pa.array([text for _, text in (*names, *notices)], pa.string())
        words = Words.of(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        templates = [
            encoded.indices[a:b].to_pylist() for a, b in pairwise(words.offsets)
        ]
        self.lengths = [len(template) for template in templates]
        if min([min_match, *self.lengths]) < 2:
            raise ValueError(
                "A name, a notice and a match each need at least two words."
            )
        self.automaton = SuffixAutomaton(templates)
        self.word_pairs = np.unique(
            [a << 32 | b for template in templates for a, b in pairwise(template)]
        )

    def _runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the word runs that could contain a match, as (text index, word offset, symbols).

        No match can span a bigram that occurs in no template, so nearly all of a typical text is
        skipped without running the automaton.
        """
        vocab_indices = pc.index_in(words.strings(), self.vocabulary).fill_null(-1)
        symbols = vocab_indices.to_numpy().astype(np.int64)
        bigram_starts = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
        continues_run = np.zeros(len(symbols) + 1, bool)
        continues_run[bigram_starts + 1] = (
            find_sorted(
                self.word_pairs,
                symbols[bigram_starts] << 32 | symbols[bigram_starts + 1],
            )
            >= 0
        )
        continues_run[words.offsets] = False
        starts, last_indices = (
            np.flatnonzero(continues_run[1:] != continues_run[:-1]).reshape(-1, 2).T
        )
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        for text_idx, start, last in zip(
            text_indices.tolist(), starts.tolist(), last_indices.tolist()
        ):
            yield text_idx, start - int(words.offsets[text_idx]), symbols[
                start : last + 1
            ].tolist()

    def _matches(self, offset: int, symbols: list[int]) -> Iterator[_Chain]:
        """Yield a run's full name matches and maximal notice matches of `min_match`+ words."""
        statistics = [*self.automaton.matching_statistics(symbols), (ROOT, 0)]
        for end, ((state, length), (_, next_length)) in enumerate(
            pairwise(statistics), offset + 1
        ):
            for template in self.automaton.completed[state]:
                if (
                    template < self.n_names
                    and (name_length := self.lengths[template]) <= length
                ):
                    yield _Chain(
                        template, end - name_length, end, 0, name_length, name_length
                    )
            if length >= max(self.min_match, next_length):
                for template, template_end in self.automaton.ends[state]:
                    if template >= self.n_names:
                        yield _Chain(
                            template,
                            end - length,
                            end,
                            template_end - length,
                            template_end,
                            length,
                        )

    def _spans(self, matches: list[_Chain]) -> list[dict]:
        def coverage(chain: _Chain) -> float:
            return chain.covered / self.lengths[chain.template]

        chains = [
            c
            for c in _chain_matches(matches, self.max_gap)
            if coverage(c) >= self.min_coverage
        ]
        spans, covered_positions = [], set()
        for chain in sorted(
            chains, key=lambda chain: (-chain.covered, -coverage(chain))
        ):
            positions = range(chain.start, chain.end)
            if 2 * len(covered_positions.intersection(positions)) < len(positions):
                covered_positions.update(positions)
                label = self.labels[chain.template]
                spans.append(
                    vars(chain) | {"label": label, "coverage": coverage(chain)}
                )
        return sorted(spans, key=lambda span: span["start"])

    def _findings(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"], ALPHANUMERIC)
        mentions = defaultdict(list)
        matches = defaultdict(list)
        for text_idx, offset, symbols in self._runs(words):
            for match in self._matches(offset, symbols):
                if match.template < self.n_names:
                    mentions[text_idx].append(
                        (self.labels[match.template], match.start)
                    )
                else:
                    matches[text_idx].append(match)
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "mentions": [mentions[text_idx] for text_idx in range(len(batch))],
            "spans": [self._spans(matches[text_idx]) for text_idx in range(len(batch))],
        }

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return one row of findings per input row, even for duplicate or null IDs. No shuffle.

        Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0.
        `mentions` holds the label and start position of each name. `spans` holds each notice's word
        range (end-exclusive) in the text and in its template, and the fraction of the template it
        covers. `labels` holds the sorted distinct labels of both. `score` is 0 with no findings,
        0.5 for names only, and rises to 1 with the best notice's coverage. An empty or null text
        has no findings.
        """
        labels = array_sort(array_union("mentions.label", "spans.label"))
        max_coverage = coalesce(array_max("spans.coverage"), lit(0.0))
        return (
            map_slices(select_texts(docs), self._findings, _FINDINGS_SCHEMA)
            .withColumn("labels", labels)
            .withColumn(
                "score", when(size("labels") > 0, (1 + max_coverage) / 2).otherwise(0.0)
            )
        )
