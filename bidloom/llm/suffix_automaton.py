"""Generalised suffix automaton (Blumer et al., 1987) for matching substrings of multiple sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings with the same end positions.

    `ends[state]` lists those positions as (sequence index, exclusive end offset), and
    `completed[state]` lists the sequences that are suffixes of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.edges: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.link]
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state != ROOT:
                    self.ends[state].append((sequence_index, end))
                    state = self.link[state]

        self.completed: list[list[int]] = [[] for _ in self.link]
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            length = self.longest[state]
            full_matches = [
                i for i, end in self.ends[state] if end == len(sequences[i]) == length
            ]
            self.completed[state] = full_matches + self.completed[self.link[state]]

    def _add_state(
        self, edges: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.edges.append(edges)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is `state`'s plus `symbol`, cloning if needed."""
        target = self.edges[state][symbol]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.edges[target]), self.link[target], length)
        self.link[target] = clone
        while state >= ROOT and self.edges[state].get(symbol) == target:
            self.edges[state][symbol] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.edges[state]:
            return self._solid_target(state, symbol)
        new_state = self._add_state({}, ROOT, self.longest[state] + 1)
        while state >= ROOT and symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._solid_target(state, symbol)
        return new_state

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest substring match ending at each symbol."""
        edges = self.edges
        link = self.link
        longest = self.longest
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in edges[state]:
                state = link[state]
                length = longest[state]
            if symbol in edges[state]:
                state, length = edges[state][symbol], length + 1
            yield state, length
