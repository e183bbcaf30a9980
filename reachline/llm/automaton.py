"""A generalised suffix automaton (Blumer et al., 1987) that matches any substring of the indexed token sequences."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Suffix automaton over sequences of integer token IDs.

    A state represents substrings with the same end positions; ``lengths`` stores the length of the longest one.
    A *window* is an n-gram of ``window`` tokens, or an entire sequence if it is shorter. Each state is linked to the
    sequences that have a window among its suffixes, so the sequences for a match can be looked up directly.
    """

    def __init__(self, sequences: Iterable[list[int]], window: int):
        self.window = window
        self.moves = [{}]
        self.links = [-1]
        self.lengths = [0]
        sequences = list(sequences)
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._append(state, token)
        self._index_windows(sequences)

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def windows_ending(self, state: int, length: int) -> Iterator[int]:
        """Yield the ``windows`` key of each window that is a suffix of the match, longest first."""
        state = self._nearest_window[state]
        while state:
            if self.windows[state][0] <= length:
                yield state
            state = self._nearest_window[self.links[state]]

    def _append(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._state_after(last, token)
        state = self._add_state({}, 0, self.lengths[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = state
            last = self.links[last]
        if last >= 0:
            self.links[state] = self._state_after(last, token)
        return state

    def _state_after(self, prev_state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``prev_state`` plus ``token``, cloning if needed."""
        state = self.moves[prev_state][token]
        if self.lengths[state] == self.lengths[prev_state] + 1:
            return state
        clone = self._add_state(
            dict(self.moves[state]), self.links[state], self.lengths[prev_state] + 1
        )
        self.links[state] = clone
        while prev_state >= 0 and self.moves[prev_state].get(token) == state:
            self.moves[prev_state][token] = clone
            prev_state = self.links[prev_state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _index_windows(self, sequences: list[list[int]]) -> None:
        """Build the ``windows`` index: state -> (window length, indices of the sequences containing that window)."""
        self.windows: dict[int, tuple[int, set[int]]] = {}
        for sequence_idx, sequence in enumerate(sequences):
            window_size = min(self.window, len(sequence))
            state = 0
            for n_tokens, token in enumerate(sequence, 1):
                state = self.moves[state][token]
                while self.lengths[self.links[state]] >= window_size:
                    state = self.links[state]
                if n_tokens >= window_size:
                    self.windows.setdefault(state, (window_size, set()))[1].add(
                        sequence_idx
                    )
        self._nearest_window = [0] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.lengths.__getitem__):
            self._nearest_window[state] = (
                state
                if state in self.windows
                else self._nearest_window[self.links[state]]
            )
