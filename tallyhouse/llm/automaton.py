"""A generalized suffix automaton for matching substrings of multiple token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton built online in linear time, following Blumer et al. (1985).

    Each state represents the substrings that share a set of end positions, and state 0 represents
    the empty string. `lengths[state]` is the token count of the state's longest substring.
    `links[state]` is its suffix link: the state of the longest suffix that ends at more positions.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.moves: list[dict] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def matches(self, tokens: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def suffix_state(self, state: int, length: int) -> int:
        """Follow suffix links from `state` to the state of its last `length` tokens. Requires `length` >= 1."""
        while self.lengths[self.links[state]] >= length:
            state = self.links[state]
        return state

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, 0, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the successor on `token` with length `lengths[state] + 1`, cloning the target if it is longer."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
