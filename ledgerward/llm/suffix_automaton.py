"""A generalised suffix automaton (Blumer et al., 1985) that accepts every word n-gram of its input sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """State 0 is the empty sequence. Every other state represents a longest n-gram and some of its suffixes.

    `moves` holds the transitions, and `links` holds the suffix links, which point to the state of the
    next shorter suffix. There are fewer than two states per input word.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self.moves: list[dict] = [{}]
        self.links, self.longest = [-1], [0]
        for words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)

    def stream(self, words: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and the length of the longest match ending at that word."""
        state = length = 0
        for word in words:
            while state and word not in self.moves[state]:
                state = self.links[state]
                length = self.longest[state]
            if word in self.moves[state]:
                state = self.moves[state][word]
                length = length + 1
            yield state, length

    def shortest_first(self) -> list[int]:
        """Return the non-root states in topological order, each after its suffix link target."""
        return sorted(range(1, len(self.links)), key=self.longest.__getitem__)

    def _extend(self, last_state: int, word: Hashable) -> int:
        if word in self.moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, 0, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`, cloning one if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.moves[target].copy(), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.links) - 1
