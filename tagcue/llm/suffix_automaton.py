"""A generalized suffix automaton (Blumer et al. 1985) over the words of test items."""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """An automaton that accepts every contiguous word sequence in any item, using at most two states per word.

    A *window* is an n-gram of `window` consecutive words from an item, or the entire item if it is shorter.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[bytes]]], window: int):
        self._moves: list[dict[bytes, int]] = [{}]
        self._suffixes = [-1]
        self._lengths = [0]
        for _, words in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)
        self._shortest = min([window, *(len(words) for _, words in items if words)])
        self._windows = self._windows_by_state(items, window)

    def scan(
        self, words: Sequence[bytes]
    ) -> tuple[int, list[tuple[int, int, frozenset]]]:
        """Return the length of the longest match ending in a window, and `start, stop, item_ids` per matched window."""
        transitions = self._moves
        suffix_links = self._suffixes
        lengths = self._lengths
        min_window_size = self._shortest
        vocabulary = transitions[ROOT]
        state = length = max_length = 0
        matches = []
        for stop, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_window_size:
                for size, item_ids in self._windows[state]:
                    if size <= length:
                        matches.append((stop - size, stop, item_ids))
                        max_length = max(max_length, length)
        return max_length, matches

    def _extend(self, last_state: int, word: bytes) -> int:
        """Extend the item prefix at `last_state` by one word and return the resulting state."""
        if word in self._moves[last_state]:
            return self._solid_move(last_state, word)
        state = self._add_state({}, ROOT, self._lengths[last_state] + 1)
        for suffix in self._suffix_chain(last_state):
            if word in self._moves[suffix]:
                self._suffixes[state] = self._solid_move(suffix, word)
                break
            self._moves[suffix][word] = state
        return state

    def _solid_move(self, source: int, word: bytes) -> int:
        """Return the target of the transition on `word`, cloning it first if it also represents longer sequences."""
        target = self._moves[source][word]
        if self._lengths[target] == self._lengths[source] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._suffixes[target], self._lengths[source] + 1
        )
        self._suffixes[target] = clone
        for suffix in self._suffix_chain(source):
            if self._moves[suffix][word] != target:
                break
            self._moves[suffix][word] = clone
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._suffixes.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _suffix_chain(self, state: int) -> Iterator[int]:
        while state >= ROOT:
            yield state
            state = self._suffixes[state]

    def _windows_by_state(
        self, items: Sequence[tuple[Hashable, Sequence[bytes]]], window: int
    ) -> list[tuple]:
        """For each state, return `size, item_ids` for the windows that are suffixes of its longest sequence."""
        item_ids_by_window = defaultdict(set)
        for item_id, words in items:
            size, state = min(window, len(words)), ROOT
            for stop, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._lengths[self._suffixes[state]] >= size:
                    state = self._suffixes[state]
                if stop >= size:
                    item_ids_by_window[state, size].add(item_id)
        windows, interned = [()] * len(self._moves), {}
        while item_ids_by_window:
            (state, size), item_ids = item_ids_by_window.popitem()
            entry = (size, frozenset(item_ids))
            windows[state] += (interned.setdefault(entry, entry),)
        for state in sorted(range(1, len(windows)), key=self._lengths.__getitem__):
            windows[state] += windows[self._suffixes[state]]
        return windows
