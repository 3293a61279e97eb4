"""A generalised suffix automaton over the words of test items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every contiguous word sequence in any item, with at most two states per word.

    Each state represents the sequences that share the same end positions. ``window_sizes`` gives
    each item's n-gram length, and each window's state records the items that contain it.
    """

    def __init__(
        self, items: Sequence[Sequence[Hashable]], window_sizes: Sequence[int]
    ) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._windows = self._find_windows(items, window_sizes)
        self._nearest_window = self._find_nearest_windows()

    def __len__(self) -> int:
        return len(self._link)

    def matches(self, words: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state, length = _ROOT, 0
        for word in words:
            while state != _ROOT and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
            yield state, length

    def windows(self, state: int, length: int) -> Iterator[tuple[int, set[int]]]:
        """Yield the size and item indices of each window that is a suffix of the match."""
        state = self._nearest_window[state]
        while state != _ROOT:
            yield from (
                window for window in self._windows[state].items() if window[0] <= length
            )
            state = self._nearest_window[self._link[state]]

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state(self._longest[last] + 1, _ROOT, {})
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Find or clone the state whose longest sequence is that of ``state`` plus ``word``."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._moves[target]))
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self) - 1

    def _find_windows(
        self, items: Sequence[Sequence[Hashable]], window_sizes: Sequence[int]
    ) -> dict[int, dict[int, set[int]]]:
        windows: dict[int, dict[int, set[int]]] = defaultdict(dict)
        for item_index, (words, window_size) in enumerate(
            zip(items, window_sizes, strict=True)
        ):
            state = _ROOT
            for prefix_length, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._longest[self._link[state]] >= window_size:
                    state = self._link[state]
                if prefix_length >= window_size:
                    windows[state].setdefault(window_size, set()).add(item_index)
        return dict(windows)

    def _find_nearest_windows(self) -> list[int]:
        """Map each state to the first one on its suffix-link path with a window, or to the root."""
        nearest = [_ROOT] * len(self)
        for state in sorted(range(1, len(self)), key=self._longest.__getitem__):
            nearest[state] = (
                state if state in self._windows else nearest[self._link[state]]
            )
        return nearest
