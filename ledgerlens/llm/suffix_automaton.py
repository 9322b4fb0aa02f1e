"""A suffix automaton of several word sequences, and the matches of a stream of words with it.

A state stands for all runs of words that end at the same places of the
sequences. Following a stream through the automaton keeps, at each word, the
longest run ending there that occurs in some sequence (its matching statistic).
"""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """States are numbers; 0 is the empty run.

    ``ends[state]`` lists (sequence, place after the run's last word) of each
    occurrence. ``whole[state]`` lists (sequence, length) of the sequences that
    are, as a whole, a suffix of the state's longest run.
    """

    def __init__(self, sequences: Iterable[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        self.whole: list[list[tuple[int, int]]] = [[]]
        for number, words in enumerate(sequences):
            state = 0
            for place, word in enumerate(words):
                state = self._append(state, word)
                self.ends[state].append((number, place + 1))
            if words:
                self.whole[state].append((number, len(words)))
        # A run's places are also those of its suffixes; shorter runs get them last.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] += self.ends[state]
        self.ends[0] = []
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.whole[state] += self.whole[self.link[state]]

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        self.whole.append([])
        return len(self.link) - 1

    def _suffix_after(self, state: int, word: int) -> int:
        """The state for ``word`` after ``state``'s longest run, split off if it also stood for longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = split
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._suffix_after(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._suffix_after(state, word)
        return new

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """State and length of the longest run that ends with ``word``, after a run of ``matched`` words in ``state``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], matched + 1
        return 0, 0
