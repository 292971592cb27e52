"""Small automata that accept lists of words, and pairs of words one edit apart.

An acceptor is minimal: words with equal endings share their states. Each transition carries
the number of words that sort before those it leads to, so a path through the acceptor also
gives the word's place in the sorted list.
"""

from __future__ import annotations

from collections.abc import Sequence


class Acceptor:
    """The minimal automaton of distinct words given in ascending order."""

    def __init__(self, words: Sequence[str]):
        # Per state: whether a word ends there, how many words follow, and for each letter the
        # next state and the number of words that come before.
        self.final: list[bool] = []
        self.steps: list[dict[str, tuple[int, int]]] = []
        self._sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        # The letters and finished states along the last word, not yet shared with others.
        path: list[tuple[bool, list[tuple[str, int]]]] = [(False, [])]
        last = ""
        for word in words:
            common = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._finish(path, last, common)
            path.extend((False, []) for _ in word[common:])
            path[-1] = (True, path[-1][1])
            last = word
        self._finish(path, last, 0)
        self.start = self._state(path.pop())

    def _finish(self, path: list, word: str, length: int) -> None:
        while len(path) > length + 1:
            state = self._state(path.pop())
            path[-1][1].append((word[len(path) - 1], state))

    def _state(self, open_state: tuple[bool, list[tuple[str, int]]]) -> int:
        final, targets = open_state
        known = (final, *targets)
        if known not in self._known:
            size, steps = int(final), {}
            for letter, target in targets:
                steps[letter] = (target, size)
                size += self._sizes[target]
            self._known[known] = len(self.final)
            self.final.append(final)
            self.steps.append(steps)
            self._sizes.append(size)
        return self._known[known]


def one_edit_apart(left: Acceptor, right: Acceptor) -> set[tuple[int, int]]:
    """Places of all word pairs where one replaced or inserted letter turns the left into the right one.

    This walks the composition of the left acceptor, a transducer that makes exactly one edit,
    and the right acceptor.
    """
    pairs = set()
    todo = [(left.start, right.start, 0, 0)]
    edited = []
    while todo:
        a, b, i, j = todo.pop()
        ahead = left.steps[a]
        for letter, (b_next, b_before) in right.steps[b].items():
            edited.append((a, b_next, i, j + b_before))
            for other, (a_next, a_before) in ahead.items():
                (todo if other == letter else edited).append((a_next, b_next, i + a_before, j + b_before))
    # In a run of equal letters, an edit at any place leads to the same states: walk on from them once.
    seen = set()
    while edited:
        step = edited.pop()
        if step in seen:
            continue
        seen.add(step)
        a, b, i, j = step
        if left.final[a] and right.final[b]:
            pairs.add((i, j))
        ahead = left.steps[a]
        for letter, (b_next, b_before) in right.steps[b].items():
            if letter in ahead:
                a_next, a_before = ahead[letter]
                edited.append((a_next, b_next, i + a_before, j + b_before))
    return pairs
