"""A generalised suffix automaton over the words of multiple test items."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram that occurs in an item, using fewer than two states per word.

    A *window* is ``width`` consecutive words of an item, or the entire item if it is shorter.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, Sequence[bytes]]], width: int
    ) -> None:
        self.width = width
        self.shortest_window = min(
            [width, *(len(words) for _, words in items if len(words))]
        )
        self._next: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._index_windows(items)

    def knows(self, words: Iterable[bytes]) -> Iterator[bool]:
        """Return whether each word occurs in any item."""
        return map(self._next[_ROOT].__contains__, words)

    def matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the exclusive end index, match length and state for each matching window.

        A match of at least ``width`` words is the longest n-gram ending there found in any item.
        """
        transitions = self._next
        link = self._link
        length = self._length
        width = self.width
        short_item = self._short_item
        min_length = self.shortest_window
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(word, _ROOT)
            match_length = match_length + 1 if state else 0
            if match_length < min_length:
                continue
            if match_length >= width:
                yield end, match_length, self._full_window[state]
            short_state = short_item[
                state if match_length == length[state] else link[state]
            ]
            while short_state:
                yield end, length[short_state], -short_state
                short_state = short_item[link[short_state]]

    def items_of(self, states: Iterable[int]) -> set[int | None]:
        """Map states from ``matches`` to the ids of the items containing the matched windows."""
        return set().union(*(self._items[state] for state in states))

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._next[last]:
            return self._exact_target(last, word)
        new_state = self._add_state({}, _ROOT, self._length[last] + 1)
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``.

        The transition target is cloned if no such state exists yet.
        """
        target = self._next[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(dict(self._next[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict[bytes, int], link: int, length: int) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _index_windows(
        self, items: Sequence[tuple[int | None, Sequence[bytes]]]
    ) -> None:
        """Map each state to its ``width``-word suffix and the longest short item it ends with.

        Item ids are keyed by the state of each full window, or by negated state for short items.
        """
        states_by_length = sorted(
            range(1, len(self._next)), key=self._length.__getitem__
        )
        self._full_window = list(range(len(self._next)))
        for state in states_by_length:
            if self._length[self._link[state]] >= self.width:
                self._full_window[state] = self._full_window[self._link[state]]

        self._items: dict[int, set[int | None]] = {}
        for item_id, words in items:
            state = _ROOT
            for count, word in enumerate(words, 1):
                state = self._next[state][word]
                if count >= self.width:
                    self._items.setdefault(self._full_window[state], set()).add(item_id)
            if 0 < len(words) < self.width:
                self._items.setdefault(-state, set()).add(item_id)

        self._short_item = [_ROOT] * len(self._next)
        for state in states_by_length:
            is_item = -state in self._items
            self._short_item[state] = (
                state if is_item else self._short_item[self._link[state]]
            )
