"""A suffix automaton of several word sequences: it reads a stream of words and always knows the longest run of last
words that stands in one of the sequences."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

#: Words of an item that stand together count towards its coverage from this many on.
PART = 5


class ItemAutomaton:
    """Holds the test items of one block. A window is `length` consecutive words of an item, or all of a shorter one.

    The state reached after some words stands for their longest suffix that some item has; `links` leads from a state to
    the one for the next shorter suffix that occurs in more places.
    """

    def __init__(self, items: Iterable[tuple[object, Sequence[bytes]]], length: int, coverage: float | None = None) -> None:
        self.length, self.coverage = length, coverage
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.depths = [-1], [0]
        self.words: dict[bytes, int] = {}
        coded = [(item, [self.words.setdefault(w, len(self.words)) for w in words]) for item, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        #: By state: items with a full window there; (number of words, items) of the shorter items that end there.
        self.full: dict[int, set] = {}
        self.whole: dict[int, dict[int, set]] = {}
        for item, codes in coded:
            for _, state, _ in self.matches(codes):
                if len(codes) >= length and self.depths[state] >= length:
                    self.full.setdefault(self._window(state), set()).add(item)
            if len(codes) < length:
                self.whole.setdefault(state, {}).setdefault(len(codes), set()).add(item)
        self.shortest = min((min(len(codes), length) for _, codes in coded), default=length)
        #: For coverage, by state: number of the item and place past the end of each stretch of PART words.
        self.parts: dict[int, list[tuple[int, int]]] = {}
        self.items = [(item, len(codes)) for item, codes in coded]
        if coverage is not None:
            self.shortest = min(self.shortest, PART)
            for number, (_, codes) in enumerate(coded):
                for place, state, matched in self.matches(codes):
                    if matched >= PART:
                        self.parts.setdefault(self._window(state, PART), []).append((number, place + 1))

    def _extend(self, last: int, code: int) -> int:
        """Add a word after the sequence that ends in state `last`."""
        known = self.steps[last].get(code)
        if known is not None:
            return known if self.depths[known] == self.depths[last] + 1 else self._split(last, code, known)
        new = self._state({}, 0, self.depths[last] + 1)
        while last >= 0 and code not in self.steps[last]:
            self.steps[last][code] = new
            last = self.links[last]
        if last >= 0:
            target = self.steps[last][code]
            self.links[new] = target if self.depths[target] == self.depths[last] + 1 else self._split(last, code, target)
        return new

    def _split(self, last: int, code: int, target: int) -> int:
        """A state of its own for those suffixes of `target` that also end elsewhere."""
        part = self._state(dict(self.steps[target]), self.links[target], self.depths[last] + 1)
        self.links[target] = part
        while last >= 0 and self.steps[last].get(code) == target:
            self.steps[last][code] = part
            last = self.links[last]
        return part

    def _state(self, steps: dict[int, int], link: int, depth: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.depths.append(depth)
        return len(self.steps) - 1

    def _window(self, state: int, length: int | None = None) -> int:
        """The state for the last `length` words of a state that stands for as many or more."""
        length = length or self.length
        while self.depths[self.links[state]] >= length:
            state = self.links[state]
        return state

    def matches(self, codes: Sequence[int | None]) -> Iterable[tuple[int, int, int]]:
        """After each word: its place, the state, and how many last words match."""
        state = matched = 0
        steps, links, depths = self.steps, self.links, self.depths
        for place, code in enumerate(codes):
            while state and code not in steps[state]:
                state = links[state]
                matched = depths[state]
            found = steps[state].get(code)
            if found is not None:
                state = found
                matched += 1
            yield place, state, matched

    def hits(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges that windows cover, or parts of items covered beyond the limit, and the items that these are from."""
        codes = list(map(self.words.get, words))
        ranges, items = [], set()
        covered: dict[int, tuple[set, list]] = {}
        for begin, end in _known_runs(codes, self.shortest):
            for place, state, matched in self.matches(codes[begin:end]):
                after = begin + place + 1
                if matched >= self.length:
                    ranges.append((after - matched, after))
                    items |= self.full[self._window(state)]
                if self.coverage is not None and matched >= PART:
                    for number, end in self.parts[self._window(state, PART)]:
                        places, found = covered.setdefault(number, (set(), []))
                        places.update(range(end - PART, end))
                        found.append((after - PART, after))
                while self.whole and state > 0:
                    for size, found in self.whole.get(state, {}).items():
                        if size <= matched:
                            ranges.append((after - size, after))
                            items |= found
                    state = self.links[state]
        for number, (places, found) in covered.items():
            item, size = self.items[number]
            if len(places) >= self.coverage * size:
                ranges += found
                items.add(item)
        return ranges, items


def _known_runs(codes: list[int | None], shortest: int) -> Iterable[tuple[int, int]]:
    """Runs of at least `shortest` words that items have."""
    begin = 0
    while begin < len(codes):
        try:
            end = codes.index(None, begin)
        except ValueError:
            end = len(codes)
        if end - begin >= shortest:
            yield begin, end
        begin = end + 1
