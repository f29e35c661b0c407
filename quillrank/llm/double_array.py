"""A double-array trie over bytes (Aoe, 1989) with vectorised search from many start positions."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_ROOT, _NONE = 0, -1


class DoubleArrayTrie(NamedTuple):
    """A trie in which byte ``b`` transitions from state ``s`` to ``t = base[s] + b`` if ``check[t] == s``.

    ``value[t]`` holds the value of the key ending at ``t``, if any.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        children = defaultdict(set)
        for key in values:
            for length in range(len(key)):
                children[key[:length]].add(key[length])
        occupied = bytearray(b"\1" * 256)
        bases = {}
        states = {}
        # Slots rejected for a node are not retried for other nodes with the same fan-out.
        search_start = defaultdict(int)
        queue = deque([(b"", _ROOT)] if children else [])
        while queue:
            prefix, state = queue.popleft()
            labels = sorted(children[prefix])
            search_start[len(labels)] = slot = _first_fit(
                occupied, labels, search_start[len(labels)]
            )
            bases[state] = base = slot - labels[0]
            for label in labels:
                key = prefix + bytes([label])
                occupied[base + label] = 1
                states[base + label] = state, values.get(key, _NONE)
                if key in children:
                    queue.append((key, base + label))
        trie = cls(
            np.zeros(len(occupied), np.int64),
            np.full(len(occupied), _NONE),
            np.full(len(occupied), _NONE, np.int32),
        )
        trie.base[list(bases)] = list(bases.values())
        for state, (parent, value) in states.items():
            trie.check[state], trie.value[state] = parent, value
        return trie

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``length, starts, values`` for keys found in ``data``, shortest first, up to ``max_lengths[start]``."""
        starts = np.arange(len(data))
        states = np.full(len(data), _ROOT)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            valid = np.flatnonzero(self.check[next_states] == states)
            starts = starts[valid]
            states = next_states[valid]
            length = length + 1
            values = self.value[states]
            matched = np.flatnonzero(values != _NONE)
            yield length, starts[matched], values[matched]
            active = np.flatnonzero(max_lengths[starts] > length)
            starts, states = starts[active], states[active]


def _first_fit(occupied: bytearray, labels: list[int], slot: int) -> int:
    """Find the first slot from ``slot`` on for the lowest label such that all labels fit, growing ``occupied``."""
    while True:
        slot = (
            free_slot if (free_slot := occupied.find(0, slot)) >= 0 else len(occupied)
        )
        occupied.extend(bytes(max(0, slot + 256 - len(occupied))))
        if not any(occupied[slot + label - labels[0]] for label in labels):
            return slot
        slot += 1
