"""Vectorized multi-pattern matching of short strings using a byte trie."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd


class Arcs(NamedTuple):
    """Lattice arcs. Each consumes the bytes from ``start`` to ``stop`` and emits ``output``."""

    start: np.ndarray
    stop: np.ndarray
    output: np.ndarray

    @classmethod
    def union(cls, lattices: Iterable["Arcs"]) -> "Arcs":
        empty = (np.empty(0, np.int64),) * 3
        return cls(*map(np.concatenate, zip(empty, *lattices)))

    def take(self, indexer: np.ndarray | slice) -> "Arcs":
        return Arcs(*(column[indexer] for column in self))

    def leftmost(self) -> "Arcs":
        """Select non-overlapping arcs from left to right. Ties on start go to the last listed.

        Only arcs that overlap an earlier one are resolved in a Python loop.
        """
        arcs = self.take(np.lexsort((-np.arange(len(self.start)), self.start)))
        overlapping = 1 + np.flatnonzero(
            arcs.start[1:] < np.maximum.accumulate(arcs.stop)[:-1]
        )
        selected = np.ones(len(arcs.start), bool)
        last_stop = 0
        for i in overlapping.tolist():
            if selected[i - 1]:
                last_stop = arcs.stop[i - 1]
            selected[i] = arcs.start[i] >= last_stop
        return arcs.take(selected)


def character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


class ByteTrie:
    """A trie mapping strings to integer ids. Transition n leads to state n + 1."""

    def __init__(self, pattern_ids: Mapping[str, int]):
        transitions, outputs = {}, {}
        for pattern, pattern_id in pattern_ids.items():
            state = 0
            for byte in pattern.encode():
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            outputs[state - 1] = pattern_id
        self.transitions = pd.Index(list(transitions))
        self.outputs = np.array([outputs.get(n, -1) for n in range(len(transitions))])

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Arcs:
        """Return all matches within each input, shortest first, searching from every character."""
        if self.transitions.empty:
            return Arcs.union([])
        input_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = character_starts(data)
        states = np.zeros(len(starts), np.int64)
        matches = []
        length = 0
        while len(starts):
            edges = self.transitions.get_indexer(states * 256 + data[starts + length])
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            length = length + 1
            outputs = self.outputs[edges]
            matches.append(Arcs(starts, starts + length, outputs).take(outputs >= 0))
            has_next = starts + length < input_ends[starts]
            starts = starts[has_next]
            states = edges[has_next] + 1
        return Arcs.union(matches)
