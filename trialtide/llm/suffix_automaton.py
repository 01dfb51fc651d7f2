"""Suffix automata (Blumer et al. 1985) and vectorized greedy longest-match parsing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Below this many active texts, a vectorized NumPy step is slower than a scalar loop.
_SMALL_BATCH_THRESHOLD = 48


class SuffixAutomaton(NamedTuple):
    """The transitions of a suffix automaton, which matches exactly the substrings of a text.

    State 0 is the initial state. A text of n bytes has fewer than 2n states and 3n transitions.
    """

    n_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton one byte at a time."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for symbol in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        sources, symbols, targets = np.array(edges, np.int32).reshape(-1, 3).T
        return cls(len(text), sources.copy(), symbols.astype(np.uint8), targets.copy())

    def count_phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy longest-match parse of each text in a flat batch.

        A byte absent from the automaton's text counts as its own phrase. Texts are parsed together,
        one byte per vectorized step, and the longest few are finished in a scalar loop.
        """
        byte_to_column, transitions = self._parsing_table()
        order = np.argsort(-np.diff(bounds))
        positions, ends = bounds[order], bounds[order + 1]
        row_offsets, phrase_counts = np.zeros((2, len(order)), np.int64)
        n_active = len(order)
        while n_active >= _SMALL_BATCH_THRESHOLD:
            for _ in range(ends[n_active - 1] - positions[n_active - 1]):
                entry = transitions.take(
                    byte_to_column.take(data.take(positions[:n_active]))
                    + row_offsets[:n_active]
                )
                phrase_counts[:n_active] += entry & 1
                row_offsets[:n_active] = entry >> 1
                positions[:n_active] += 1
            n_active -= 1
        table = memoryview(transitions)
        for text_index in range(n_active):
            entry = 2 * int(row_offsets[text_index])
            n_tail_phrases = 0
            for column in memoryview(
                byte_to_column.take(data[positions[text_index] : ends[text_index]])
            ):
                entry = table[(entry >> 1) + column]
                n_tail_phrases += entry & 1
            phrase_counts[text_index] += n_tail_phrases
        return phrase_counts[np.argsort(order)]

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte-to-column lookup and a flattened transition table with one row per state.

        Each entry is twice the offset of the next row, plus one if the byte begins a new phrase.
        That happens in the initial state, or when a match fails and parsing restarts at this byte.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols, minlength=256))
        width = len(alphabet) + 1
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[alphabet] = np.arange(1, width)
        edge_columns = byte_to_column[self.symbols]
        entries = 2 * width * self.targets
        from_start = self.sources == 0
        restart_row = np.ones(width, np.int32)
        restart_row[edge_columns[from_start]] += entries[from_start]
        transitions = np.tile(restart_row, self.targets.max(initial=0) + 1)
        transitions[width * self.sources + edge_columns] = entries + from_start
        return byte_to_column, transitions
