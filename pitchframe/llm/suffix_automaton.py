"""Greedy cross-parsing with a suffix automaton, vectorized over a batch of texts."""

from array import array
from collections.abc import Iterable

import numpy as np

# Padding byte, which never occurs in valid UTF-8. It ends the current phrase without adding to the phrase count.
PADDING = 255


def build_suffix_automaton(symbols: Iterable[int], alphabet_size: int) -> np.ndarray:
    """Build the minimal automaton whose paths from state 0 are the substrings of `symbols`.

    All symbols must be less than `alphabet_size`. Returns a transition table indexed by (state, symbol), where 0 means
    no transition. Uses the online construction of Blumer et al. (1985), with at most two states per input symbol.
    """
    empty_row = array("i", [0] * alphabet_size)
    transitions = empty_row[:]
    suffix_link = array("i", [-1])
    length = array("i", [0])
    last = 0
    for symbol in symbols:
        state, last = last, len(suffix_link)
        transitions.extend(empty_row)
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and not transitions[state * alphabet_size + symbol]:
            transitions[state * alphabet_size + symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = next_state = transitions[state * alphabet_size + symbol]
        if length[next_state] > length[state] + 1:
            clone = len(suffix_link)
            transitions.extend(
                transitions[
                    next_state * alphabet_size : (next_state + 1) * alphabet_size
                ]
            )
            suffix_link.append(suffix_link[next_state])
            length.append(length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while (
                state >= 0 and transitions[state * alphabet_size + symbol] == next_state
            ):
                transitions[state * alphabet_size + symbol] = clone
                state = suffix_link[state]
    return np.frombuffer(transitions, np.intc).reshape(-1, alphabet_size)


class CrossParser:
    """Greedily splits texts into the longest phrases found in a sample. Each unseen byte counts as its own phrase.

    When a match cannot be extended, the automaton transitions to a copy of the state that the byte reaches from the
    start state. These copies are stored at the end of the table, so a single comparison detects a new phrase.
    """

    def __init__(self, sample: bytes):
        alphabet = sorted(set(sample))
        unknown_id, padding_id, width = range(len(alphabet), len(alphabet) + 3)
        self._columns = np.full(256, unknown_id, np.uint8)
        self._columns[[*alphabet, PADDING]] = [*range(unknown_id), padding_id]

        transitions = build_suffix_automaton(sample.translate(self._columns), width)
        idle_state = len(transitions)
        table = np.tile(
            np.array(
                [*range(idle_state + 1, idle_state + width), idle_state], np.int32
            ),
            (idle_state + width, 1),
        )
        np.copyto(table[:idle_state], transitions, where=transitions > 0)
        table[idle_state + 1 : -1] = table[table[0, :unknown_id]]
        table *= width
        self._table = table.ravel()
        self._idle = idle_state * width

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of `byte_matrix`."""
        state = np.full(byte_matrix.shape[1], self._idle, np.int32)
        counts = np.zeros(byte_matrix.shape[1], np.int32)
        for row in byte_matrix:
            state = self._table.take(state + self._columns.take(row))
            counts += state > self._idle
        return counts
